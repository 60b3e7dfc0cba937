"""Reconcile the outputs of previous closes: the manifest, the history and the archived packages.

A close writes them sequentially and they may be edited manually later, so they can become inconsistent. The audit
corrects nothing; it reports which months need to be repaired or closed again.
"""

from functools import reduce

from pyspark.sql import DataFrame

from profitloom.functions.cells import AMOUNT_TYPE, number
from profitloom.functions.sql import named_columns, only_if, sql_literal
from profitloom.layout import HEADLINE_AMOUNTS, LENSES, RUN_KEY, SUMMARY_LABELS
from profitloom.operators.rankings import METRICS_TABLE
from profitloom.policy import DEFAULT_POLICY, Policy


def check_manifest_entries(manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """Check whether each entry is ``complete`` and whether it is ``superseded`` (other workbooks are now selected)."""
    file_cols = ", ".join(f"{lens}_file" for lens in LENSES)
    entries = manifest.select(
        *RUN_KEY,
        *named_columns(
            complete="status <=> 'complete'", closed_from=f"struct({file_cols})"
        ),
    )
    joined = entries.join(
        runs.select(*RUN_KEY, *named_columns(chosen=f"struct({file_cols})")),
        list(RUN_KEY),
        "left",
    )
    return joined.select(
        *RUN_KEY,
        "complete",
        *named_columns(superseded="complete AND chosen != closed_from"),
    )


def compute_total_differences(
    channel: DataFrame, channel_history: DataFrame
) -> DataFrame:
    """For each month in the channel history, compute the package's gross and profit minus the stored values."""
    total_names = ("gross", "profit")
    latest_amount_template = "max_by(amount, row_id) FILTER (WHERE line_item = {})"
    latest_amounts = {
        name: latest_amount_template.format(sql_literal(SUMMARY_LABELS[name]))
        for name in total_names
    }
    stored = (
        _rename_to_run_key(channel_history)
        .groupBy(*RUN_KEY)
        .agg(*named_columns(**latest_amounts))
    )
    differences = {
        f"{name}_gap": f"{number(f'current.{name}')} - {name}" for name in total_names
    }
    return stored.join(channel, list(RUN_KEY), "left").select(
        *RUN_KEY, *named_columns(**differences)
    )


def count_sku_differences(
    records: DataFrame, sku_history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count, per month, the SKUs found only in the package, only in the history, or in both with mismatched amounts."""

    def get_latest_amounts(df: DataFrame, order_col: str, source: str) -> DataFrame:
        amounts = {
            f"{source}_{name}": f"max_by(try_cast({name} AS {AMOUNT_TYPE}), {order_col})"
            for name in HEADLINE_AMOUNTS
        }
        return (
            df.filter("sku IS NOT NULL")
            .groupBy(*RUN_KEY, "sku")
            .agg(*named_columns(**amounts, **{source: "count(*)"}))
        )

    packaged = get_latest_amounts(
        records.filter(f"component = '{METRICS_TABLE}'"), "position", "packaged"
    )
    stored = get_latest_amounts(_rename_to_run_key(sku_history), "row_id", "stored")
    within_tolerance = " AND ".join(
        f"abs(packaged_{name} - stored_{name}) <= {policy.tie_tolerance}"
        for name in HEADLINE_AMOUNTS
    )
    counts = named_columns(
        package_only_skus="count_if(stored IS NULL)",
        history_only_skus="count_if(packaged IS NULL)",
        differing_skus=f"count_if(packaged IS NOT NULL AND stored IS NOT NULL AND ({within_tolerance}) IS NOT TRUE)",
    )
    return (
        packaged.join(stored, [*RUN_KEY, "sku"], "full").groupBy(*RUN_KEY).agg(*counts)
    )


def build_monthly_audit(
    entries: DataFrame,
    run_history: DataFrame,
    inventory: DataFrame,
    total_diffs: DataFrame,
    sku_diffs: DataFrame,
) -> DataFrame:
    """Return one row per month in any source. Metrics are null unless the month is recorded and its package loads."""
    recorded = (
        _rename_to_run_key(run_history)
        .select(*RUN_KEY, *named_columns(recorded="true"))
        .distinct()
    )
    outcomes = inventory.select(*RUN_KEY, *named_columns(package_outcome="outcome"))
    count_cols = [column for column in sku_diffs.columns if column not in RUN_KEY]
    metric_cols = [
        column for column in total_diffs.columns if column not in RUN_KEY
    ] + count_cols
    sources = [entries, recorded, outcomes, total_diffs, sku_diffs]
    months = (
        reduce(lambda acc, df: acc.join(df, list(RUN_KEY), "full"), sources)
        .fillna(False, ["complete", "superseded", "recorded"])
        .fillna("absent", "package_outcome")
        .fillna(0, count_cols)
    )
    metric_exprs = {
        name: only_if("recorded AND package_outcome = 'loaded'", name)
        for name in metric_cols
    }
    return months.select(
        *RUN_KEY,
        "complete",
        "recorded",
        "package_outcome",
        "superseded",
        *named_columns(**metric_exprs),
    )


def _rename_to_run_key(history: DataFrame) -> DataFrame:
    return history.withColumnRenamed("period_start", "period")
