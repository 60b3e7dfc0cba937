"""Build the history records written at month-end close and compute trailing windows over them.

Every window is partitioned so that it holds one row per month, regardless of shop size.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.arithmetic import (
    change_from_baseline,
    decimal_ratio,
    safe_ratio,
    round_to_cents,
)
from profitloom.functions.periods import month_key, month_index
from profitloom.functions.sql import named_columns
from profitloom.layout import (
    HEADLINE_AMOUNTS,
    ITEM_KEY,
    LENS_MONTHS,
    LENSES,
    RUN_KEY,
    STORED_MONTH_KEY,
)
from profitloom.operators.summary import parse_summary_lines
from profitloom.package_format import SCHEMA_VERSION
from profitloom.skew import join_lookup

_MONTH_BOUNDS = ("period AS period_start", "last_day(period) AS period_end")
_STORED_AMOUNT_EXPRS = {
    "units": "bigint(units)",
    "gross": round_to_cents("gross"),
    "profit": round_to_cents("profit"),
}
SKU_HISTORY_WINDOW = (
    f"PARTITION BY {', '.join(ITEM_KEY)} ORDER BY {month_index('period_start')}"
)


def build_run_records(runs: DataFrame) -> DataFrame:
    """Build one ``run_history`` row per run."""
    return runs.selectExpr(
        "shop_id",
        *_MONTH_BOUNDS,
        "main_file AS source_file",
        f"'{SCHEMA_VERSION}' AS schema_version",
    )


def build_sku_records(
    facts: DataFrame, passthrough_cols: tuple[str, ...] = ("shop_id",)
) -> DataFrame:
    """Build ``sku_period_metrics`` rows from the active current-period facts.

    Units are cast to integers and amounts are rounded to cents. The margin is computed from the unrounded amounts.
    """
    metric_cols = named_columns(
        **_STORED_AMOUNT_EXPRS,
        profit_margin_pct=decimal_ratio("100 * profit", "gross", 4),
        ad_cost=round_to_cents("ad_cost"),
    )
    active_facts = facts.filter("active").selectExpr("*", *_MONTH_BOUNDS)
    return active_facts.select(
        *passthrough_cols, "period_start", "period_end", "sku", "theme", *metric_cols
    )


def build_channel_records(runs: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Build ``channel_period_metrics`` rows from each run's current line items, rounded to cents with nulls preserved."""
    main_files = runs.selectExpr(*RUN_KEY, "main_file_id AS file_id")
    current_lines = join_lookup(
        parse_summary_lines(sheet_rows), main_files, [*RUN_KEY, "file_id"], "left_semi"
    )
    return current_lines.selectExpr(
        "shop_id", *_MONTH_BOUNDS, "line_item", f"{round_to_cents('amount')} AS amount"
    )


def trailing_periods(run_history: DataFrame, months: int) -> DataFrame:
    """List up to ``months`` preceding recorded months for each recorded month. Gaps do not count toward the limit."""
    window = f"PARTITION BY shop_id ORDER BY period_start ROWS BETWEEN {months} PRECEDING AND 1 PRECEDING"
    prior_months_expr = f"collect_list({month_key('period_start')}) OVER ({window})"
    prior_months = run_history.select(
        *STORED_MONTH_KEY, *named_columns(months=prior_months_expr)
    )
    return prior_months.select(
        *STORED_MONTH_KEY,
        *named_columns(
            available="size(months)",
            sufficient=f"available = {months}",
            periods="array_join(months, ',')",
        ),
    )


def _keep_latest_months(
    df: DataFrame, keys: tuple[str, ...], before: date, months: int, index_col: str
) -> DataFrame:
    """Keep the latest ``months`` rows per key before ``before``, numbered oldest first in ``index_col``."""
    recency_window = f"PARTITION BY {', '.join(keys)} ORDER BY period_start DESC"
    row_count_expr = f"count(*) OVER (PARTITION BY {', '.join(keys)})"
    return (
        df.filter(F.col("period_start") < before)
        .select("*", *named_columns(age=f"row_number() OVER ({recency_window})"))
        .filter(f"age <= {months}")
        .select(
            *df.columns, *named_columns(**{index_col: f"{row_count_expr} - age + 1"})
        )
    )


def get_sku_history_before(
    sku_history: DataFrame, before: date, months: int
) -> DataFrame:
    """Return each SKU's latest ``months`` stored rows before ``before``. The window is row-based, so it skips inactive months.

    If ``row_id`` is present, rows are deduplicated per SKU and month, keeping the highest ``row_id``.
    """
    if "row_id" in sku_history.columns:
        dedup_key = (*ITEM_KEY, "period_start")
        value_cols = ", ".join(
            column for column in sku_history.columns if column not in dedup_key
        )
        latest = sku_history.groupBy(*dedup_key).agg(
            *named_columns(latest=f"max_by(struct({value_cols}), row_id)")
        )
        sku_history = latest.select(*dedup_key, "latest.*")
    return _keep_latest_months(sku_history, ITEM_KEY, before, months, "point_no")


def get_last_recorded_months(
    run_history: DataFrame, before: date, months: int
) -> DataFrame:
    """Return each shop's latest recorded months before ``before``, numbered oldest first in ``month_no``, skipping gaps."""
    return _keep_latest_months(
        run_history.select(*STORED_MONTH_KEY).distinct(),
        ("shop_id",),
        before,
        months,
        "month_no",
    )


def get_channel_history_before(
    run_history: DataFrame,
    channel_history: DataFrame,
    before: date,
    months: int,
    line_item: str | None = None,
) -> DataFrame:
    """Return each shop's line items for its latest recorded months before ``before``, with each item's trailing mean.

    Pass ``line_item`` to filter to a single line item.
    """
    if line_item is not None:
        channel_history = channel_history.filter(F.col("line_item") == line_item)
    recent_months = get_last_recorded_months(run_history, before, months)
    mean_expr = window_mean_expr("amount", "PARTITION BY shop_id, line_item")
    return join_lookup(channel_history, recent_months, STORED_MONTH_KEY).select(
        "*", *named_columns(trailing_mean=mean_expr)
    )


def with_trailing_months(
    df: DataFrame, sku_history: DataFrame, month_struct: str, months: int
) -> DataFrame:
    """Add ``trail``, an array of ``month_struct`` for the SKU's latest ``months`` stored rows before the run, oldest first.

    This is a sort-based as-of join: history and run rows are unioned and ordered per SKU, and each run row takes the
    latest preceding array. A window partition has at most two rows per month.
    """
    window = f"PARTITION BY {', '.join(ITEM_KEY)} ORDER BY period, is_stored"
    stored = sku_history.selectExpr(
        *ITEM_KEY,
        "period_start AS period",
        "true AS is_stored",
        f"{month_struct} AS month",
    )
    trailing = stored.select(
        "*",
        *named_columns(
            months=f"collect_list(month) OVER ({window} ROWS {months - 1} PRECEDING)"
        ),
    )
    return (
        df.selectExpr("*", "false AS is_stored")
        .unionByName(trailing, allowMissingColumns=True)
        .select(
            "*",
            *named_columns(
                trail=f"last(months, true) OVER ({window} ROWS UNBOUNDED PRECEDING)"
            ),
        )
        .filter("NOT is_stored")
        .select(*df.columns, "trail")
    )


def window_mean_expr(value: str, window: str) -> str:
    """Return SQL for the unrounded mean of a window's non-null values.

    ``avg`` is avoided because it rounds a decimal result to the input scale plus four.
    """
    return safe_ratio(
        f"sum({value}) OVER ({window})", f"count({value}) OVER ({window})"
    )


def trailing_means(sku_history: DataFrame) -> DataFrame:
    """Compute unweighted means over the preceding three and six rows for each stored SKU-month."""
    window_3, window_6 = (
        f"{SKU_HISTORY_WINDOW} ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING"
        for size in (3, 6)
    )
    return sku_history.select(
        *ITEM_KEY,
        "period_start",
        *named_columns(
            prior_rows=f"count(*) OVER ({window_6})",
            profit_avg_3=window_mean_expr("profit", window_3),
            profit_avg_6=window_mean_expr("profit", window_6),
            units_avg_6=window_mean_expr("units", window_6),
            margin_avg_3=window_mean_expr("profit_margin_pct", window_3),
            margin_avg_6=window_mean_expr("profit_margin_pct", window_6),
        ),
    )


def filter_recorded_baselines(
    baselines: DataFrame, run_history: DataFrame
) -> DataFrame:
    """Keep the baselines whose month is recorded in ``run_history``."""
    recorded_months = run_history.selectExpr("shop_id", "period_start AS about_period")
    return baselines.join(recorded_months, ["shop_id", "about_period"], "left_semi")


def find_restatements(
    baselines: DataFrame, facts: DataFrame, sku_history: DataFrame
) -> DataFrame:
    """Return the SKUs whose ``facts`` for the recorded ``baselines`` differ from the originally stored values."""
    join_key = [*RUN_KEY, "side", "sku"]
    reported = facts.filter("active").select(
        *join_key, *named_columns(**_STORED_AMOUNT_EXPRS)
    )
    stored = join_lookup(
        sku_history,
        baselines.withColumnRenamed("about_period", "period_start"),
        STORED_MONTH_KEY,
    ).selectExpr(
        *join_key, *(f"{amount} AS stored_{amount}" for amount in HEADLINE_AMOUNTS)
    )
    change_type = """CASE
        WHEN stored_units IS NULL THEN 'added'
        WHEN units IS NULL THEN 'removed'
        WHEN units_change != 0 OR gross_change != 0 OR profit_change != 0 THEN 'restated'
    END"""
    deltas = {
        f"{amount}_change": change_from_baseline(amount, f"stored_{amount}")
        for amount in HEADLINE_AMOUNTS
    }
    return (
        reported.join(stored, join_key, "full")
        .select(*join_key, *named_columns(**deltas, change=change_type))
        .filter("change IS NOT NULL")
    )


def portfolio_statement(channel_history: DataFrame) -> DataFrame:
    """Sum each line item across shops per month. Changes are like-for-like: they include only shops with both months."""

    def lagged_amount_expr(months: int) -> str:
        frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        return f"max(amount) OVER (PARTITION BY shop_id, line_item ORDER BY {month_index('period_start')} {frame})"

    deltas = {
        f"{lens}_move": f"amount - {lagged_amount_expr(months)}"
        for lens, months in LENS_MONTHS.items()
    }
    return (
        channel_history.select(
            "period_start", "line_item", "amount", *named_columns(**deltas)
        )
        .groupBy("period_start", "line_item")
        .agg(
            *named_columns(
                shops="count(amount)",
                total="sum(amount)",
                **{f"{lens}_shops": f"count({lens}_move)" for lens in LENSES},
                **{f"{lens}_change": f"sum({lens}_move)" for lens in LENSES},
            )
        )
    )
