"""Migrate flat history tables to a month-partitioned store with portable data types."""

from pyspark.sql import DataFrame, SparkSession

from profitloom.concurrency import run_concurrently
from profitloom.functions.sql import named_columns, sql_literal
from profitloom.layout import STORED_MONTH_KEY
from profitloom.operators import portability
from profitloom.operators.portability import MIGRATED
from profitloom.plans.history import CHANNEL, RUNS, SKUS
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage
from profitloom.sources.store import Store
from profitloom.sources.tables import Tables

_MONTH_KEY_DDL = "shop_id BIGINT, period_start DATE, period_end DATE"
_SCHEMAS = {
    RUNS: f"run_id BIGINT, {_MONTH_KEY_DDL}, source_file STRING, ingested_at TIMESTAMP_NTZ, schema_version STRING",
    SKUS: f"""row_id BIGINT, {_MONTH_KEY_DDL}, sku STRING, theme STRING, units INT, gross DECIMAL(12, 2),
        profit DECIMAL(12, 2), profit_margin_pct DECIMAL(7, 4), ad_cost DECIMAL(12, 2)""",
    CHANNEL: f"row_id BIGINT, {_MONTH_KEY_DDL}, line_item STRING, amount DECIMAL(14, 2)",
}
# Quarantined rows keep the source's higher decimal precision for the margin column.
_QUARANTINE_SCHEMAS = {
    table: f"{ddl.replace('(7, 4)', '(12, 4)')}, reason STRING"
    for table, ddl in _SCHEMAS.items()
}


class ReconciliationError(RuntimeError):
    """Raised when the migrated data does not match the source."""


class PortableHistory:
    """The migrated history store under ``root``, plus matching quarantine tables for months that fail validation."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(
            spark, f"{root}/history", STORED_MONTH_KEY, _SCHEMAS, month="period_start"
        )
        self.quarantine = Store(
            spark,
            f"{root}/quarantine",
            STORED_MONTH_KEY,
            _QUARANTINE_SCHEMAS,
            month="period_start",
        )


def migrate(tables: Tables, target: PortableHistory) -> DataFrame:
    """Write each shop-month in full to either the history store or the quarantine.

    Values are never truncated or rounded. Each month overwrites any earlier attempt in both stores, so the job is
    idempotent and safe to restart, and a month that has been corrected in the source is removed from the quarantine.

    Returns:
        The outcome and control totals of each shop-month, read back from the target.

    Raises:
        ReconciliationError: If any month's counts, sums or checksum in the target differ from the source.
    """
    id_columns = {RUNS: ["run_id BIGINT"], SKUS: [], CHANNEL: ["row_id BIGINT"]}
    source_dfs = {
        table: tables.read(table, *extra_columns)
        for table, extra_columns in id_columns.items()
    }
    outcomes = stage(portability.compute_migration_outcomes(*source_dfs.values()))

    def write_months(store: Store, condition: str) -> None:
        reasons = outcomes.filter(condition).withColumnRenamed("outcome", "reason")
        selected_dfs = {
            table: join_lookup(df, reasons, STORED_MONTH_KEY)
            for table, df in source_dfs.items()
        }
        store.replace(
            outcomes,
            {
                table: df.hint("rebalance", store.month)
                for table, df in selected_dfs.items()
            },
        )

    *_, expected = run_concurrently(
        tables.spark,
        lambda: write_months(target.store, f"outcome = '{MIGRATED}'"),
        lambda: write_months(target.quarantine, f"outcome != '{MIGRATED}'"),
        lambda: stage(
            portability.compute_control_totals(*source_dfs.values()).join(
                outcomes, list(STORED_MONTH_KEY)
            )
        ),
    )
    actual = stage(
        _read_back(target)
        .join(outcomes, list(STORED_MONTH_KEY), "left_semi")
        .select(*expected.columns)
    )
    if (
        mismatches := expected.exceptAll(actual)
        .union(actual.exceptAll(expected))
        .take(5)
    ):
        examples = ", ".join(
            sorted(
                {
                    f"shop {row.shop_id} in {row.period_start:%Y-%m}"
                    for row in mismatches
                }
            )
        )
        raise ReconciliationError(
            f"The migrated history differs from its source, at least for {examples}."
        )
    return actual


def _read_back(target: PortableHistory) -> DataFrame:
    migrated = portability.compute_control_totals(*map(target.store.read, _SCHEMAS))
    quarantined = portability.compute_control_totals(
        *map(target.quarantine.read, _SCHEMAS), by=["reason"]
    )
    return migrated.select(
        "*", *named_columns(outcome=sql_literal(MIGRATED))
    ).unionByName(quarantined.withColumnRenamed("reason", "outcome"))
