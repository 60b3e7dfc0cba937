"""Validate stored months against the portable history schema and compute control totals to reconcile a migration.

The portable schema has unique keys, length-limited strings and low-precision decimals, so any SQL database can load it
unchanged.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns, total
from profitloom.layout import STORED_MONTH_KEY

MIGRATED = "migrated"
# Maximum length of each string column in code points, and the exclusive upper bound on a margin's absolute value.
MAX_LENGTHS = {
    "source_file": 255,
    "schema_version": 32,
    "sku": 128,
    "theme": 128,
    "line_item": 128,
}
MARGIN_LIMIT = 1000

_SKU_SUM_COLUMNS = ("units", "gross", "profit", "ad_cost")


def compute_migration_outcomes(
    runs: DataFrame, skus: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the ``outcome`` of each shop-month in any of the tables: ``migrated`` or its first validation error."""
    errors = (
        _find_validation_errors(runs, [], is_recorded="true")
        .union(
            _find_validation_errors(
                skus, ["sku"], out_of_range=f"abs(profit_margin_pct) >= {MARGIN_LIMIT}"
            )
        )
        .union(_find_validation_errors(lines, ["line_item"]))
    )
    outcome = f"""CASE
        WHEN NOT bool_or(is_recorded) THEN 'unrecorded'
        WHEN bool_or(repeated_key) THEN 'repeated_key'
        WHEN bool_or(too_long) THEN 'too_long'
        WHEN bool_or(out_of_range) THEN 'out_of_range'
        ELSE '{MIGRATED}'
    END"""
    return errors.groupBy(*STORED_MONTH_KEY).agg(*named_columns(outcome=outcome))


def _find_validation_errors(
    df: DataFrame,
    key_columns: Sequence[str],
    is_recorded: str = "false",
    out_of_range: str = "false",
) -> DataFrame:
    too_long = " OR ".join(
        f"length({name}) > {limit}"
        for name, limit in MAX_LENGTHS.items()
        if name in df.columns
    )
    checks = named_columns(
        is_recorded=is_recorded,
        repeated_key="count(*) > 1",
        too_long=f"bool_or({too_long})",
        out_of_range=f"bool_or({out_of_range})",
    )
    return df.groupBy(*STORED_MONTH_KEY, *key_columns).agg(*checks).drop(*key_columns)


def compute_control_totals(
    runs: DataFrame, skus: DataFrame, lines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts, sums and a ``checksum`` per shop-month and ``by``. The checksum excludes ``by`` columns."""

    def select_measures(df: DataFrame, **measures: str) -> DataFrame:
        hash_columns = ", ".join(
            sorted(column for column in df.columns if column not in by)
        )
        return df.select(
            *STORED_MONTH_KEY,
            *by,
            *named_columns(
                **measures, checksum=f"CAST(xxhash64({hash_columns}) AS DECIMAL(20))"
            ),
        )

    tables = [
        select_measures(runs, run_count="1"),
        select_measures(
            skus, sku_count="1", **{name: name for name in _SKU_SUM_COLUMNS}
        ),
        select_measures(lines, line_count="1", line_total="amount"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    sums = {
        name: total(name)
        for name in combined.columns
        if name not in (*STORED_MONTH_KEY, *by)
    }
    return combined.groupBy(*STORED_MONTH_KEY, *by).agg(*named_columns(**sums))
