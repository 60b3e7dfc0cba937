"""Ingest all landed workbooks into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.arithmetic import TOTAL_TYPE
from profitloom.functions.cells import AMOUNT_TYPE
from profitloom.functions.sql import named_columns, only_if, sql_literal_list
from profitloom.layout import (
    ADDITIVE_HEADERS,
    DESCRIPTIVE_HEADERS,
    QUALITY_SHEETS,
    WORKBOOK_KEY,
)
from profitloom.operators import quality, sku_sheet, summary
from profitloom.plans.landing import Landing
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage
from profitloom.sources.store import Store

_FILE_KEY_DDL = "shop_id BIGINT, file_id BIGINT"
_SCHEMAS = {
    "facts": ", ".join(
        [
            f"{_FILE_KEY_DDL}, period DATE, sku STRING",
            *(f"{column} STRING" for column in DESCRIPTIVE_HEADERS),
            *(f"{column} {TOTAL_TYPE}" for column in ADDITIVE_HEADERS),
            "source_rows BIGINT, active BOOLEAN",
        ]
    ),
    "lines": f"{_FILE_KEY_DDL}, period DATE, line_item STRING, amount {AMOUNT_TYPE}",
    "quality": f"{_FILE_KEY_DDL}, sheet STRING, period_no BIGINT, order_ref STRING, seller_sku STRING, amount {AMOUNT_TYPE}",
    "quarantine": f"{_FILE_KEY_DDL}, file_name STRING, reason STRING",
    "notices": f"{_FILE_KEY_DDL}, notice STRING, subject STRING, occurrences BIGINT",
}
_COUNT_COLUMN_TO_TABLE = {
    "fact_count": "facts",
    "line_count": "lines",
    "quality_count": "quality",
}


def open_ingest_store(spark: SparkSession, root: str) -> Store:
    """Open the store for the typed ``facts``, ``lines``, ``quality``, ``notices`` and ``quarantine`` tables."""
    return Store(spark, root, WORKBOOK_KEY, _SCHEMAS)


def ingest(landing: Landing, store: Store) -> DataFrame:
    """Load valid workbooks, quarantine the rest in full, and return one result row per workbook.

    The entire store is overwritten atomically, so the job is idempotent.
    """
    tables = landing.tables
    outcomes = stage(landing.load_outcomes.filter("status != 'ignored'"))
    loaded = outcomes.filter("outcome = 'loaded'")

    def filter_loaded(df: DataFrame) -> DataFrame:
        # A semi join would be pushed below the aggregation and shuffle rows before duplicates are combined map-side.
        return join_lookup(df, loaded.select(*WORKBOOK_KEY), WORKBOOK_KEY)

    store.reset(
        {
            "facts": filter_loaded(
                sku_sheet.build_workbook_facts(
                    tables.sku_rows, ADDITIVE_HEADERS, DESCRIPTIVE_HEADERS
                )
            ),
            "lines": filter_loaded(summary.parse_summary_lines(tables.sheet_rows)),
            "quality": quality.typed_rows(filter_loaded(tables.quality_rows)),
            "quarantine": outcomes.filter("outcome != 'loaded'").withColumnRenamed(
                "outcome", "reason"
            ),
            "notices": _build_notices(loaded, tables.sku_rows),
        }
    )
    for count_column, table in _COUNT_COLUMN_TO_TABLE.items():
        row_counts = (
            store.read(table)
            .groupBy(*WORKBOOK_KEY)
            .agg(*named_columns(**{count_column: "count(*)"}))
        )
        outcomes = outcomes.join(row_counts, list(WORKBOOK_KEY), "left")
    count_exprs = {
        column: only_if("outcome = 'loaded'", f"ifnull({column}, 0)")
        for column in _COUNT_COLUMN_TO_TABLE
    }
    return outcomes.select(
        *WORKBOOK_KEY, "file_name", "outcome", *named_columns(**count_exprs)
    )


def _build_notices(loaded: DataFrame, sku_rows: DataFrame) -> DataFrame:
    """Report non-fatal issues in loaded files: rows without a SKU, unknown columns and missing sheets."""
    null_sku_counts = (
        sku_rows.filter("sku IS NULL")
        .groupBy(*WORKBOOK_KEY)
        .count()
        .join(loaded, list(WORKBOOK_KEY), "left_semi")
    )
    missing_sheets = (
        f"explode(array_except(array({sql_literal_list(QUALITY_SHEETS)}), sheet_names))"
    )
    return (
        null_sku_counts.selectExpr(
            *WORKBOOK_KEY,
            "'rows_without_sku' AS notice",
            "'' AS subject",
            "count AS occurrences",
        )
        .union(
            loaded.selectExpr(
                *WORKBOOK_KEY, "'unknown_column'", "explode(unknown_columns)", "1"
            )
        )
        .union(loaded.selectExpr(*WORKBOOK_KEY, "'absent_sheet'", missing_sheets, "1"))
    )
