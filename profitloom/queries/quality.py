"""Data quality queries for amounts that are missing from a month's figures or do not reconcile."""

from pyspark.sql import DataFrame, SparkSession

from profitloom.layout import SUMMARY_LABELS
from profitloom.operators import quality
from profitloom.plans.landing import Landing
from profitloom.queries.result import load_landing, conform_to_schema
from profitloom.sources.scratch import stage
from profitloom.sources.tables import Tables


def quality_sheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of each valid workbook's four quality sheets, by calendar month."""
    tables = Tables(spark, data_dir)
    return conform_to_schema(
        quality.sheet_totals(
            Landing(tables).workbooks.filter("status = 'valid'"), tables.quality_rows
        ),
        """shop_id BIGINT, file_id BIGINT, sheet STRING, about_period DATE, row_count BIGINT, amount DOUBLE,
        empty_sheet BOOLEAN""",
    )


def quality_sheet_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per run, quality sheet and month, escalating a large unsettled share to a caution."""
    tables = Tables(spark, data_dir)
    return conform_to_schema(
        quality.sheet_warnings(
            Landing(tables).stated_runs(["gross"]), tables.quality_rows
        ),
        """shop_id BIGINT, period DATE, code STRING, about_period DATE, source_lens STRING, amount DOUBLE,
        row_count BIGINT, share_of_gross DOUBLE, severity STRING""",
    )


def channel_caveats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ad cost not mapped to SKUs, unsettled fees, unallocated credits and unreconciled yearly bridges."""
    return conform_to_schema(
        quality.channel_caveats(
            load_landing(spark, data_dir).stated_runs(SUMMARY_LABELS)
        ),
        "shop_id BIGINT, period DATE, code STRING, about_period DATE, amount DOUBLE, severity STRING",
    )


def channel_caveats_with_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel caveats, falling back to figures in the Summary notes for missing line items."""
    return conform_to_schema(
        quality.channel_caveats(
            Landing(Tables(spark, data_dir), read_notes=True).stated_runs(
                SUMMARY_LABELS
            )
        ),
        "shop_id BIGINT, period DATE, code STRING, about_period DATE, amount DOUBLE, severity STRING",
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's warnings and caveats, with messages formatted for the package."""
    tables = Tables(spark, data_dir)
    return conform_to_schema(
        quality.quality_report(
            stage(Landing(tables).stated_runs(SUMMARY_LABELS)), tables.quality_rows
        ),
        """shop_id BIGINT, period DATE, code STRING, about_period DATE, severity STRING, amount DOUBLE,
        row_count BIGINT, affects STRING, code_total BIGINT, message STRING""",
    )


def data_quality_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the evidence for each warning in the data quality report into one row per figure."""
    tables = Tables(spark, data_dir)
    report = quality.quality_report(
        stage(Landing(tables).stated_runs(SUMMARY_LABELS)), tables.quality_rows
    )
    return conform_to_schema(
        report.selectExpr("*", "explode(evidence) AS (figure, value)"),
        "shop_id BIGINT, period DATE, code STRING, about_period DATE, figure STRING, value DOUBLE",
    )


def settlement_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders unsettled at each month-end close and those still unsettled at the next."""
    tables = Tables(spark, data_dir)
    return conform_to_schema(
        quality.settlement_followup(Landing(tables).runs, tables.quality_rows),
        """shop_id BIGINT, period DATE, open_orders BIGINT, open_amount DOUBLE, still_open_orders BIGINT,
        still_open_amount DOUBLE""",
    )
