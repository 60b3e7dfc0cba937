"""Queries on landed files: validation, MoM/YoY workbook pairing and readiness for the monthly close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.functions.sql import named_columns, sql_literal
from profitloom.layout import SKU_SHEET
from profitloom.operators import landing, preflight
from profitloom.operators.comparisons import build_sku_panel
from profitloom.operators.runs import (
    IS_PENDING,
    UNDATED_SIDES,
    mark_latest,
    pair_lenses,
    with_manifest_status,
)
from profitloom.plans.landing import Landing
from profitloom.queries.result import load_landing, conform_to_schema
from profitloom.sources.scratch import stage, stage_in_small_tasks
from profitloom.sources.tables import Tables


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's validation status, plus the periods and comparison type of valid workbooks."""
    return conform_to_schema(
        load_landing(spark, data_dir).workbooks,
        """shop_id BIGINT, file_id BIGINT, file_name STRING, status STRING, period DATE, baseline_period DATE,
        lens STRING""",
    )


def sheet_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected sheet is missing, empty or populated in each workbook."""
    tables = Tables(spark, data_dir)
    return conform_to_schema(
        landing.sheet_presence(
            tables.landed_files, tables.sheet_rows, tables.sku_rows, tables.quality_rows
        ),
        "shop_id BIGINT, file_id BIGINT, sheet STRING, required BOOLEAN, state STRING, data_rows BIGINT",
    )


def header_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU sheet's header row number, missing required columns and unknown columns."""
    headers = load_landing(spark, data_dir).workbooks.filter(
        landing.has_sheet_expr(sql_literal(SKU_SHEET))
    )
    return conform_to_schema(
        headers.withColumns(
            {
                column: F.array_join(column, "|")
                for column in ("missing_required", "unknown_columns")
            }
        ),
        "shop_id BIGINT, file_id BIGINT, header_row BIGINT, missing_required STRING, unknown_columns STRING",
    )


def lens_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MoM and YoY workbooks selected for each shop-month, and mark each shop's latest month."""
    return conform_to_schema(
        mark_latest(pair_lenses(load_landing(spark, data_dir).workbooks)),
        """shop_id BIGINT, period DATE, mom_file_id BIGINT, yoy_file_id BIGINT, main_file_id BIGINT,
        unused_files BIGINT, is_latest BOOLEAN""",
    )


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop-months that have valid workbooks but no completed close."""
    tables = Tables(spark, data_dir)
    runs = with_manifest_status(
        mark_latest(pair_lenses(Landing(tables).workbooks)), tables.run_manifest
    )
    derived_columns = named_columns(
        reason="IF(in_manifest, 'not_complete', 'new')",
        lenses="concat_ws(',', IF(has_mom, 'mom', NULL), IF(has_yoy, 'yoy', NULL))",
    )
    return conform_to_schema(
        runs.filter(IS_PENDING).select("*", *derived_columns),
        """shop_id BIGINT, period DATE, reason STRING, old_status STRING, lenses STRING, ready_at TIMESTAMP_NTZ,
        is_latest BOOLEAN""",
    )


def anchor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the MoM and YoY workbooks agree on the current month's totals, and return the differences."""
    landing_plan = load_landing(spark, data_dir)
    panel = build_sku_panel(
        landing_plan.tables.sku_rows, landing_plan.runs, sides=preflight.ANCHOR_SIDES
    )
    return conform_to_schema(
        preflight.check_anchor_totals(landing_plan.runs, panel).withColumnRenamed(
            "anchor", "status"
        ),
        """shop_id BIGINT, period DATE, status STRING, catalog_gross_gap DOUBLE, catalog_profit_gap DOUBLE,
        active_gross_gap DOUBLE, active_profit_gap DOUBLE, active_units_gap DOUBLE""",
    )


def run_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the close and report which shop-months are ready and why the others are blocked."""
    tables = Tables(spark, data_dir)
    runs = stage(Landing(tables).inspected_runs(preflight.VERDICT_LINES))
    panel = build_sku_panel(
        tables.sku_rows, runs, sides=(*preflight.ANCHOR_SIDES, *UNDATED_SIDES)
    )
    return conform_to_schema(
        preflight.with_verdict(
            preflight.check_anchor_totals(runs, stage_in_small_tasks(panel))
        ),
        "shop_id BIGINT, period DATE, verdict STRING, failed_file STRING, load_outcome STRING",
    )
