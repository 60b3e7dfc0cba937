"""Queries that parse a workbook's raw sheets into typed facts and line items, and validate the result."""

from pyspark.sql import DataFrame, SparkSession

from profitloom.layout import ADDITIVE_HEADERS, DESCRIPTIVE_HEADERS
from profitloom.operators import notes, revisions, sku_sheet, summary
from profitloom.queries.result import load_landing, conform_to_schema
from profitloom.sources.scratch import stage
from profitloom.sources.tables import Tables


def normalize_sku_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed fact row per workbook, month and SKU, for the full catalogue."""
    return conform_to_schema(
        sku_sheet.build_workbook_facts(
            Tables(spark, data_dir).sku_rows, ADDITIVE_HEADERS, DESCRIPTIVE_HEADERS
        ),
        """shop_id BIGINT, file_id BIGINT, period DATE, sku STRING, listing_ref STRING, product_ref STRING,
        stock_ref STRING, product_name STRING, category STRING, theme STRING, package_type STRING, profit DOUBLE,
        gross DOUBLE, units DOUBLE, sold_orders DOUBLE, other_income DOUBLE, refund DOUBLE, returned_units DOUBLE,
        returned_orders DOUBLE, discount DOUBLE, platform_shipping DOUBLE, referral_fee DOUBLE,
        affiliate_commission DOUBLE, refund_admin_fee DOUBLE, affiliate_ads_commission DOUBLE, promotion_fee DOUBLE,
        campaign_fee DOUBLE, ad_cost DOUBLE, order_postage DOUBLE, packing_supplies DOUBLE, return_shipping DOUBLE,
        other_expense DOUBLE, cogs DOUBLE, ocean_freight DOUBLE, customs DOUBLE, source_rows BIGINT, active BOOLEAN""",
    )


def sku_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cells that normalization drops, zero-fills or merges in each workbook."""
    return conform_to_schema(
        sku_sheet.audit_sku_rows(Tables(spark, data_dir).sku_rows),
        """shop_id BIGINT, file_id BIGINT, raw_rows BIGINT, keyless_rows BIGINT, bad_range_rows BIGINT,
        first_bad_row BIGINT, blank_cells BIGINT, junk_cells BIGINT, fact_count BIGINT, duplicate_groups BIGINT,
        merged_rows BIGINT""",
    )


def normalize_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each Summary sheet into one amount per month and line item."""
    return conform_to_schema(
        summary.parse_summary_lines(Tables(spark, data_dir).sheet_rows),
        "shop_id BIGINT, file_id BIGINT, period DATE, line_item STRING, amount DOUBLE",
    )


def period_selfcheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per workbook and month, for the full catalogue and for active SKUs."""
    return conform_to_schema(
        sku_sheet.compute_control_totals(
            sku_sheet.build_workbook_facts(Tables(spark, data_dir).sku_rows)
        ),
        """shop_id BIGINT, file_id BIGINT, period DATE, skus BIGINT, active_skus BIGINT, units DOUBLE, gross DOUBLE,
        profit DOUBLE, active_units DOUBLE, active_gross DOUBLE, active_profit DOUBLE, idle_loss_makers BIGINT""",
    )


def summary_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Summary line items that do not reconcile with their workbook's SKU sheet totals."""
    tables = Tables(spark, data_dir)
    valid_rows = sku_sheet.filter_valid_rows(
        sku_sheet.drop_dormant_rows(tables.sku_rows, ADDITIVE_HEADERS)
    )
    return conform_to_schema(
        summary.reconcile_summary_lines(
            summary.parse_summary_lines(tables.sheet_rows),
            sku_sheet.with_amounts(valid_rows, ADDITIVE_HEADERS),
        ),
        """shop_id BIGINT, file_id BIGINT, period DATE, line_item STRING, summary_amount DOUBLE, sku_total DOUBLE,
        gap DOUBLE""",
    )


def merged_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the Summary sheets of each run's workbooks into one channel statement."""
    landing = load_landing(spark, data_dir)
    return conform_to_schema(
        summary.merge_run_lines(
            landing.stated_runs(["profit"]),
            summary.parse_summary_lines(landing.tables.sheet_rows),
        ),
        "shop_id BIGINT, period DATE, about_period DATE, line_item STRING, amount DOUBLE, source_lens STRING",
    )


def summary_note_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mapped ad cost, unsettled referral fees and unallocated credits from the Summary notes."""
    return conform_to_schema(
        notes.extract_note_figures(Tables(spark, data_dir).sheet_rows),
        "shop_id BIGINT, file_id BIGINT, period DATE, line_item STRING, amount DOUBLE, note STRING",
    )


def _load_pairs_and_sku_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    landing = load_landing(spark, data_dir)
    pairs = stage(revisions.build_file_pairs(landing.workbooks))
    return (
        pairs,
        landing.tables.narrowed_to(revisions.unpivot_file_pairs(pairs)).sku_rows,
    )


def workbook_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU sheet rows added or removed by a re-export, or that differ between a month's two workbooks."""
    pairs, sku_rows = _load_pairs_and_sku_rows(spark, data_dir)
    return conform_to_schema(
        revisions.find_changed_rows(
            revisions.count_row_occurrences(pairs, sku_rows), sku_rows
        ),
        """shop_id BIGINT, period DATE, pairing STRING, old_file_id BIGINT, new_file_id BIGINT, change STRING,
        row_idx BIGINT, copies BIGINT, date_range STRING, sku STRING, listing_ref STRING, product_ref STRING,
        stock_ref STRING, product_name STRING, category STRING, theme STRING, package_type STRING, profit STRING,
        gross STRING, units STRING, sold_orders STRING, other_income STRING, refund STRING, returned_units STRING,
        returned_orders STRING, discount STRING, platform_shipping STRING, referral_fee STRING,
        affiliate_commission STRING, refund_admin_fee STRING, affiliate_ads_commission STRING, promotion_fee STRING,
        campaign_fee STRING, ad_cost STRING, order_postage STRING, packing_supplies STRING, return_shipping STRING,
        other_expense STRING, cogs STRING, ocean_freight STRING, customs STRING, unit_price STRING,
        unit_fixed_cost STRING, unit_cogs STRING, unit_freight STRING, unit_customs STRING, unit_postage STRING,
        unit_max_profit STRING, unit_net_profit STRING, unit_profit_pct STRING, return_rate STRING""",
    )


def workbook_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared, added and removed rows for each workbook pair compared by ``workbook_row_changes``."""
    pairs, sku_rows = _load_pairs_and_sku_rows(spark, data_dir)
    return conform_to_schema(
        revisions.count_changes(
            pairs, revisions.count_row_occurrences(pairs, sku_rows)
        ),
        """shop_id BIGINT, period DATE, pairing STRING, old_file_id BIGINT, new_file_id BIGINT, shared_rows BIGINT,
        added_rows BIGINT, removed_rows BIGINT""",
    )
