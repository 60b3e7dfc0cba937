"""Queries for the metrics, ranks and action segments of active SKUs, per workbook and month."""

from pyspark.sql import DataFrame, SparkSession

from profitloom.layout import WORKBOOK_MONTH_KEY
from profitloom.operators import metrics, statement
from profitloom.operators.sku_sheet import (
    build_active_facts,
    compute_control_totals,
    build_workbook_facts,
)
from profitloom.queries.result import load_landing, conform_to_schema
from profitloom.sources.scratch import stage_in_small_tasks
from profitloom.sources.tables import Tables


def sku_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin, ad spend, profit before ads and break-even return on ad spend for each active SKU."""
    sku_rows = Tables(spark, data_dir).sku_rows
    facts = build_workbook_facts(
        sku_rows, metrics.METRIC_AMOUNTS, ("product_name", "theme", "category")
    )
    return conform_to_schema(
        metrics.with_ad_economics(metrics.with_margin(facts.filter("active"))),
        """shop_id BIGINT, file_id BIGINT, period DATE, sku STRING, product_name STRING, theme STRING, category STRING,
        units DOUBLE, gross DOUBLE, profit DOUBLE, ad_spend DOUBLE, profit_before_ads DOUBLE, profit_margin_pct DOUBLE,
        contribution_margin DOUBLE, breakeven_roas DOUBLE""",
    )


def sku_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by gross, profit and margin within each workbook and month. Ties share a rank."""
    facts = stage_in_small_tasks(build_active_facts(Tables(spark, data_dir).sku_rows))
    return conform_to_schema(
        metrics.rank_active_facts(facts, WORKBOOK_MONTH_KEY),
        """shop_id BIGINT, file_id BIGINT, period DATE, sku STRING, rank_by_gross BIGINT, rank_by_profit BIGINT,
        rank_by_margin BIGINT""",
    )


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact gross and margin quartiles used to segment each month's SKUs."""
    facts = stage_in_small_tasks(build_workbook_facts(Tables(spark, data_dir).sku_rows))
    return conform_to_schema(
        compute_control_totals(facts).join(
            metrics.cut_points(facts, WORKBOOK_MONTH_KEY),
            list(WORKBOOK_MONTH_KEY),
            "left",
        ),
        """shop_id BIGINT, file_id BIGINT, period DATE, active_skus BIGINT, gross_p25 DOUBLE, gross_p50 DOUBLE,
        gross_p75 DOUBLE, margin_p25 DOUBLE, margin_p50 DOUBLE, margin_p75 DOUBLE""",
    )


def sku_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each SKU an action segment: pause ads, scale, test more, fix, deprioritize or steady."""
    facts = stage_in_small_tasks(
        build_active_facts(Tables(spark, data_dir).sku_rows, metrics.METRIC_AMOUNTS)
    )
    return conform_to_schema(
        metrics.assign_segments(facts, WORKBOOK_MONTH_KEY),
        """shop_id BIGINT, file_id BIGINT, period DATE, sku STRING, gross DOUBLE, profit DOUBLE,
        profit_margin_pct DOUBLE, segment STRING""",
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SKU count, gross and profit per segment, including empty segments."""
    facts = stage_in_small_tasks(
        build_workbook_facts(Tables(spark, data_dir).sku_rows, metrics.METRIC_AMOUNTS)
    )
    return conform_to_schema(
        metrics.compute_segment_totals(
            metrics.assign_segments(facts, WORKBOOK_MONTH_KEY), WORKBOOK_MONTH_KEY
        ),
        "shop_id BIGINT, file_id BIGINT, period DATE, segment STRING, skus BIGINT, gross DOUBLE, profit DOUBLE",
    )


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, landed costs, profit and returns per unit from the aggregated amounts."""
    return conform_to_schema(
        metrics.with_unit_economics(
            build_active_facts(Tables(spark, data_dir).sku_rows, metrics.UNIT_AMOUNTS)
        ),
        """shop_id BIGINT, file_id BIGINT, period DATE, sku STRING, price_per_unit DOUBLE, cogs_per_unit DOUBLE,
        freight_per_unit DOUBLE, customs_per_unit DOUBLE, profit_per_unit DOUBLE, return_rate DOUBLE""",
    )


def category_theme_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each month's profit and loss by shop, category and theme, with subtotals and a portfolio total."""
    facts = load_landing(spark, data_dir).facts(
        amounts=statement.AMOUNTS, descriptive=statement.DESCRIPTIVE_COLUMNS
    )
    return conform_to_schema(
        statement.build_statement(stage_in_small_tasks(facts)),
        """period DATE, level STRING, shop_id BIGINT, category STRING, theme STRING, skus BIGINT, active_skus BIGINT,
        units DOUBLE, gross DOUBLE, refund DOUBLE, platform_shipping DOUBLE, referral_fee DOUBLE,
        affiliate_commission DOUBLE, refund_admin_fee DOUBLE, affiliate_ads_commission DOUBLE, promotion_fee DOUBLE,
        campaign_fee DOUBLE, ad_cost DOUBLE, order_postage DOUBLE, packing_supplies DOUBLE, return_shipping DOUBLE,
        other_expense DOUBLE, cogs DOUBLE, ocean_freight DOUBLE, customs DOUBLE, profit DOUBLE, margin_pct DOUBLE""",
    )
