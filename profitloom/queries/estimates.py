"""Estimation queries: product identity resolution, seasonality, approximate aggregates and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from profitloom.operators import sketches
from profitloom.operators.forecast import UnitsModel
from profitloom.operators.identity import resolve_identity_groups
from profitloom.operators.lapse import LapseModel, build_lapse_examples
from profitloom.operators.seasonality import compute_seasonal_indexes
from profitloom.queries.result import conform_to_schema
from profitloom.sources.scratch import stage
from profitloom.sources.tables import Tables

DEFAULT_CUTOFF = date(2025, 1, 1)


def sku_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKU codes linked by shared listings, so a renamed SKU is not treated as one lapsed and one new product."""
    return conform_to_schema(
        resolve_identity_groups(Tables(spark, data_dir).sku_rows),
        "shop_id BIGINT, sku STRING, group_sku STRING, group_skus BIGINT, group_listings BIGINT",
    )


def theme_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's seasonal index per calendar month."""
    return conform_to_schema(
        compute_seasonal_indexes(Tables(spark, data_dir).sku_period_metrics),
        "theme STRING, month_of_year BIGINT, observations BIGINT, seasonal_index DOUBLE",
    )


def approx_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate portfolio-wide quartiles of gross and margin per month."""
    return conform_to_schema(
        sketches.estimate_portfolio_quartiles(
            Tables(spark, data_dir).sku_period_metrics
        ),
        """period_start DATE, sku_count BIGINT, gross_p25 DOUBLE, gross_p50 DOUBLE, gross_p75 DOUBLE, margin_p25 DOUBLE,
        margin_p50 DOUBLE, margin_p75 DOUBLE""",
    )


def approx_active_sku_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct SKUs sold per month, with approximate counts for the trailing three and twelve months."""
    return conform_to_schema(
        sketches.estimate_active_item_counts(
            Tables(spark, data_dir).sku_period_metrics
        ),
        "period_start DATE, active_items BIGINT, items_3m BIGINT, items_12m BIGINT",
    )


def units_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast units one step ahead for months from ``cutoff`` onward, training on earlier months."""
    sku_history = Tables(spark, data_dir).sku_period_metrics
    return conform_to_schema(
        UnitsModel.train(sku_history, before=cutoff).predict(sku_history, since=cutoff),
        """shop_id BIGINT, sku STRING, period_start DATE, actual_units BIGINT, naive_units BIGINT,
        predicted_units DOUBLE""",
    )


def lapse_risk(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each SKU's probability of no sales next month from ``cutoff`` onward, training on earlier outcomes."""
    tables = Tables(spark, data_dir)
    examples = stage(
        build_lapse_examples(tables.sku_period_metrics, tables.run_history)
    )
    return conform_to_schema(
        LapseModel.train(examples, before=cutoff).score(examples, since=cutoff),
        "shop_id BIGINT, sku STRING, period_start DATE, lapsed BOOLEAN, lapse_probability DOUBLE",
    )
