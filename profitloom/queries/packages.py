"""Queries that return the components of each run's analysis package as DataFrames.

Metrics, comparisons and flags are exported to a new directory under ``spark.checkpoint.dir`` and then read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.layout import HEADLINE_AMOUNTS, RUN_KEY, SUMMARY_LABELS
from profitloom.operators import metrics, package_content, package_text, trends
from profitloom.operators.runs import pair_lenses
from profitloom.plans.analysis import RULE_AMOUNTS
from profitloom.queries.result import build_analysis, load_landing, conform_to_schema
from profitloom.sources.exports import export_csv, export_json
from profitloom.sources.scratch import new_scratch_path, stage


def package_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's periods, lenses, source files, schema version and currency."""
    return conform_to_schema(
        package_content.run_metadata(
            pair_lenses(load_landing(spark, data_dir).workbooks)
        ),
        """shop_id BIGINT, period DATE, period_label STRING, period_end DATE, mom_label STRING, mom_start DATE,
        mom_end DATE, yoy_label STRING, yoy_start DATE, yoy_end DATE, run_type STRING, source_file STRING,
        schema_version STRING, currency STRING""",
    )


def package_channel_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's headline totals, costs as positive amounts, and four ratios to gross."""
    return conform_to_schema(
        package_content.channel_current(
            load_landing(spark, data_dir).stated_runs(SUMMARY_LABELS)
        ),
        """shop_id BIGINT, period DATE, gross DOUBLE, profit DOUBLE, ad_cost DOUBLE, affiliate DOUBLE, shipping DOUBLE,
        cogs DOUBLE, refund DOUBLE, units BIGINT, sold_orders BIGINT, profit_margin_pct DOUBLE, ad_pct_of_gross DOUBLE,
        affiliate_pct_of_gross DOUBLE, refund_rate_pct DOUBLE""",
    )


def package_channel_lenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's change in gross, profit, units and margin per lens, with the baseline values."""
    return conform_to_schema(
        package_content.channel_lenses(
            load_landing(spark, data_dir).stated_runs(HEADLINE_AMOUNTS)
        ),
        """shop_id BIGINT, period DATE, lens STRING, gross_pct DOUBLE, profit_pct DOUBLE, units_pct DOUBLE,
        margin_pts DOUBLE, baseline_gross DOUBLE, baseline_profit DOUBLE, baseline_units BIGINT,
        baseline_margin_pct DOUBLE""",
    )


def package_sku_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current month's SKU metrics and segments, using the package's column names and rounding."""
    facts = load_landing(spark, data_dir).facts(
        amounts=metrics.METRIC_AMOUNTS, descriptive=("product_name", "theme")
    )
    metrics_df = package_content.sku_metrics(
        metrics.assign_segments(stage(facts.filter("active")), RUN_KEY)
    )
    return conform_to_schema(
        export_csv(metrics_df, new_scratch_path(spark, "sku-metrics")),
        """shop_id BIGINT, period DATE, sku STRING, name STRING, theme STRING, units BIGINT, gross DOUBLE,
        profit DOUBLE, profit_margin_pct DOUBLE, ad_cost DOUBLE, profit_before_ads DOUBLE, break_even_roas DOUBLE,
        segment STRING""",
    )


def package_sku_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's profit change per lens, classified as material or noise."""
    comparisons = package_content.sku_comparisons(
        build_analysis(spark, data_dir, descriptive=["theme"]).scored()
    )
    return conform_to_schema(
        export_csv(comparisons, new_scratch_path(spark, "sku-comparisons"), "lens"),
        """shop_id BIGINT, period DATE, lens STRING, sku STRING, theme STRING, profit_current DOUBLE,
        profit_baseline DOUBLE, profit_delta DOUBLE, profit_delta_pct DOUBLE, units_delta BIGINT, materiality STRING""",
    )


def package_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly flags with their package kind, theme, lenses, suggested context and evidence."""
    analysis = build_analysis(spark, data_dir, RULE_AMOUNTS, descriptive=["theme"])
    flags = package_content.with_suggested_context(
        analysis.flags(), analysis.landing.notes
    )
    exported = export_json(
        package_text.flag_records(flags, (*RUN_KEY, "rule")),
        new_scratch_path(spark, "anomaly-flags"),
    )
    serialized_columns = {
        "lenses": F.array_join("lenses", ","),
        "evidence": F.to_json("evidence"),
    }
    return conform_to_schema(
        exported.withColumns(serialized_columns),
        """shop_id BIGINT, period DATE, rule STRING, sku STRING, detail STRING, kind STRING, severity STRING,
        theme STRING, lenses STRING, suggested_context STRING, evidence STRING""",
    )


def package_historical_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trends for each SKU sold in the run's month, covering that month and its five previous stored months."""
    landing = load_landing(spark, data_dir)
    facts = landing.facts(amounts=metrics.METRIC_AMOUNTS, descriptive=["theme"])
    return conform_to_schema(
        trends.package_trends(facts, landing.tables.sku_period_metrics),
        """shop_id BIGINT, period DATE, sku STRING, period_end DATE, theme STRING, period_label STRING, units BIGINT,
        gross DOUBLE, profit DOUBLE, profit_margin_pct DOUBLE, trailing_3m_profit DOUBLE, trailing_6m_avg_units DOUBLE,
        trend_direction STRING""",
    )
