"""Queries that apply the anomaly rules, individually or combined."""

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.sql import named_columns
from profitloom.layout import LOGISTICS_COSTS, RUN_KEY
from profitloom.operators import anomalies, metrics
from profitloom.plans.analysis import RULE_AMOUNTS
from profitloom.plans.landing import Landing
from profitloom.queries.result import build_analysis, load_landing, conform_to_schema
from profitloom.sources.scratch import stage


def flag_profit_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SKUs with a material YoY profit decline that the MoM change confirms (rule A) or masks (rule C)."""
    analysis = build_analysis(spark, data_dir)
    return conform_to_schema(
        analysis.evidence(analysis.scored(), "A", "C"),
        """shop_id BIGINT, period DATE, sku STRING, rule STRING, profit_delta_mom DOUBLE, profit_delta_yoy DOUBLE,
        gate DOUBLE""",
    )


def flag_margin_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shops (rule D1) and SKUs (rule D2) whose profit fell materially without a comparable drop in gross."""
    analysis = build_analysis(spark, data_dir)
    return conform_to_schema(
        analysis.evidence(analysis.scored(), "D1", "D2").withColumnRenamed(
            "detail", "lens"
        ),
        """shop_id BIGINT, period DATE, rule STRING, sku STRING, lens STRING, profit_change DOUBLE, gross_change DOUBLE,
        gate DOUBLE""",
    )


def flag_ad_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ad spend that rose as profit fell (E1), eliminates a margin (E2) or is concentrated on a declining SKU (E3)."""
    analysis = build_analysis(spark, data_dir, amounts=["ad_cost"])
    flags = analysis.evidence(analysis.scored(), "E1", "E2", "E3")
    amounts = named_columns(
        ad_amount="ifnull(ad_cost_change, ad_spend)",
        profit_amount="ifnull(profit_change, profit)",
    )
    return conform_to_schema(
        flags.withColumnRenamed("detail", "lens").select("*", *amounts),
        """shop_id BIGINT, period DATE, rule STRING, sku STRING, lens STRING, ad_amount DOUBLE, profit_amount DOUBLE,
        ad_share DOUBLE""",
    )


def flag_high_gross_low_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-gross SKUs whose margin is in the bottom quartile (rule F)."""
    facts = stage(load_landing(spark, data_dir).facts().filter("active"))
    return conform_to_schema(
        anomalies.get_rule_evidence(metrics.with_cut_points(facts, RUN_KEY), ["F"]),
        """shop_id BIGINT, period DATE, sku STRING, severity STRING, gross DOUBLE, profit DOUBLE, margin_pct DOUBLE,
        gross_p75 DOUBLE, margin_p25 DOUBLE""",
    )


def _find_cost_errors(landing: Landing) -> DataFrame:
    facts = landing.facts(amounts=("units", "gross", *LOGISTICS_COSTS))
    return anomalies.get_rule_evidence(facts, ["G"]).withColumnRenamed(
        "detail", "component"
    )


def flag_cost_setup_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logistics costs that individually exceed the SKU's gross, a likely data entry error (rule G)."""
    return conform_to_schema(
        _find_cost_errors(load_landing(spark, data_dir)),
        "shop_id BIGINT, period DATE, sku STRING, component STRING, cost DOUBLE, gross DOUBLE, ratio_to_gross DOUBLE",
    )


def recurring_cost_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost setup errors that recur month after month, with their total excess cost."""
    landing = load_landing(spark, data_dir)
    return conform_to_schema(
        anomalies.find_recurring_cost_errors(_find_cost_errors(landing), landing.runs),
        """shop_id BIGINT, sku STRING, component STRING, first_period DATE, last_period DATE, months BIGINT,
        excess_cost DOUBLE, still_open BOOLEAN""",
    )


def flag_against_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SKUs whose margin is below (rule I1), or whose ad intensity is above (rule I2), their trailing average."""
    analysis = build_analysis(spark, data_dir, amounts=["ad_cost"])
    candidates = analysis.scored().filter("active AND gross >= gate")
    flags = analysis.evidence(
        anomalies.with_trailing_metrics(
            candidates, analysis.landing.tables.sku_period_metrics
        ),
        "I1",
        "I2",
    )
    return conform_to_schema(
        flags.select("*", *named_columns(measure="IF(rule = 'I1', 'margin', 'ad')")),
        """shop_id BIGINT, period DATE, sku STRING, measure STRING, current_pct DOUBLE, trailing_pct DOUBLE,
        trail_rows BIGINT""",
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all anomaly flags for the monthly close, each with a human-readable reason."""
    return conform_to_schema(
        build_analysis(spark, data_dir, RULE_AMOUNTS).flags(),
        """shop_id BIGINT, period DATE, rule STRING, sku STRING, detail STRING, category STRING, severity STRING,
        direction STRING, reason STRING""",
    )


def detect_anomalies_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all anomaly flags for the monthly close, plus those based on each SKU's trailing history."""
    analysis = build_analysis(spark, data_dir, RULE_AMOUNTS)
    return conform_to_schema(
        analysis.flags(sku_history=analysis.landing.tables.sku_period_metrics),
        """shop_id BIGINT, period DATE, rule STRING, sku STRING, detail STRING, category STRING, severity STRING,
        direction STRING, reason STRING""",
    )


def flags_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each month's flags by SKU for triage."""
    return conform_to_schema(
        anomalies.summarize_flags_by_sku(
            build_analysis(spark, data_dir, RULE_AMOUNTS).flags()
        ),
        """shop_id BIGINT, period DATE, sku STRING, flag_count BIGINT, high_count BIGINT, worst_severity STRING,
        rules STRING, categories STRING""",
    )


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's flags by category and severity."""
    analysis = build_analysis(spark, data_dir, RULE_AMOUNTS)
    return conform_to_schema(
        anomalies.count_flags_by_category(analysis.runs, analysis.flags()),
        """shop_id BIGINT, period DATE, category STRING, flag_count BIGINT, high_count BIGINT, medium_count BIGINT,
        low_count BIGINT, flagged_skus BIGINT""",
    )


def flag_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each anomaly is new, ongoing or resolved at each close, and how long it has persisted."""
    analysis = build_analysis(spark, data_dir, RULE_AMOUNTS)
    return conform_to_schema(
        anomalies.track_flag_status(
            analysis.runs,
            analysis.flags(sku_history=analysis.landing.tables.sku_period_metrics),
        ),
        """shop_id BIGINT, period DATE, scope STRING, sku STRING, pipeline_rule_id STRING, kind STRING,
        previous_period DATE, status STRING, flag_count BIGINT, runs_flagged BIGINT, first_period DATE""",
    )


def flag_calendar_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each flagged SKU to calendar events for its theme that could explain the month's anomaly."""
    analysis = build_analysis(spark, data_dir, RULE_AMOUNTS, descriptive=["theme"])
    return conform_to_schema(
        anomalies.match_calendar_events(
            analysis.flags(), analysis.landing.tables.season_calendar
        ),
        """shop_id BIGINT, period DATE, sku STRING, theme STRING, event_count BIGINT, first_event STRING,
        unexplained BOOLEAN""",
    )
