"""Month-over-month (MoM) and year-over-year (YoY) comparison queries for each run."""

from pyspark.sql import DataFrame, SparkSession

from profitloom.layout import BRIDGE_HEADERS, RUN_KEY, SUMMARY_LABELS
from profitloom.operators import anomalies, bridges, comparisons, metrics, summary
from profitloom.operators.runs import SIDES
from profitloom.queries.result import build_analysis, load_landing, conform_to_schema
from profitloom.sources.scratch import stage, stage_in_small_tasks


def materiality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the materiality threshold for profit changes per shop and month."""
    landing = load_landing(spark, data_dir)
    runs = stage(landing.stated_runs(["profit"]))
    runs_missing_profit = summary.with_side_statements(runs).filter(
        f"{summary.line_amount_expr('current', 'profit')} IS NULL"
    )
    totals = comparisons.compute_run_totals(
        landing.facts(amounts=("units", "profit"), runs=runs_missing_profit)
    )
    return conform_to_schema(
        comparisons.with_materiality_threshold(
            runs.join(totals, list(RUN_KEY), "left")
        ),
        "shop_id BIGINT, period DATE, period_profit DOUBLE, profit_source STRING, gate DOUBLE",
    )


def sku_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's MoM and YoY change in units, gross and profit, and whether it is new or lapsed."""
    landing = load_landing(spark, data_dir)
    return conform_to_schema(
        comparisons.with_deltas(
            comparisons.build_sku_panel(landing.tables.sku_rows, landing.runs).filter(
                "compared"
            )
        ),
        """shop_id BIGINT, period DATE, sku STRING, current_units DOUBLE, current_gross DOUBLE, current_profit DOUBLE,
        units_delta_mom DOUBLE, gross_delta_mom DOUBLE, profit_delta_mom DOUBLE, status_mom STRING,
        units_delta_yoy DOUBLE, gross_delta_yoy DOUBLE, profit_delta_yoy DOUBLE, status_yoy STRING""",
    )


def structural_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs whose MoM and YoY profit changes diverge materially, largest divergence first."""
    analysis = build_analysis(spark, data_dir)
    return conform_to_schema(
        anomalies.rank_movers(stage(analysis.evidence(analysis.scored(), "B"))),
        """shop_id BIGINT, period DATE, sku STRING, profit_delta_mom DOUBLE, profit_delta_yoy DOUBLE, divergence DOUBLE,
        mover_rank BIGINT""",
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each change in gross into volume, price, new SKU and lapsed SKU effects."""
    landing = load_landing(spark, data_dir)
    return conform_to_schema(
        bridges.revenue_bridge(
            landing.runs,
            comparisons.build_sku_panel(landing.tables.sku_rows, landing.runs),
        ),
        """shop_id BIGINT, period DATE, lens STRING, baseline_period DATE, total_change DOUBLE, volume_effect DOUBLE,
        price_effect DOUBLE, new_effect DOUBLE, lapsed_effect DOUBLE, residual DOUBLE, reconciles BOOLEAN""",
    )


def cost_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each profit change with the changes in the Summary sheet's monetary line items, with the residual."""
    return conform_to_schema(
        bridges.cost_bridge(load_landing(spark, data_dir).stated_runs(SUMMARY_LABELS)),
        """shop_id BIGINT, period DATE, lens STRING, baseline_period DATE, profit_change DOUBLE,
        sum_of_line_deltas DOUBLE, residual DOUBLE, reconciles BOOLEAN""",
    )


def cost_bridge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monetary line item's contribution to the profit change, in bridge order."""
    return conform_to_schema(
        bridges.cost_bridge_lines(
            load_landing(spark, data_dir).stated_runs(SUMMARY_LABELS)
        ),
        """shop_id BIGINT, period DATE, lens STRING, line_no BIGINT, line_item STRING, delta DOUBLE,
        pct_of_profit_delta DOUBLE""",
    )


def sku_margin_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each continuing SKU's margin change to its cost and fee line items, in percentage points."""
    facts = load_landing(spark, data_dir).facts(
        SIDES, ["units", "profit", *BRIDGE_HEADERS]
    )
    return conform_to_schema(
        bridges.compute_margin_drivers(
            stage_in_small_tasks(facts.filter("active AND gross > 0"))
        ),
        """shop_id BIGINT, period DATE, lens STRING, sku STRING, component STRING, current_pct DOUBLE,
        baseline_pct DOUBLE, effect_pts DOUBLE, margin_pts DOUBLE""",
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU counts and profit changes for each transition between action segments since each baseline."""
    facts = stage(
        load_landing(spark, data_dir)
        .facts(SIDES, metrics.METRIC_AMOUNTS)
        .filter("active")
    )
    return conform_to_schema(
        comparisons.segment_migration(
            metrics.assign_segments(facts, [*RUN_KEY, "side"])
        ),
        """shop_id BIGINT, period DATE, lens STRING, from_segment STRING, to_segment STRING, skus BIGINT,
        profit_delta DOUBLE""",
    )


def theme_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly results by product theme, with MoM and YoY profit changes."""
    facts = load_landing(spark, data_dir).facts(SIDES, descriptive=["theme"])
    return conform_to_schema(
        comparisons.with_gross_share(stage(comparisons.compute_theme_totals(facts))),
        """shop_id BIGINT, period DATE, theme STRING, active_skus BIGINT, gross DOUBLE, profit DOUBLE,
        margin_pct DOUBLE, gross_share DOUBLE, profit_delta_mom DOUBLE, profit_delta_yoy DOUBLE""",
    )


def ad_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much monthly ad spend goes to the top SKU, underperforming SKUs and SKUs with no sales."""
    facts = load_landing(spark, data_dir).facts(amounts=metrics.METRIC_AMOUNTS)
    return conform_to_schema(
        metrics.compute_ad_concentration(
            metrics.assign_segments(
                stage(facts.filter("active OR ad_cost < 0")), RUN_KEY
            )
        ),
        """shop_id BIGINT, period DATE, advertised_skus BIGINT, ad_spend DOUBLE, top_sku STRING, top_share DOUBLE,
        weak_share DOUBLE, idle_spend DOUBLE""",
    )
