"""Queries on the history store: trailing windows, trends and restatements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.periods import get_baseline_period
from profitloom.functions.sql import named_columns
from profitloom.layout import LENSES
from profitloom.operators import history, intervals, trends
from profitloom.operators.runs import explode_sides
from profitloom.operators.sku_sheet import build_side_facts
from profitloom.plans.landing import Landing
from profitloom.queries.result import conform_to_schema
from profitloom.sources.tables import Tables

DEFAULT_AS_OF = date(2025, 9, 1)


def trailing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior months available for each recorded month, and whether they fill a six-month window."""
    return conform_to_schema(
        history.trailing_periods(Tables(spark, data_dir).run_history, months=6),
        "shop_id BIGINT, period_start DATE, available BIGINT, sufficient BOOLEAN, periods STRING",
    )


def sku_trailing_history(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each SKU's last six stored months before ``as_of``, oldest first."""
    return conform_to_schema(
        history.get_sku_history_before(
            Tables(spark, data_dir).sku_period_metrics, as_of, months=6
        ),
        """shop_id BIGINT, sku STRING, period_start DATE, point_no BIGINT, period_end DATE, units BIGINT,
        gross DECIMAL(12, 2), profit DECIMAL(12, 2), profit_margin_pct DECIMAL(12, 4), ad_cost DECIMAL(12, 2)""",
    )


def channel_trailing_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    line_item: str | None = None
) -> DataFrame:
    """Return each shop's line items (or only ``line_item``) for its last three recorded months before ``as_of``."""
    tables = Tables(spark, data_dir)
    return conform_to_schema(
        history.get_channel_history_before(
            tables.run_history, tables.channel_period_metrics, as_of, 3, line_item
        ),
        """shop_id BIGINT, period_start DATE, line_item STRING, month_no BIGINT, period_end DATE, amount DECIMAL(14, 2),
        trailing_mean DOUBLE""",
    )


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing three- and six-month averages used as the baseline for each stored SKU-month."""
    return conform_to_schema(
        history.trailing_means(Tables(spark, data_dir).sku_period_metrics),
        """shop_id BIGINT, sku STRING, period_start DATE, prior_rows BIGINT, profit_avg_3 DOUBLE, profit_avg_6 DOUBLE,
        units_avg_6 DOUBLE, margin_avg_3 DOUBLE, margin_avg_6 DOUBLE""",
    )


def sku_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the package's long-format trend series, with trailing metrics and a trend direction per SKU-month."""
    return conform_to_schema(
        trends.trend_series(Tables(spark, data_dir).sku_period_metrics),
        """shop_id BIGINT, sku STRING, period_end DATE, theme STRING, period_label STRING, units BIGINT, gross DOUBLE,
        profit DOUBLE, profit_margin_pct DOUBLE, trailing_3m_profit DOUBLE, trailing_6m_avg_units DOUBLE,
        trend_direction STRING""",
    )


def baseline_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU metrics in a workbook's baseline month that differ from the values originally stored."""
    tables = Tables(spark, data_dir)
    baselines = history.filter_recorded_baselines(
        explode_sides(Landing(tables).runs, LENSES), tables.run_history
    )
    restatements = history.find_restatements(
        baselines,
        build_side_facts(tables.sku_rows, baselines),
        tables.sku_period_metrics,
    )
    return conform_to_schema(
        restatements.select(
            "*",
            *named_columns(
                lens="side", baseline_period=get_baseline_period("period", "side")
            )
        ),
        """shop_id BIGINT, period DATE, lens STRING, sku STRING, baseline_period DATE, change STRING,
        units_change BIGINT, gross_change DOUBLE, profit_change DOUBLE""",
    )


def decline_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive monthly profit declines per SKU."""
    return conform_to_schema(
        trends.decline_streaks(Tables(spark, data_dir).sku_period_metrics),
        """shop_id BIGINT, sku STRING, first_fall DATE, last_fall DATE, falls BIGINT, profit_before DOUBLE,
        profit_after DOUBLE, ongoing BOOLEAN""",
    )


def sku_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust outlier score for each month's profit relative to the SKU's previous six months."""
    return conform_to_schema(
        trends.outlier_scores(Tables(spark, data_dir).sku_period_metrics),
        """shop_id BIGINT, sku STRING, period_start DATE, profit DOUBLE, trail_median DOUBLE, trail_spread DOUBLE,
        score DOUBLE""",
    )


def sku_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear profit trend to each SKU's full history and report its R-squared."""
    return conform_to_schema(
        trends.trend_fit(Tables(spark, data_dir).sku_period_metrics),
        """shop_id BIGINT, sku STRING, points BIGINT, last_period DATE, slope DOUBLE, next_profit DOUBLE,
        r_squared DOUBLE""",
    )


def portfolio_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum line items across all shops per month, with like-for-like MoM and YoY changes."""
    return conform_to_schema(
        history.portfolio_statement(Tables(spark, data_dir).channel_period_metrics),
        """period_start DATE, line_item STRING, shops BIGINT, total DOUBLE, mom_shops BIGINT, mom_change DOUBLE,
        yoy_shops BIGINT, yoy_change DOUBLE""",
    )


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theme's monthly sales and the days covered by its calendar events, counting overlaps once."""
    tables = Tables(spark, data_dir)
    return conform_to_schema(
        intervals.compute_season_coverage(
            tables.season_calendar, tables.sku_period_metrics
        ),
        """theme STRING, period DATE, covered_days BIGINT, covered_share DOUBLE, longest_stretch BIGINT,
        event_count BIGINT, units BIGINT, gross DOUBLE, profit DOUBLE""",
    )
