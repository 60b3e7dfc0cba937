"""Approximate portfolio metrics from mergeable sketches, for groups as large as a full month across all shops."""

from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns, only_if
from profitloom.layout import ITEM_KEY
from profitloom.operators.ordering import QUARTILES

# Quantile rank error is at most 1/2000 of the row count; distinct counts have a standard error of about 0.8%.
_QUANTILE_ACCURACY = 2000
_HLL_LOG_BUCKETS = 14


def estimate_portfolio_quartiles(sku_history: DataFrame) -> DataFrame:
    """Return approximate monthly quartiles of gross and margin across the SKUs of all shops."""
    measures = {"gross": "double(gross)", "margin": "double(profit_margin_pct)"}
    percentiles = f"array({', '.join(map(str, QUARTILES.values()))})"
    aggregates = {
        name: f"approx_percentile({expr}, {percentiles}, {_QUANTILE_ACCURACY})"
        for name, expr in measures.items()
    }
    quartiles = {
        f"{name}_{suffix}": f"{name}[{index}]"
        for name in measures
        for index, suffix in enumerate(QUARTILES)
    }
    monthly_stats = sku_history.groupBy("period_start").agg(
        *named_columns(sku_count="count(*)", **aggregates)
    )
    return monthly_stats.select(
        "period_start", "sku_count", *named_columns(**quartiles)
    )


def estimate_active_item_counts(
    sku_history: DataFrame, window_sizes: tuple[int, ...] = (3, 12)
) -> DataFrame:
    """Return each month's exact count of items with sales, plus an approximate distinct count per trailing window.

    One HyperLogLog sketch is built per month. Only the sketches, not the rows, are replicated into later windows.
    """
    monthly_sketches = (
        sku_history.filter("units > 0")
        .select("period_start", *ITEM_KEY)
        .distinct()
        .groupBy("period_start")
        .agg(
            *named_columns(
                items="count(*)",
                sketch=f"hll_sketch_agg(xxhash64({', '.join(ITEM_KEY)}), {_HLL_LOG_BUCKETS})",
            )
        )
    )
    estimates = {
        f"items_{size}m": f"hll_sketch_estimate(hll_union_agg({only_if(f'age < {size}', 'sketch')}))"
        for size in window_sizes
    }
    return (
        monthly_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_sizes) - 1})) AS age"
        )
        .selectExpr(
            "add_months(period_start, age) AS period_start", "age", "items", "sketch"
        )
        .groupBy("period_start")
        .agg(
            *named_columns(
                active_items="max(items) FILTER (WHERE age = 0)", **estimates
            )
        )
        .filter("active_items IS NOT NULL")
    )
