"""Monthly demand seasonality per theme, controlling for which SKUs were on sale.

The model is ``units = item level * month index``, fitted per theme by alternately updating levels and indexes. Items
that were on sale in the same calendar months affect each update only through their total units. The history is
therefore aggregated once into these *cohorts*, and each iteration scans only the cohorts. Arrays are ordered from
January to December.
"""

from functools import partial

from pyspark.sql import DataFrame

from profitloom.functions.sql import let, named_columns, total
from profitloom.layout import ITEM_KEY
from profitloom.skew import transform_by_group_size, join_lookup
from profitloom.sources.scratch import stage

_NEUTRAL_INDEXES = "array_repeat(1D, 12)"


def compute_seasonal_indexes(sku_history: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the ``seasonal_index`` per theme and calendar month with sales, normalized to a mean of 1 per theme."""
    in_month = "month_of_year = {m} + 1"
    item_aggs = named_columns(
        seen=_monthly_array_expr(f"count_if({in_month})"),
        sold=_monthly_array_expr(total("units", in_month)),
    )
    cohorts = stage(
        sku_history.filter("theme IS NOT NULL AND units > 0")
        .selectExpr(*ITEM_KEY, "theme", "units", "month(period_start) AS month_of_year")
        .groupBy(*ITEM_KEY, "theme")
        .agg(*item_aggs, *named_columns(units="sum(units)"))
        .groupBy("theme", "seen")
        .agg(
            *named_columns(
                items="count(*)",
                sold=_monthly_array_expr("sum(sold[{m}])"),
                units="sum(units)",
            )
        )
    )
    themes = transform_by_group_size(
        cohorts,
        ["theme"],
        partial(_fit_in_one_row, iterations),
        partial(_fit_by_joins, iterations),
    )
    mean_index = f"{_array_sum_expr('indexes')} / size(array_remove(rows, 0L))"
    return (
        themes.selectExpr(
            "theme",
            "indexes",
            f"{mean_index} AS mean_index",
            "posexplode(rows) AS (m, observations)",
        )
        .filter("observations > 0")
        .selectExpr(
            "theme",
            "m + 1 AS month_of_year",
            "observations",
            "indexes[m] / mean_index AS seasonal_index",
        )
    )


def _fit_in_one_row(iterations: int, cohorts: DataFrame) -> DataFrame:
    updated_totals = "zip_with(so_far, cohort.seen, (sum, rows) -> sum + rows * level)"
    add_cohort = let(
        "level", _cohort_level_expr("cohort.units", "cohort.seen"), updated_totals
    )
    expected = (
        f"reduce(cohorts, array_repeat(0D, 12), (so_far, cohort) -> {add_cohort})"
    )
    fitted = f"reduce(sequence(1, {iterations}), {_NEUTRAL_INDEXES}, (indexes, step) -> {_seasonal_indexes_expr(expected)})"
    themes = _aggregate_by_theme(
        cohorts, cohorts="sort_array(collect_list(struct(seen, units)))"
    )
    return themes.select("theme", "rows", *named_columns(indexes=fitted))


def _fit_by_joins(iterations: int, cohorts: DataFrame) -> DataFrame:
    def update_indexes(indexed_cohorts: DataFrame) -> DataFrame:
        cohort_levels = indexed_cohorts.select(
            "*", *named_columns(level=_cohort_level_expr("units", "seen"))
        )
        themes = _aggregate_by_theme(
            cohort_levels, expected=_monthly_array_expr("sum(seen[{m}] * level)")
        )
        return stage(
            themes.select(
                "theme",
                "rows",
                *named_columns(indexes=_seasonal_indexes_expr("expected")),
            )
        )

    themes = update_indexes(
        cohorts.select("*", *named_columns(indexes=_NEUTRAL_INDEXES))
    )
    for _ in range(iterations - 1):
        themes = update_indexes(join_lookup(cohorts, themes, ["theme"], "left"))
    return themes


def _aggregate_by_theme(df: DataFrame, **extra_aggs: str) -> DataFrame:
    aggs = named_columns(
        sold=_monthly_array_expr("sum(sold[{m}])"),
        rows=_monthly_array_expr("sum(seen[{m}] * items)"),
        **extra_aggs,
    )
    return df.groupBy("theme").agg(*aggs)


def _cohort_level_expr(units: str, month_counts: str) -> str:
    """Return SQL for a cohort's level given the current ``indexes``."""
    return f"{units} / {_array_sum_expr(f'zip_with({month_counts}, indexes, (rows, index) -> rows * index)')}"


def _seasonal_indexes_expr(expected: str) -> str:
    """Return SQL for each month's ratio of ``sold`` units to the units predicted by the levels alone."""
    return (
        f"zip_with(sold, {expected}, (actual, due) -> IF(actual > 0, actual / due, 0))"
    )


def _monthly_array_expr(template: str) -> str:
    """Return SQL for a 12-element array, formatting ``template`` with the month index ``{m}`` (0 for January)."""
    return f"array({', '.join(template.format(m=month) for month in range(12))})"


def _array_sum_expr(array: str) -> str:
    return f"reduce({array}, 0D, (sum, term) -> sum + term)"
