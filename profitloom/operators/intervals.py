"""Date interval operations and monthly coverage of the seasonal calendar.

An interval runs from ``first_day`` to ``last_day``, inclusive. Intervals are never exploded into one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns
from profitloom.layout import HEADLINE_AMOUNTS

_THEME_MONTH_KEY = ("theme", "period")


def split_by_month(intervals: DataFrame) -> DataFrame:
    """Split intervals at month boundaries and add each part's ``period``, so an overlap join becomes an equi-join."""
    period_cols = named_columns(
        period="explode(sequence(trunc(first_day, 'month'), last_day, INTERVAL 1 MONTH))"
    )
    clipped_bounds = named_columns(
        first_day="greatest(first_day, period)",
        last_day="least(last_day, last_day(period))",
    )
    other_cols = [
        column
        for column in intervals.columns
        if column not in ("first_day", "last_day")
    ]
    return intervals.select("*", *period_cols).select(
        *other_cols, "period", *clipped_bounds
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key and count the ``members`` of each merged interval.

    Uses gaps-and-islands ordered by ``first_day``: a new island starts when at least one uncovered day separates an
    interval from all earlier ones. Intervals with the same start are pre-aggregated, so the window has at most one row
    per day.
    """
    by_start_day = intervals.groupBy(*keys, "first_day").agg(
        *named_columns(
            last_day="max(last_day)", members=f"count(DISTINCT {member_col})"
        )
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first_day"
    max_prior_end = f"max(last_day) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        by_start_day.select(
            "*", *named_columns(after_gap=f"datediff(first_day, {max_prior_end}) > 1")
        )
        .select("*", *named_columns(stretch=f"count_if(after_gap) OVER ({window})"))
        .groupBy(*keys, "stretch")
        .agg(
            *named_columns(
                first_day="min(first_day)",
                last_day="max(last_day)",
                members="sum(members)",
            )
        )
        .drop("stretch")
    )


def explode_theme_events(calendar: DataFrame) -> DataFrame:
    """Return one interval per event and theme. An event with no end date lasts one day."""
    bounds = named_columns(
        first_day="start_date", last_day="ifnull(end_date, start_date)"
    )
    valid_events = calendar.select("event_id", "themes", *bounds).filter(
        "first_day <= last_day"
    )
    return valid_events.select(
        "*", *named_columns(theme="explode(array_compact(themes))")
    ).drop("themes")


def compute_season_coverage(calendar: DataFrame, sku_history: DataFrame) -> DataFrame:
    """Compute the distinct days covered by events and the sales totals for each theme and month with an event or a sale."""
    duration = "datediff(last_day, first_day) + 1"
    coverage = (
        merge_intervals(
            split_by_month(explode_theme_events(calendar)), _THEME_MONTH_KEY, "event_id"
        )
        .groupBy(*_THEME_MONTH_KEY)
        .agg(
            *named_columns(
                covered_days=f"sum({duration})",
                longest_stretch=f"max({duration})",
                event_count="sum(members)",
            )
        )
    )
    sales = (
        sku_history.filter("theme IS NOT NULL")
        .groupBy("theme", *named_columns(period="period_start"))
        .agg(
            *named_columns(**{amount: f"sum({amount})" for amount in HEADLINE_AMOUNTS})
        )
    )
    joined = coverage.join(sales, list(_THEME_MONTH_KEY), "full").fillna(0)
    return joined.select(
        "*", *named_columns(covered_share="covered_days / day(last_day(period))")
    )
