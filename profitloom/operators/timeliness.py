"""Workbook landing delays, measured from the end of the reporting month. Supports batch and streaming DataFrames."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from profitloom.functions.periods import to_microseconds, microseconds_between
from profitloom.functions.sql import named_columns
from profitloom.layout import WORKBOOK_KEY
from profitloom.operators.landing import parse_file_names

WEEK_KEY = ("week_start", "lens")


def compute_landing_delays(landed_files: DataFrame) -> DataFrame:
    """Return each validly named workbook with its ``week_start`` (Monday) and ``delay`` in microseconds, negative if early."""
    timing_columns = named_columns(
        week_start="trunc(date(landed_at), 'week')",
        delay=microseconds_between(
            "CAST(add_months(period, 1) AS TIMESTAMP_NTZ)", "landed_at"
        ),
    )
    workbooks = parse_file_names(landed_files).filter("name_fault IS NULL")
    return workbooks.select(
        *WORKBOOK_KEY, "file_name", "period", "lens", "landed_at", *timing_columns
    )


def build_delay_aggregates(grace_period: timedelta) -> list[Column]:
    """Return aggregates of landing delays. They are exact and mergeable, so a week can be aggregated incrementally."""
    return named_columns(
        files="count(*)",
        total_delay="sum(CAST(delay AS DECIMAL(20)))",
        max_delay="max(delay)",
        overdue_files=f"count_if(delay > {to_microseconds(grace_period)})",
        last_landed_at="max(landed_at)",
    )


def compute_weekly_delays(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial results of ``build_delay_aggregates`` into metrics per week and lens, with delays in days."""
    micros_per_day = f"{to_microseconds(timedelta(days=1))}D"
    return partial_aggregates.groupBy(*WEEK_KEY).agg(
        *named_columns(
            files="sum(files)",
            mean_delay_days=f"double(sum(total_delay)) / sum(files) / {micros_per_day}",
            max_delay_days=f"max(max_delay) / {micros_per_day}",
            overdue_files="sum(overdue_files)",
        )
    )
