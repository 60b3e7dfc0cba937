"""Query wrappers for the streaming jobs.

Each query processes all available input, writes to a new directory under ``spark.checkpoint.dir`` and returns the
job's output table. To process input continuously, use ``profitloom.streaming`` or the command line.
"""

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.sql import named_columns
from profitloom.plans.history import history_store, month_summaries
from profitloom.plans.landing import Landing
from profitloom.queries.result import conform_to_schema
from profitloom.sources.scratch import new_scratch_path
from profitloom.sources.tables import Tables
from profitloom.streaming.arrivals import ArrivalTracker
from profitloom.streaming.delays import DelayMonitor
from profitloom.streaming.exposure import UnsettledExposure
from profitloom.streaming.history import STREAM_SOURCE, start_history_stream
from profitloom.streaming.overdue import OverdueAlerts
from profitloom.streaming.sink import await_all
from profitloom.streaming.totals import ControlTotals


def stream_workbook_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which lenses have landed for each shop and month, and when the pair was completed."""
    tracker = ArrivalTracker(spark, new_scratch_path(spark, "arrivals"))
    await_all(tracker.follow(Tables(spark, data_dir).stream("landed_files")))
    return conform_to_schema(
        tracker.read(),
        """shop_id BIGINT, period DATE, mom_files BIGINT, yoy_files BIGINT, mom_file STRING, yoy_file STRING,
        first_landed_at TIMESTAMP_NTZ, paired_at TIMESTAMP_NTZ""",
    )


def stream_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workbook landing delays after month end per week and lens, and count those over ten days."""
    monitor = DelayMonitor(spark, new_scratch_path(spark, "delays"))
    await_all(monitor.follow(Tables(spark, data_dir).stream("landed_files")))
    return conform_to_schema(
        monitor.read(),
        """week_start DATE, lens STRING, files BIGINT, mean_delay_days DOUBLE, max_delay_days DOUBLE,
        overdue_files BIGINT""",
    )


def stream_overdue_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report months whose second workbook was missing ten days after the first, and whether it has since landed."""
    alerts = OverdueAlerts(spark, new_scratch_path(spark, "overdue"))
    await_all(alerts.follow(Tables(spark, data_dir).stream("landed_files")))
    return conform_to_schema(
        alerts.read(),
        """shop_id BIGINT, period DATE, missing_lens STRING, first_landed_at TIMESTAMP_NTZ, due_at TIMESTAMP_NTZ,
        status STRING, cleared_at TIMESTAMP_NTZ, cleared_by STRING""",
    )


def stream_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of SKU rows per workbook and month, with the difference from the Summary's gross."""
    tables = Tables(spark, data_dir)
    totals = ControlTotals(spark, new_scratch_path(spark, "totals"))
    await_all(*totals.follow(tables.stream("sku_rows"), tables))
    return conform_to_schema(
        totals.read(),
        """shop_id BIGINT, file_id BIGINT, period DATE, row_count BIGINT, units DOUBLE, gross DOUBLE, profit DOUBLE,
        gross_gap DOUBLE""",
    )


def stream_unsettled_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unsettled orders per workbook and month, with a caution at 10% or more of the month's gross."""
    tables = Tables(spark, data_dir)
    exposure = UnsettledExposure(spark, new_scratch_path(spark, "exposure"))
    await_all(exposure.follow(tables.stream("quality_rows"), Landing(tables)))
    return conform_to_schema(
        exposure.read(),
        """shop_id BIGINT, file_id BIGINT, about_period DATE, row_count BIGINT, amount DOUBLE, share_of_gross DOUBLE,
        severity STRING""",
    )


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert workbooks into the history store as they land, then return a summary of each stored month."""
    tables = Tables(spark, data_dir)
    store = history_store(spark, new_scratch_path(spark, "history"), earlier=tables)
    await_all(start_history_stream(tables.stream("landed_files"), tables, store))
    return conform_to_schema(
        month_summaries(store).select(
            "*", *named_columns(from_stream=f"recorded_by <=> '{STREAM_SOURCE}'")
        ),
        """shop_id BIGINT, period_start DATE, source_file STRING, from_stream BOOLEAN, sku_count BIGINT,
        sku_profit DOUBLE, line_count BIGINT""",
    )
