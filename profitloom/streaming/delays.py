"""Monitor weekly workbook landing delays with bounded state and without dropping late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profitloom.functions.periods import (
    to_microseconds,
    microseconds_between,
    to_epoch_micros,
)
from profitloom.functions.sql import named_columns
from profitloom.layout import WORKBOOK_MONTH_KEY
from profitloom.operators.timeliness import (
    WEEK_KEY,
    build_delay_aggregates,
    compute_landing_delays,
    compute_weekly_delays,
)
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage
from profitloom.sources.store import Store
from profitloom.streaming.sink import apply_batches

OPEN_WEEKS = "open_weeks"
CLOSED_WEEKS = "closed_weeks"
LATE_FILES = "late_files"

_TOTALS_SCHEMA = """week_start DATE, lens STRING, files BIGINT, total_delay DECIMAL(30), max_delay BIGINT,
    overdue_files BIGINT, last_landed_at TIMESTAMP_NTZ"""
_FILE_SCHEMA = """shop_id BIGINT, file_id BIGINT, file_name STRING, period DATE, lens STRING, landed_at TIMESTAMP_NTZ,
    week_start DATE, delay BIGINT"""
# Windows are aligned to 1970-01-01, a Thursday, so shift them to start on Monday.
_WEEK_START_OFFSET = "4 days"


class DelayMonitor:
    """Maintains tables at ``root`` with delay metrics per landing week and lens.

    Each week is an event-time window. Once the watermark passes it, Spark evicts its state and its totals move
    permanently from the open weeks to the closed weeks. Files read after their week has closed are stored in ``late``.

    Args:
        spark: The Spark session.
        root: The monitor's root directory.
        grace_period: How long after the end of its month a file can land before it is overdue.
        lateness: The watermark delay, i.e. how far event time must pass the end of a week before the week is closed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grace_period: timedelta = timedelta(days=10),
        lateness: timedelta = timedelta(days=14),
    ):
        self.grace, self.lateness = grace_period, lateness
        self.store = Store(
            spark,
            f"{root}/weeks",
            WEEK_KEY,
            {OPEN_WEEKS: _TOTALS_SCHEMA, CLOSED_WEEKS: _TOTALS_SCHEMA},
        )
        self.late = Store(
            spark,
            f"{root}/late",
            WORKBOOK_MONTH_KEY,
            {LATE_FILES: _FILE_SCHEMA},
            month="period",
        )

    def follow(
        self, landed_files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start updating the tables from a stream of landed files.

        Spark does not report which rows it drops as late. To identify them, each micro-batch unions the file rows with
        the updated aggregates. A file is late if and only if it did not update an aggregate.
        """
        delays_df = compute_landing_delays(landed_files)
        weekly_df = (
            delays_df.select(
                "*",
                *named_columns(
                    event_time=f"timestamp_micros({to_epoch_micros('landed_at')})"
                ),
            )
            .withWatermark(
                "event_time", f"{to_microseconds(self.lateness)} microseconds"
            )
            .groupBy(
                F.window("event_time", "1 week", startTime=_WEEK_START_OFFSET),
                *WEEK_KEY,
            )
            .agg(*build_delay_aggregates(self.grace))
            .drop("window")
        )
        return apply_batches(
            weekly_df.unionByName(delays_df, allowMissingColumns=True),
            self.store,
            self._settle,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return combined totals of closed weeks, open weeks and late files as of the last committed micro-batch."""
        late_df = (
            self.late.read(LATE_FILES)
            .groupBy(*WEEK_KEY)
            .agg(*build_delay_aggregates(self.grace))
        )
        return compute_weekly_delays(
            self.store.read(CLOSED_WEEKS)
            .unionByName(self.store.read(OPEN_WEEKS))
            .unionByName(late_df)
        )

    def _settle(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. Late files are upserted first, by key, so a replay does not duplicate them."""
        open_weeks_df = self.store.read(OPEN_WEEKS)
        updates_df = batch_df.filter("files IS NOT NULL").select(*open_weeks_df.columns)
        late_df = join_lookup(
            batch_df.filter("files IS NULL"), updates_df, WEEK_KEY, "left_anti"
        )
        if not late_df.isEmpty():
            self.late.replace(late_df, {LATE_FILES: late_df})
        # Like Spark's watermark, use the max event time of previous batches. The week containing it is always open.
        max_event_time = open_weeks_df.agg(F.max("last_landed_at")).scalar()
        micros_since_week_end = microseconds_between(
            "CAST(week_start + 7 AS TIMESTAMP_NTZ)", "clock"
        )
        is_closed = f"ifnull({micros_since_week_end} >= {to_microseconds(self.lateness)}, false)"
        weekly_df = stage(
            open_weeks_df.join(updates_df, list(WEEK_KEY), "left_anti")
            .unionByName(updates_df)
            .withColumn("clock", max_event_time)
        )
        tables = {
            OPEN_WEEKS: weekly_df.filter(f"NOT {is_closed}"),
            CLOSED_WEEKS: weekly_df.filter(is_closed),
        }
        self.store.replace(weekly_df, tables, label)
