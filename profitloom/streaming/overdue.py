"""Alerts for months whose second workbook is overdue."""

from collections.abc import Callable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from profitloom.functions.periods import (
    from_epoch_micros,
    to_microseconds,
    to_epoch_micros,
)
from profitloom.functions.sql import named_columns, sql_literal_list
from profitloom.layout import LENSES, RUN_KEY
from profitloom.operators.landing import parse_file_names
from profitloom.sources.store import Store
from profitloom.streaming.sink import apply_batches

_TABLE = "alerts"
_SCHEMA = """shop_id BIGINT, period DATE, missing_lens STRING, first_landed_at TIMESTAMP_NTZ, due_at TIMESTAMP_NTZ,
    status STRING, cleared_at TIMESTAMP_NTZ, cleared_by STRING"""
_STATE_SCHEMA = "earliest ARRAY<STRUCT<landed BIGINT, file_name STRING, lens STRING>>, is_overdue BOOLEAN"
_OUTPUT_SCHEMA = """shop_id BIGINT, day INT, is_overdue BOOLEAN, first_lens STRING, first BIGINT, due BIGINT, paired BIGINT,
    cleared_by STRING"""
_MAX_TIMESTAMP_MS = 2**63 // 1000


class OverdueAlerts:
    """Maintains alerts at ``root`` for months whose second lens did not land within ``timeout`` of the first.

    Deadlines use event time (the latest ``landed_at`` across all shops), never processing time. A month with only one
    lens sets an event-time timeout, so its alert fires even if no more of its files arrive. The missing workbook clears
    the alert, and an out-of-order file corrects or retracts it. This requires keeping two files in state per month.
    """

    def __init__(
        self, spark: SparkSession, root: str, timeout: timedelta = timedelta(hours=240)
    ):
        self.wait = timeout
        self.store = Store(spark, root, RUN_KEY, {_TABLE: _SCHEMA}, month="period")

    def follow(
        self, landed_files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start updating the table from a stream of landed files."""
        epoch_columns = named_columns(
            day="unix_date(period)", landed=to_epoch_micros("landed_at")
        )
        workbooks_df = parse_file_names(landed_files).where("name_fault IS NULL")
        files_df = workbooks_df.select("shop_id", "file_name", "lens", *epoch_columns)
        # The file rows have no event time, so Spark never drops them as late data.
        grouped_files = (
            _build_watermark_stream(landed_files)
            .unionByName(files_df, allowMissingColumns=True)
            .groupBy("shop_id", "day")
        )
        updates_df = grouped_files.applyInPandasWithState(
            _make_state_handler(to_microseconds(self.wait)),
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        return apply_batches(updates_df, self.store, self._record, trigger_interval)

    def read(self) -> DataFrame:
        """Read the alerts as of the last committed micro-batch."""
        return self.store.read(_TABLE)

    def _record(self, updates_df: DataFrame, label: str) -> None:
        alerts_df = updates_df.select(
            "*",
            *named_columns(
                period="date_from_unix_date(day)",
                missing_lens=f"array_remove(array({sql_literal_list(LENSES)}), first_lens)[0]",
                first_landed_at=from_epoch_micros("first"),
                due_at=from_epoch_micros("due"),
                status="IF(paired IS NULL, 'open', 'cleared')",
                cleared_at=from_epoch_micros("paired"),
            ),
        )
        if not updates_df.isEmpty():
            self.store.replace(
                alerts_df, {_TABLE: alerts_df.where("is_overdue")}, label
            )


def _build_watermark_stream(landed_files: DataFrame) -> DataFrame:
    """Build a stream that emits no rows and only advances the watermark.

    Watermarks and timeouts have millisecond precision, so microseconds are encoded as milliseconds for exact deadlines.
    """
    event_time_columns = named_columns(
        tick=f"timestamp_millis(least(greatest({to_epoch_micros('landed_at')}, 0), {_MAX_TIMESTAMP_MS}))"
    )
    return (
        landed_files.select(*event_time_columns)
        .withWatermark("tick", "0 seconds")
        .where("tick < timestamp_millis(0)")
    )


def _make_state_handler(timeout_micros: int) -> Callable:
    """Build the function called when a month receives files or times out. The closure is serialized to executors."""
    output_columns = StructType.fromDDL(_OUTPUT_SCHEMA).names

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_files, was_overdue = state.get if state.exists else ([], False)
        earliest_by_lens = {file[-1]: tuple(file) for file in stored_files}
        for batch in batches:
            for file in batch[["landed", "file_name", "lens"]].itertuples(
                index=False, name=None
            ):
                earliest_by_lens[file[-1]] = min(
                    earliest_by_lens.get(file[-1], file), file
                )
        (first_landed_at, _, first_lens), *later_files = files = sorted(
            earliest_by_lens.values()
        )
        paired_at, paired_file_name, _ = (
            later_files[0] if later_files else (None, None, None)
        )
        due_at = first_landed_at + timeout_micros
        is_overdue = due_at < (
            paired_at if later_files else state.getCurrentWatermarkMs()
        )
        state.update((files, is_overdue))
        if not later_files and not is_overdue:
            state.setTimeoutTimestamp(max(due_at, 1))
        if is_overdue or was_overdue:
            output_row = (
                *key,
                is_overdue,
                first_lens,
                first_landed_at,
                due_at,
                paired_at,
                paired_file_name,
            )
            yield pd.DataFrame([output_row], columns=output_columns, dtype=object)

    return update_state
