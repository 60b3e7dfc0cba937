"""Tests for the event-time streams: weekly landing delays and overdue workbook alerts."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from profitloom.sources.tables import Tables
from profitloom.streaming.delays import (
    CLOSED_WEEKS,
    LATE_FILES,
    OPEN_WEEKS,
    DelayMonitor,
)
from profitloom.streaming.overdue import OverdueAlerts
from profitloom.streaming.sink import await_all
from tests.portfolio import Portfolio
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
    read_table_rows,
)

MOM = "2025.03 vs 2025.04.xlsm"
YOY = "2024.04 vs 2025.04.xlsm"
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(autouse=True)
def far_from_utc(spark):
    """Use a non-UTC session time zone, which must not affect results. Two state partitions keep batches fast."""
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": 2,
        },
    ):
        yield


def datetime_in_may(day: int) -> datetime:
    return datetime(2025, 5, day)


class LandingFolder:
    """Simulates files landing in batches, restarting the streaming job for each delivery."""

    def __init__(self, spark, input_dir: Path, job: DelayMonitor | OverdueAlerts):
        self.folder = input_dir
        self.tables = Tables(spark, input_dir)
        self.job = job
        self.portfolio = Portfolio()

    def land(self, *files: tuple[int, str, datetime]):
        for shop_id, file_name, landed_at in files:
            self.portfolio.file(shop_id, file_name, landed_at=landed_at)
        return self.read(self.portfolio.rows.pop("landed_files"))

    def read(self, *batches: list[dict]):
        for rows in batches:
            Portfolio.append(self.folder, "landed_files", rows)
        query = self.job.follow(self.tables.stream("landed_files", files_per_batch=1))
        await_all(query)
        return query

    def replay(self, rows: list[dict]) -> None:
        """Stream the rows in approximate event-time order with some late data, failing once right after a write."""
        rng = Random(7)
        original_replace = self.job.store.replace
        rows = sorted(
            rows,
            key=lambda row: row["landed_at"]
            + timedelta(days=rng.choice([0, 0, 0, 20, 200])),
        )
        first_batch, *remaining_batches = (
            rows[n * len(rows) // 3 : (n + 1) * len(rows) // 3] for n in range(3)
        )

        def write_then_crash(*args) -> None:
            original_replace(*args)
            raise OSError("made-up outage")

        self.job.store.replace = write_then_crash
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            self.read(first_batch)
        self.job.store.replace = original_replace
        self.read(*remaining_batches)


def test_weekly_window_closes_once_and_late_files_are_stored_separately(
    spark, tmp_path
):
    monitor = DelayMonitor(spark, str(tmp_path / "delays"), lateness=timedelta(days=2))
    folder = LandingFolder(spark, tmp_path / "input", monitor)

    def get_weekly_counts(table: str) -> list[tuple]:
        return [
            (start.day, file_count)
            for start, file_count in collect_rows(
                monitor.store.read(table), "week_start", "files"
            )
        ]

    folder.land(
        (1, MOM, datetime_in_may(5)),
        (2, MOM, datetime_in_may(11)),
        (3, MOM, datetime_in_may(14) - ONE_MICROSECOND),
    )
    assert (get_weekly_counts(CLOSED_WEEKS), get_weekly_counts(OPEN_WEEKS)) == (
        [],
        [(5, 2), (12, 1)],
    )

    query = folder.land(
        (4, MOM, datetime_in_may(11) + ONE_MICROSECOND), (5, MOM, datetime_in_may(14))
    )
    assert (get_weekly_counts(CLOSED_WEEKS), get_weekly_counts(OPEN_WEEKS)) == (
        [(5, 3)],
        [(12, 2)],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1

    query = folder.land(
        (6, MOM, datetime_in_may(9)), (7, YOY, datetime(2025, 4, 29, 12))
    )
    assert (get_weekly_counts(CLOSED_WEEKS), get_weekly_counts(OPEN_WEEKS)) == (
        [(5, 3)],
        [(12, 2)],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert collect_rows(monitor.late.read(LATE_FILES), "shop_id") == [(6,), (7,)]
    assert collect_rows(monitor.read()) == [
        (date(2025, 4, 28), "yoy", 1, -1.5, -1.5, 0),
        (date(2025, 5, 5), "mom", 4, pytest.approx(8), pytest.approx(10), 1),
        (date(2025, 5, 12), "mom", 2, pytest.approx(13), 13, 2),
    ]


def test_delays_match_batch_query_with_late_data_and_restart(
    spark, sample_dir, tmp_path
):
    monitor = DelayMonitor(spark, str(tmp_path / "delays"))
    LandingFolder(spark, tmp_path / "input", monitor).replay(
        read_table_rows(sample_dir, "landed_files")
    )

    assert_same_rows(
        collect_rows(monitor.read()), run_sql("stream_landing_delays", sample_dir)[1]
    )
    assert (
        monitor.late.read(LATE_FILES).count() > 10
        and monitor.store.read(OPEN_WEEKS).count() <= 6
    )


def test_alert_is_raised_on_event_time_then_cleared_corrected_or_retracted(
    spark, tmp_path
):
    alerts = OverdueAlerts(spark, str(tmp_path / "alerts"))
    folder = LandingFolder(spark, tmp_path / "input", alerts)

    def get_current_alerts() -> list[tuple]:
        return collect_rows(
            alerts.read(), "shop_id", "missing_lens", "due_at", "status", "cleared_by"
        )

    folder.land(
        *((shop_id, MOM, datetime_in_may(12)) for shop_id in (1, 2, 3, 4)),
        (9, "notes.txt", datetime_in_may(22)),
    )
    assert get_current_alerts() == []

    folder.land((9, "more notes.txt", datetime_in_may(22) + ONE_MICROSECOND))
    assert get_current_alerts() == [
        (shop_id, "yoy", datetime_in_may(22), "open", None) for shop_id in (1, 2, 3, 4)
    ]

    folder.land(
        (1, f"b {YOY}", datetime_in_may(25)),
        (1, f"a {YOY}", datetime_in_may(25)),
        (2, YOY, datetime_in_may(22)),
        (3, YOY, datetime_in_may(1)),
    )
    assert get_current_alerts() == [
        (1, "yoy", datetime_in_may(22), "cleared", f"a {YOY}"),
        (3, "mom", datetime_in_may(11), "cleared", MOM),
        (4, "yoy", datetime_in_may(22), "open", None),
    ]


def test_alerts_match_batch_query_with_late_data_and_restart(
    spark, sample_dir, tmp_path
):
    alerts = OverdueAlerts(spark, str(tmp_path / "alerts"))
    LandingFolder(spark, tmp_path / "input", alerts).replay(
        read_table_rows(sample_dir, "landed_files")
    )
    assert_same_rows(
        collect_rows(alerts.read()), run_sql("stream_overdue_workbooks", sample_dir)[1]
    )
