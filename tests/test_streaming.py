"""Tests that streaming results do not depend on input order, micro-batch boundaries, restarts or replays."""

import shutil
from collections.abc import Callable
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from profitloom.plans.landing import Landing
from profitloom.sources.store import Store
from profitloom.sources.tables import Tables
from profitloom.streaming.arrivals import ArrivalTracker
from profitloom.streaming.exposure import UnsettledExposure
from profitloom.streaming.sink import await_all
from profitloom.streaming.totals import ControlTotals
from tests.portfolio import APRIL, MARCH, Portfolio, sale
from tests.support import assert_same_rows, collect_rows, run_sql, read_table_rows


class StreamFeeder:
    """Copies the edge-case portfolio and streams one of its tables in shuffled batches."""

    def __init__(self, spark, source: str, input_dir: Path, table: str):
        shutil.copytree(
            source, input_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        self.source = source
        self.folder = input_dir
        self.table = table
        self.tables = Tables(spark, input_dir)
        self.rows = read_table_rows(source, table)
        Random(3).shuffle(self.rows)

    def play(self, store: Store, start_queries: Callable[[DataFrame], list]) -> None:
        """Stream one batch and fail right after its write, then restart to replay it and stream the rest."""
        original_replace = store.replace

        def write_then_crash(*args) -> None:
            original_replace(*args)
            raise OSError("made-up outage")

        Portfolio.append(self.folder, self.table, self.rows[0::3])
        store.replace = write_then_crash
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            await_all(*start_queries(self.tables.stream(self.table)))
        store.replace = original_replace
        for offset in (1, 2):
            Portfolio.append(self.folder, self.table, self.rows[offset::3])
        await_all(*start_queries(self.tables.stream(self.table, files_per_batch=1)))
        assert len(list(Path(store.root, "batches").iterdir())) == 3

    def assert_result(self, query_name: str, actual_df: DataFrame) -> None:
        columns, expected = run_sql(query_name, self.source)
        double_casts = {
            name: actual_df[name].cast("double")
            for name, dtype in actual_df.dtypes
            if dtype.startswith("decimal")
        }
        assert_same_rows(
            collect_rows(actual_df.withColumns(double_casts), *columns), expected
        )


def test_arrivals_match_batch_query(spark, awkward_dir, tmp_path):
    feeder = StreamFeeder(spark, awkward_dir, tmp_path / "input", "landed_files")
    tracker = ArrivalTracker(spark, str(tmp_path / "board"))
    feeder.play(tracker.store, lambda stream_df: [tracker.follow(stream_df)])
    feeder.assert_result("stream_workbook_arrivals", tracker.read())


def test_control_totals_match_batch_query_and_quarantine_invalid_rows(
    spark, awkward_dir, tmp_path
):
    feeder = StreamFeeder(spark, awkward_dir, tmp_path / "input", "sku_rows")
    totals = ControlTotals(spark, str(tmp_path / "totals"))
    feeder.play(totals.store, lambda stream_df: totals.follow(stream_df, feeder.tables))

    feeder.assert_result("stream_period_totals", totals.read())
    null_sku_count = sum(row["sku"] is None for row in feeder.rows)
    assert collect_rows(totals.quarantined().groupBy("reason").count()) == [
        ("bad_date_range", 1),
        ("no_sku", null_sku_count),
    ]


def test_unsettled_exposure_matches_batch_query(spark, awkward_dir, tmp_path):
    feeder = StreamFeeder(spark, awkward_dir, tmp_path / "input", "quality_rows")
    exposure = UnsettledExposure(spark, str(tmp_path / "exposure"))
    feeder.play(
        exposure.store,
        lambda stream_df: [exposure.follow(stream_df, Landing(feeder.tables))],
    )
    feeder.assert_result("stream_unsettled_exposure", exposure.read())


def test_exposure_moves_to_month_partition_and_compaction_skips_other_partitions(
    spark, tmp_path
):
    portfolio = Portfolio()
    input_dir = tmp_path / "input"
    portfolio.workbook(
        1,
        now=[sale("A", 1, 900, 1)],
        quality={"Orders Without Payout": [(1, "a", 5), (2, "b", 7)]},
    )
    march_row, april_row = portfolio.rows["quality_rows"]
    tables = Tables(spark, input_dir)
    exposure = UnsettledExposure(spark, str(tmp_path / "open"))

    def ingest_and_compact(**rows_by_table: list[dict]) -> set[str]:
        for table_name, new_rows in rows_by_table.items():
            Portfolio.append(input_dir, table_name, new_rows)
        await_all(exposure.follow(tables.stream("quality_rows"), Landing(tables)))
        exposure.store.compact()
        return set(exposure.read().inputFiles())

    ingest_and_compact(
        landed_files=[], sheet_rows=[], sku_rows=[], quality_rows=[march_row, april_row]
    )
    files_before = ingest_and_compact(
        landed_files=portfolio.rows["landed_files"],
        sheet_rows=portfolio.rows["sheet_rows"],
    )
    files_after = ingest_and_compact(quality_rows=[april_row])

    assert files_before - files_after and all(
        f"about_period={APRIL}" in file for file in files_before ^ files_after
    )
    assert collect_rows(exposure.store.read("exposure"), "about_period", "amount") == [
        (MARCH, 5),
        (APRIL, 14),
    ]


def test_rows_are_matched_to_late_arriving_workbook(spark, tmp_path):
    portfolio = Portfolio()
    for shop_id in (1, 2, 3):
        portfolio.workbook(
            shop_id,
            now=[sale("A", 1, 900, 1)],
            quality={"Orders Without Payout": [(2, "a", 500)]},
        )
    tables = Tables(spark, tmp_path / "input")
    exposure = UnsettledExposure(spark, str(tmp_path / "open"))
    totals = ControlTotals(spark, str(tmp_path / "totals"))

    def append_rows(table_names: tuple[str, str], *shop_ids: int) -> None:
        for name in table_names:
            Portfolio.append(
                tmp_path / "input",
                name,
                [row for row in portfolio.rows[name] if row["shop_id"] in shop_ids],
            )

    def start_queries(trigger_interval: str | None) -> list:
        exposure_query = exposure.follow(
            tables.stream("quality_rows"), Landing(tables), trigger_interval
        )
        return [
            exposure_query,
            *totals.follow(tables.stream("sku_rows"), tables, trigger_interval),
        ]

    def assert_matched_shops(*shop_ids: int) -> None:
        assert collect_rows(exposure.read(), "shop_id", "severity") == [
            (shop_id, "caution") for shop_id in shop_ids
        ]
        assert collect_rows(totals.read(), "shop_id", "gross_gap") == [
            (n, 100 if n in shop_ids else None) for n in (1, 2, 3)
        ]

    workbook_tables = ("landed_files", "sheet_rows")
    streamed_tables = ("sku_rows", "quality_rows")
    append_rows(workbook_tables)
    append_rows(streamed_tables, 1, 3)
    active_queries = start_queries("200 milliseconds")
    try:
        for query in active_queries:
            query.processAllAvailable()
        append_rows(workbook_tables, 1, 2)
        append_rows(streamed_tables, 2)
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert_matched_shops(1, 2)

    append_rows(workbook_tables, 3)
    await_all(*start_queries(None))
    assert_matched_shops(1, 2, 3)
