"""Tests for the store's atomic multi-table replace-by-key writes, and for staging folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from profitloom.concurrency import run_concurrently
from profitloom.sources.scratch import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    stage,
    temporary_stages,
)
from profitloom.sources.store import Store
from tests.support import collect_rows

SCHEMA = "key INT, value STRING"


@pytest.fixture
def rows(spark):
    def build_df(*values: str):
        explode_expr = f"explode(CAST(array({', '.join(map(repr, values))}) AS ARRAY<STRING>)) AS value"
        return (
            spark.range(1)
            .selectExpr(explode_expr)
            .selectExpr("int(left(value, 1)) AS key", "value")
        )

    return build_df


@pytest.fixture
def store(spark, tmp_path, rows):
    base_tables = {"left": rows("1a", "2a", "3a")}
    return Store(
        spark, str(tmp_path), ["key"], {"left": SCHEMA, "right": SCHEMA}, base_tables
    )


def values(store: Store) -> list[list[str]]:
    return [
        [value for (value,) in collect_rows(store.read(table), "value")]
        for table in ("left", "right")
    ]


def test_replace_overwrites_or_deletes_all_rows_for_key(store, rows):
    assert values(store) == [["1a", "2a", "3a"], []]
    store.replace(rows("1", "2"), {"left": rows("1b", "1c"), "right": rows("1b", "2b")})
    snapshot_df = store.read("left")
    store.replace(rows("1"), {"left": rows("1d"), "right": rows()})

    assert values(store) == [["1d", "3a"], ["2b"]]
    assert snapshot_df.count() == 3


def test_failed_write_leaves_all_tables_unchanged(store, rows):
    failing_df = rows("1b").selectExpr(
        "key", "string(raise_error('disk full')) AS value"
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.replace(
            rows("1"), {"left": rows("1b"), "right": failing_df}, label="first"
        )

    assert values(store) == [["1a", "2a", "3a"], []]
    assert not store.has_applied("first")
    assert len(store.unused_folders()) == 1


def test_all_tables_must_be_written_together(store, rows):
    with pytest.raises(ValueError, match="right"):
        store.replace(rows("1"), {"left": rows("1b")})


def test_compact_preserves_rows_and_reset_discards_them(store, rows):
    store.replace(rows("1"), {"left": rows("1b"), "right": rows("1b")}, label="first")
    store.compact()
    assert values(store) == [["1b", "2a", "3a"], ["1b"]]
    assert store.has_applied("first") and len(store.unused_folders()) == 1

    store.reset({"left": rows("4c", "5c"), "right": rows()})
    store.replace(rows("4"), {"left": rows("4d"), "right": rows()})
    assert values(store) == [["4d", "5c"], []]


def test_read_scans_at_most_max_batches_folders(spark, tmp_path, rows):
    store = Store(spark, str(tmp_path), ["key"], {"only": SCHEMA}, max_batches=4)
    for batch_id in range(20):
        updates_df = rows(f"{batch_id % 10}-{batch_id}")
        store.replace(updates_df, {"only": updates_df}, f"stream-{batch_id}")
        assert (
            len(
                {
                    file.split("batch=")[1][:8]
                    for file in store.read("only").inputFiles()
                }
            )
            <= 4
        )
    store.compact()

    assert collect_rows(store.read("only"), "value") == [
        (f"{key}-1{key}",) for key in range(10)
    ]
    assert store.has_applied("stream-19") and not store.has_applied("stream-20")
    assert (
        max(
            len(list(era_dir.glob("[0-9]*")))
            for era_dir in (tmp_path / "eras").iterdir()
        )
        == 4
    )


def test_stage_writes_to_session_shared_folder(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_temporary_stages_deletes_only_data_staged_in_context(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = stage(spark.range(1))
    with temporary_stages(spark):
        inner_dfs = [
            stage(spark.range(1)),
            *run_concurrently(spark, lambda: stage(spark.range(1))),
        ]
        assert all(map(exists, inner_dfs))

    assert exists(outer_df) and not any(map(exists, inner_dfs))


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
