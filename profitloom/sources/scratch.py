"""Staging of intermediate results in the cluster's shared storage, so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from profitloom.sources import hadoop
from profitloom.sources.task_size import rebind_to_session, with_small_tasks

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SMALL_ROW_GROUPS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 2,
}
_temporary_stages: ContextVar[list[str]] = ContextVar("temporary_stages")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", spark_context.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="profitloom-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/profitloom/{purpose}-{uuid.uuid4().hex}"


def stage(frame: DataFrame, wide: bool = False) -> DataFrame:
    """Eagerly materialize a DataFrame as Parquet and read it back.

    Use this for results that several downstream steps read. Besides truncating the lineage, it enables column pruning
    for each reader and gives the optimizer accurate size statistics for broadcast joins. Set ``wide`` if rows can
    reach hundreds of kilobytes each; this writes small row groups, so readers load a few rows at a time instead of
    thousands.
    """
    return _written(frame, _temporary_stages.get([]), wide)


def stage_in_small_tasks(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame with many aggregate columns, giving both write and read tasks a few megabytes each."""
    spark = frame.sparkSession
    return rebind_to_session(
        spark, stage(rebind_to_session(with_small_tasks(spark), frame), wide=True)
    )


def _written(frame: DataFrame, created: list[str], wide: bool = False) -> DataFrame:
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    frame.write.options(**(_SMALL_ROW_GROUPS if wide else {})).parquet(path)
    created.append(path)
    return spark.read.schema(frame.schema).parquet(path)


def stage_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the DataFrame returned by ``build`` and delete the intermediate results staged while building it."""
    with temporary_stages(spark) as stage_result:
        return stage_result(build())


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the directories that ``stage`` created inside this context.

    DataFrames staged inside the context must not be used after it exits, unless staged with the yielded function.
    """
    stage_result = partial(_written, created=_temporary_stages.get([]))
    created: list[str] = []
    token = _temporary_stages.set(created)
    try:
        yield stage_result
    finally:
        _temporary_stages.reset(token)
        for directory in created:
            file_system, path = hadoop.resolve_path(spark, directory)
            file_system.delete(path, True)
