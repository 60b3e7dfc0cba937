"""Smaller task sizes for data that is much larger in memory than on disk.

Spark sizes tasks by compressed bytes. Catalogue data is mostly zeros and repeated names, so a default-sized task gets
millions of rows, each using up to a kilobyte during aggregation. Task sizes are session-level settings, so steps that
need smaller tasks run in a separate session and leave the caller's configuration unchanged.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.profitloom.taskBytes"

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_BYTES_PER_UNIT = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config and target task sizes capped at ``spark.profitloom.taskBytes``."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    for name in _TASK_SIZE_SETTINGS:
        session.conf.set(
            name,
            min(
                _parse_bytes(spark.conf.get(name)),
                _parse_bytes(spark.conf.get(TASK_BYTES_SETTING, "4m")),
            ),
        )
    return session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` bound to another session. Its scans keep the input splits of the session that created them."""
    view_name = f"profitloom_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _parse_bytes(size: str) -> int:
    size = size.strip().lower().removesuffix("b")
    digits = size.rstrip("".join(_BYTES_PER_UNIT))
    return int(digits) * _BYTES_PER_UNIT[size[len(digits) :]]
