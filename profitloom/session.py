"""SparkSession factory with the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    # Adaptive query execution (AQE) splits skewed join partitions and picks broadcast joins from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A month-end close generates several hundred classes; with the default of 100, every wave would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cells are text that compresses well and is expensive to parse, so use much smaller partitions than usual.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries retain one state row per workbook indefinitely, so keep the state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """The session for a job. Master, resources and ``spark.checkpoint.dir`` normally come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("profitloom")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
