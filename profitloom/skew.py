"""Helpers for handling data skew: a single shop, workbook or theme can account for a third of all rows.

Sums need no special handling because they are partially aggregated before the shuffle. Use ``join_lookup`` for joins
and ``transform_by_group_size`` for transformations that need an entire group at once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.sql import named_columns
from profitloom.sources.scratch import stage

LARGE_GROUP_SETTING = "spark.profitloom.largeGroupRows"
BROADCAST_SETTING = "spark.profitloom.broadcastRows"

Transform = Callable[[DataFrame], DataFrame]


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with a few rows per key, in a way that lets AQE split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning. Here the lookup table is often aggregated on the join key, and the next step often groups
    by that key and SKU, so a very large workbook would stay in a single task. Adding a temporary hash column to the
    join key prevents both cases. Spark can still broadcast either side if it is small enough.
    """
    hash_columns = named_columns(key_digest=f"hash({', '.join(join_keys)})")
    joined = df.select("*", *hash_columns).join(
        lookup_df.select("*", *hash_columns), [*join_keys, "key_digest"], how
    )
    return joined.drop("key_digest")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a staged DataFrame of narrow rows is within the row limit for broadcasting."""
    return df.count() <= int(df.sparkSession.conf.get(BROADCAST_SETTING, "500000"))


def get_large_group_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to process in a single task."""
    return int(spark.conf.get(LARGE_GROUP_SETTING, "100000"))


def transform_by_group_size(
    df: DataFrame, group_keys: Sequence[str], ordinary: Transform, large: Transform
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in one task and ``large`` to the rest, then union the results.

    Both transforms must produce the same result, but only ``ordinary`` may collect a whole group into one task.
    ``df`` is read more than once, so it should be staged.
    """
    group_sizes = df.groupBy(*group_keys).count()
    skewed_keys = group_sizes.filter(
        f"count > {get_large_group_threshold(df.sparkSession)}"
    ).select(*group_keys)
    if skewed_keys.isEmpty():
        return ordinary(df)
    skewed_keys = stage(skewed_keys)
    ordinary_df, large_df = (
        join_lookup(df, skewed_keys, group_keys, how)
        for how in ("left_anti", "left_semi")
    )
    return ordinary(ordinary_df).unionByName(large(large_df))
