"""Exact per-group row numbers, ranks and quartiles that scale to skewed groups.

Window functions and percentiles process each group in a single task. That is cheapest for normal-sized groups but does
not scale to a catalogue holding a third of all rows. Large groups are therefore range-partitioned, sorted and numbered
using offsets derived from the partition sizes. Both strategies produce the same result.

The input is scanned more than once, so pass a staged DataFrame.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitloom.functions.sql import named_columns, only_if
from profitloom.skew import (
    transform_by_group_size,
    get_large_group_threshold,
    join_lookup,
)
from profitloom.sources.scratch import stage

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    return transform_by_group_size(
        df,
        group_cols,
        ordinary=lambda subset_df: subset_df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        ),
        large=lambda subset_df: _with_sorted_positions(
            subset_df, group_cols, order_by
        ).selectExpr(*df.columns, f"place + 1 AS {output_col}"),
    )


def with_consecutive_numbers(
    df: DataFrame, group_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by a unique ``position_col`` that may have gaps.

    Rows are bucketed by position range and numbered per bucket, then offset by the row count of earlier buckets.
    """
    group_keys_sql = ", ".join(group_cols)
    bucket_keys = [*group_cols, "stretch"]
    bucketed_df = df.select(
        "*",
        *named_columns(
            stretch=f"{position_col} DIV {get_large_group_threshold(df.sparkSession)}"
        ),
    )
    offset_cols = named_columns(
        before=f"sum(count) OVER (PARTITION BY {group_keys_sql} ORDER BY stretch) - count"
    )
    numbered_df = bucketed_df.select(
        "*",
        *named_columns(
            within=f"row_number() OVER (PARTITION BY {group_keys_sql}, stretch ORDER BY {position_col})"
        ),
    )
    joined_df = numbered_df.join(
        bucketed_df.groupBy(*bucket_keys).count().select(*bucket_keys, *offset_cols),
        bucket_keys,
    )
    return joined_df.select(
        *df.columns, *named_columns(**{output_col: "before + within"})
    )


def with_ranks(
    df: DataFrame, group_cols: Sequence[str], id_col: str, rank_specs: Mapping[str, str]
) -> DataFrame:
    """Add a descending rank within each group for every ``{rank_col: value_col}`` entry in ``rank_specs``.

    The rank is 1 plus the number of rows in the group with a greater value, or null if the value is null.
    ``id_col`` must uniquely identify a row within its group.
    """

    def rank_small_groups(subset_df: DataFrame) -> DataFrame:
        window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY"
        rank_exprs = {
            rank_col: only_if(
                f"{value_col} IS NOT NULL",
                f"rank() OVER ({window_prefix} {value_col} DESC)",
            )
            for rank_col, value_col in rank_specs.items()
        }
        return subset_df.select("*", *named_columns(**rank_exprs))

    def rank_large_groups(subset_df: DataFrame) -> DataFrame:
        ranked_df = subset_df
        for rank_col, value_col in rank_specs.items():
            values_df = subset_df.select(*group_cols, id_col, value_col).filter(
                f"{value_col} IS NOT NULL"
            )
            positions_df = _with_sorted_positions(
                values_df, group_cols, [F.desc(value_col), F.asc(id_col)]
            )
            rank_lookup_df = positions_df.groupBy(*group_cols, value_col).agg(
                *named_columns(**{rank_col: "min(place) + 1"})
            )
            ranked_df = join_lookup(
                ranked_df, rank_lookup_df, [*group_cols, value_col], "left"
            )
        return ranked_df

    return transform_by_group_size(df, group_cols, rank_small_groups, rank_large_groups)


def compute_quartiles(
    df: DataFrame, group_cols: Sequence[str], id_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return one row per group with ``<measure>_p25``, ``_p50`` and ``_p75`` for each double column, ignoring nulls.

    Quartiles are linearly interpolated between adjacent values, and are null for a group with no values.
    """

    def aggregate_small_groups(subset_df: DataFrame) -> DataFrame:
        sorted_values_df = subset_df.groupBy(*group_cols).agg(
            *named_columns(
                **{
                    measure: f"sort_array(collect_list({measure}))"
                    for measure in measures
                }
            )
        )
        cols_per_measure = [
            _interpolate_quartiles(
                measure, f"size({measure})", f"get({measure}, int({{place}}))"
            )
            for measure in measures
        ]
        return sorted_values_df.select(
            *group_cols, *(column for columns in cols_per_measure for column in columns)
        )

    def aggregate_measure(subset_df: DataFrame, measure: str) -> DataFrame:
        values_df = subset_df.select(*group_cols, id_col, measure).filter(
            f"{measure} IS NOT NULL"
        )
        positions_df = _with_sorted_positions(
            values_df, group_cols, [F.asc(measure), F.asc(id_col)]
        )
        quartile_cols = _interpolate_quartiles(
            measure, "group_rows", f"max(IF(place = {{place}}, {measure}, NULL))"
        )
        return (
            positions_df.groupBy(*group_cols, "group_rows")
            .agg(*quartile_cols)
            .drop("group_rows")
        )

    def aggregate_large_groups(subset_df: DataFrame) -> DataFrame:
        groups_df = subset_df.select(*group_cols).distinct()
        return reduce(
            lambda acc, measure: acc.join(
                aggregate_measure(subset_df, measure), list(group_cols), "left"
            ),
            measures,
            groups_df,
        )

    return transform_by_group_size(
        df, group_cols, aggregate_small_groups, aggregate_large_groups
    )


def _interpolate_quartiles(
    measure: str, count_expr: str, value_template: str
) -> list[Column]:
    """Build the quartile columns for ``count_expr`` sorted values.

    ``value_template`` is a SQL template that returns the value at the 0-based index ``{place}``.
    """
    quartile_exprs = {}
    for suffix, quantile in QUARTILES.items():
        position = f"({quantile}D * ({count_expr} - 1))"
        lower = value_template.format(place=f"floor{position}")
        upper = value_template.format(place=f"ceil{position}")
        quartile_exprs[f"{measure}_{suffix}"] = (
            f"{lower} + ({upper} - {lower}) * ({position} - floor{position})"
        )
    return named_columns(**quartile_exprs)


def _with_sorted_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's 0-based position in its group (``place``) and the group size (``group_rows``).

    Uses a distributed sort to avoid shuffling a whole group into one task. The sorted partitions are materialized once,
    so their row counts stay consistent with the data even if tasks are retried.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    staged_df = stage(
        sorted_df.select(
            "*",
            *named_columns(
                slice="spark_partition_id()", serial="monotonically_increasing_id()"
            ),
        )
    )
    partition_stats_df = staged_df.groupBy(*group_cols, "slice").agg(
        *named_columns(slice_rows="count(*)", first_serial="min(serial)")
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    offsets_df = partition_stats_df.select(
        *group_cols,
        "slice",
        *named_columns(
            shift=f"sum(slice_rows) OVER ({partition_clause} ORDER BY slice) - slice_rows - first_serial",
            group_rows=f"sum(slice_rows) OVER ({partition_clause})",
        ),
    )
    joined_df = join_lookup(staged_df, offsets_df, [*group_cols, "slice"])
    return joined_df.selectExpr(*df.columns, "serial + shift AS place", "group_rows")
