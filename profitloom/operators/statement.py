"""Profit-and-loss statement by shop, category and theme, including subtotals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from profitloom.functions.arithmetic import percent
from profitloom.functions.sql import named_columns, sql_literal
from profitloom.layout import BRIDGE_HEADERS
from profitloom.skew import get_large_group_threshold

AMOUNTS = ("units", *BRIDGE_HEADERS, "profit")
DESCRIPTIVE_COLUMNS = ("category", "theme")
GROUPING_LEVELS = {
    "portfolio": (),
    "shop": ("shop_id",),
    "category": ("shop_id", "category"),
    "theme": ("shop_id", "theme"),
    "category_theme": ("shop_id", "category", "theme"),
}


def build_statement(
    facts: DataFrame, levels: Mapping[str, Sequence[str]] = GROUPING_LEVELS
) -> DataFrame:
    """Return counts, sums and margin per period and level. ``levels`` maps each level name to its grouping columns.

    Columns outside a level's grouping set are null, so only ``level`` distinguishes a subtotal from a null value. Facts
    are pre-aggregated to the finest grain, and only those sums are expanded for each grouping set. The sums are
    decimals, so every level adds up to exactly the same total. The data is repartitioned by the estimated row count
    after expansion, which Spark cannot infer from the input size in bytes. ``facts`` must be staged.
    """
    dimensions = list(
        dict.fromkeys(column for columns in levels.values() for column in columns)
    )
    sums = {amount: f"sum({amount})" for amount in AMOUNTS}
    base_totals = facts.groupBy("period", *dimensions).agg(
        *named_columns(skus="count(*)", active_skus="count_if(active)", **sums)
    )
    num_partitions = (
        facts.count() * len(levels) // get_large_group_threshold(facts.sparkSession) + 1
    )
    base_totals = base_totals.repartition(num_partitions, "period", *dimensions[:-1])

    def grouping_id(columns: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(dimensions))
            if column not in columns
        )

    when_clauses = " ".join(
        f"WHEN {grouping_id(columns)} THEN {sql_literal(name)}"
        for name, columns in levels.items()
    )
    totals = base_totals.groupingSets(
        [["period", *columns] for columns in levels.values()], "period", *dimensions
    ).agg(
        *named_columns(
            level=f"CASE grouping_id() {when_clauses} END",
            skus="sum(skus)",
            active_skus="sum(active_skus)",
            **sums,
        )
    )
    return totals.select("*", *named_columns(margin_pct=percent("profit", "gross")))
