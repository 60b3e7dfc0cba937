"""Ranked lists for reports. They order a package's existing records and compute no new metrics.

No package is collected into a single task: top-N lists are limited in each task before the shuffle, and full lists are
numbered range by range.
"""

from pyspark.sql import DataFrame

from profitloom.functions.sql import (
    named_columns,
    only_if,
    sql_literal_list,
    explode_rows,
    map_literals,
)
from profitloom.layout import LENSES, RUN_KEY
from profitloom.operators.ordering import with_consecutive_numbers

METRICS_TABLE = "sku_metrics_current"
TRENDS_TABLE = "sku_historical_trends"
TABLE_TO_LENS = {f"sku_comparisons_{lens}": lens for lens in LENSES}
# Table component fields used by lists, charts and reports.
FIELDS = (
    "sku",
    "name",
    "theme",
    "units",
    "profit",
    "profit_delta",
    "materiality",
    "period_label",
    "period_end",
)

# Values of ``materiality`` that mark a change as material.
_MATERIAL_VALUES = ("material", "true", "1")

_PACKAGE_WINDOW = f"PARTITION BY {', '.join(RUN_KEY)}"


def _take_top_n(
    records: DataFrame, partition_clause: str, order_by: str, count: int
) -> DataFrame:
    ranked = records.select(
        "*",
        *named_columns(
            list_rank=f"row_number() OVER ({partition_clause} ORDER BY {order_by})"
        ),
    )
    return ranked.filter(f"list_rank <= {count}")


def _select_comparisons(records: DataFrame) -> DataFrame:
    comparisons = records.filter(f"component IN ({sql_literal_list(TABLE_TO_LENS)})")
    return comparisons.select(
        "*", *named_columns(lens=map_literals("component", TABLE_TO_LENS))
    )


def top_movers(records: DataFrame, count: int = 8) -> DataFrame:
    """Return the material records with the highest and lowest profit change per package and lens."""
    list_variants = explode_rows(
        {"list_name": "'winners'", "sort_key": "-profit_delta"},
        {"list_name": "'losers'", "sort_key": "profit_delta"},
    )
    candidates = (
        _select_comparisons(records)
        .filter(
            f"profit_delta IS NOT NULL AND ifnull(lower(materiality) IN ({sql_literal_list(_MATERIAL_VALUES)}), true)"
        )
        .select("*", list_variants)
    )
    return _take_top_n(
        candidates,
        f"{_PACKAGE_WINDOW}, component, list_name",
        "sort_key, position",
        count,
    ).drop("sort_key")


def get_top_profit_and_losses(records: DataFrame, count: int = 10) -> DataFrame:
    """Return each package's most profitable records and all its loss makers in file order. Expects staged records."""
    profit_records = records.filter(
        f"component = '{METRICS_TABLE}' AND profit IS NOT NULL"
    )
    top_profit = _take_top_n(
        profit_records, _PACKAGE_WINDOW, "profit DESC, position", count
    ).select("*", *named_columns(list_name="'top_profit'"))
    loss_makers = with_consecutive_numbers(
        profit_records.filter("profit < 0"), RUN_KEY, "position", "list_rank"
    )
    return top_profit.unionByName(
        loss_makers.select("*", *named_columns(list_name="'loss_makers'"))
    )


def find_diverging_movers(records: DataFrame, count: int = 8) -> DataFrame:
    """Return each package's largest YoY profit changes whose MoM change differs in sign, regardless of materiality."""
    last_records = {
        lens: f"max_by(struct(theme, profit_delta), {only_if(f'lens = {lens!r}', 'position')})"
        for lens in LENSES
    }
    diverging = (
        _select_comparisons(records)
        .groupBy(*RUN_KEY, "sku")
        .agg(
            *named_columns(
                **last_records, first_seen="min(position) FILTER (WHERE lens = 'mom')"
            )
        )
        .select(
            *RUN_KEY,
            "sku",
            "first_seen",
            *named_columns(theme="ifnull(nullif(mom.theme, ''), yoy.theme)"),
            *named_columns(mom_delta="mom.profit_delta", yoy_delta="yoy.profit_delta"),
        )
        .filter("(mom_delta < 0) != (yoy_delta < 0)")
    )
    return _take_top_n(
        diverging, _PACKAGE_WINDOW, "abs(yoy_delta) DESC, first_seen", count
    ).drop("first_seen")


def build_history_series(records: DataFrame) -> DataFrame:
    """Order each package's trend records into one series per SKU, with its length and its ``first_position``."""
    period_sort_key = "coalesce(nullif(period_end, ''), period_label, '')"
    return records.filter(f"component = '{TRENDS_TABLE}'").select(
        "*",
        *named_columns(
            point_no=f"row_number() OVER ({_PACKAGE_WINDOW}, sku ORDER BY {period_sort_key}, position)",
            series_length=f"count(*) OVER ({_PACKAGE_WINDOW}, sku)",
            first_position=f"min(position) OVER ({_PACKAGE_WINDOW}, sku)",
        ),
    )
