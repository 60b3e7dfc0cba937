"""Each run's month set against the month before and the same month a year before.

The *panel* has one row per run and SKU with the figures of all three sides next to each other. It comes from one
grouping of the sheet rows, where joining the sides would take two full outer joins.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.arithmetic import (
    change_from_baseline,
    percent,
    safe_ratio,
    multiply_by_share,
)
from profitloom.functions.sql import named_columns, only_if, total
from profitloom.layout import ADDITIVE_HEADERS, HEADLINE_AMOUNTS, LENSES, RUN_KEY
from profitloom.operators.runs import (
    LENS_FLAGS,
    UNDATED_SENTINEL,
    SIDES,
    ANCHOR_SIDE,
    UNDATED_SIDES,
    explode_paired_files,
    explode_lenses,
    explode_sides,
)
from profitloom.operators.sku_sheet import (
    build_side_facts_at_scale,
    first_non_null_expr,
    broadcast_join_files,
    with_amounts,
    with_side_candidate_flag,
    drop_dormant_rows,
)
from profitloom.operators.summary import line_amount_expr, with_side_statements
from profitloom.policy import DEFAULT_POLICY, Policy
from profitloom.skew import fits_broadcast, join_lookup


def _side_value_expr(side: str, value: str) -> str:
    return only_if(f"side = '{side}'", value)


def _side_sum_expr(side: str, amount: str) -> str:
    return f"sum({_side_value_expr(side, amount)})"


def _get_amounts_by_side(
    sku_rows: DataFrame,
    runs: DataFrame,
    sides: Sequence[str],
    current_only_amounts: Collection[str],
    descriptive_cols: Collection[str],
) -> DataFrame:
    """Return typed rows that sum to each side's facts.

    Dormant rows are kept if they are undated or may supply descriptive columns for a current SKU.
    """
    amounts = [*HEADLINE_AMOUNTS, *current_only_amounts]

    def prune_unused_data(df: DataFrame, is_current: str) -> DataFrame:
        keep_condition = f"about_period = {UNDATED_SENTINEL} OR {is_current if descriptive_cols else 'false'}"
        # Null out current-only columns on the other sides to avoid parsing them.
        masked_cols = {
            name: F.expr(only_if(is_current, name))
            for name in (*current_only_amounts, *descriptive_cols)
        }
        return drop_dormant_rows(df, amounts, unless=keep_condition).withColumns(
            masked_cols
        )

    if not descriptive_cols and UNDATED_SIDES.keys().isdisjoint(sides):
        sku_rows = drop_dormant_rows(sku_rows, amounts)
    files = explode_paired_files(runs).select(
        *RUN_KEY, *LENS_FLAGS, "lens", "baseline_period", "file_id"
    )
    if fits_broadcast(files):
        return with_amounts(
            prune_unused_data(
                broadcast_join_files(sku_rows, files, sides), "side = 'current'"
            ),
            amounts,
        )
    pruned_rows = prune_unused_data(
        with_side_candidate_flag(
            sku_rows, explode_sides(runs, ["current"]), "may_be_current"
        ),
        "may_be_current",
    )
    return build_side_facts_at_scale(
        pruned_rows, explode_sides(runs, sides), amounts, descriptive_cols
    ).withColumn("row_idx", F.lit(0))


def build_sku_panel(
    sku_rows: DataFrame,
    runs: DataFrame,
    amounts: Collection[str] = (),
    descriptive_cols: Collection[str] = (),
    sides: Sequence[str] = SIDES,
) -> DataFrame:
    """Build the panel of SKUs that have sales on any side, or current gross or profit without sales.

    ``units``, ``gross``, ``profit``, ``active`` and the requested ``amounts`` come from the current fact, as do the
    ``descriptive_cols`` if it is active. ``mom_units``, ``yoy_gross`` etc. come from active baseline facts, and
    ``twin_units`` etc. from ``ANCHOR_SIDE``, active or not. ``compared`` flags SKUs with current or baseline sales.
    Each requested side in ``UNDATED_SIDES`` adds a column of the same name, indicating whether the SKU has such a row.
    """
    lenses = [lens for lens in LENSES if lens in sides]
    has_sales = {side: f"{_side_sum_expr(side, 'units')} > 0" for side in SIDES}
    anchor_sums = {
        f"{ANCHOR_SIDE}_{amount}": _side_sum_expr(ANCHOR_SIDE, amount)
        for amount in HEADLINE_AMOUNTS
        if ANCHOR_SIDE in sides
    }
    undated_flags = {
        side: f"bool_or(side = '{side}')" for side in UNDATED_SIDES if side in sides
    }
    aggregations = named_columns(
        **undated_flags,
        **{
            column: only_if(
                has_sales["current"], first_non_null_expr(column, "side = 'current'")
            )
            for column in descriptive_cols
        },
        **{
            amount: _side_sum_expr("current", amount)
            for amount in (*HEADLINE_AMOUNTS, *amounts)
        },
        **{
            f"{lens}_{amount}": only_if(has_sales[lens], _side_sum_expr(lens, amount))
            for lens in lenses
            for amount in HEADLINE_AMOUNTS
        },
        **anchor_sums,
        active=f"ifnull({has_sales['current']}, false)",
        compared=f"ifnull({' OR '.join(has_sales[side] for side in ('current', *lenses))}, false)",
    )
    side_rows = _get_amounts_by_side(sku_rows, runs, sides, amounts, descriptive_cols)
    keep_condition = " OR ".join(
        [
            "compared",
            *undated_flags,
            *(f"{amount} != 0" for amount in ("gross", "profit", *anchor_sums)),
        ]
    )
    return (
        side_rows.groupBy(*RUN_KEY, *LENS_FLAGS, "sku")
        .agg(*aggregations)
        .filter(keep_condition)
    )


def with_deltas(panel: DataFrame) -> DataFrame:
    """Add units, gross and profit deltas and a status per lens. A side with no sales counts as 0.

    These columns are null if the run lacks the lens, or if the SKU has no sales on any side (not ``compared``).
    """
    current_amounts = {
        f"current_{amount}": only_if("active", amount) for amount in HEADLINE_AMOUNTS
    }
    deltas = {}
    for lens in LENSES:
        is_comparable = f"compared AND has_{lens}"
        for amount in HEADLINE_AMOUNTS:
            deltas[f"{amount}_delta_{lens}"] = only_if(
                is_comparable,
                change_from_baseline(f"current_{amount}", f"{lens}_{amount}"),
            )
        deltas[f"status_{lens}"] = only_if(
            is_comparable,
            f"IF({lens}_units IS NULL, IF(active, 'new', 'absent'), IF(active, 'continuing', 'lapsed'))",
        )
    return panel.select("*", *named_columns(**current_amounts)).select(
        "*", *named_columns(**deltas)
    )


def compute_run_totals(facts: DataFrame) -> DataFrame:
    """Sum each amount in a panel or in current facts into ``total_<column>`` per run, over SKUs with sales."""
    baseline_cols = {
        f"{lens}_{amount}" for lens in LENSES for amount in HEADLINE_AMOUNTS
    }
    sums = {
        f"total_{name}": total(name, "active")
        for name in facts.columns
        if name in ADDITIVE_HEADERS
    }
    sums |= {
        f"total_{name}": total(name) for name in facts.columns if name in baseline_cols
    }
    return facts.groupBy(*RUN_KEY).agg(*named_columns(**sums))


def with_materiality_threshold(
    runs: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``gate``, the materiality threshold for profit changes, to runs with statements and totals.

    The threshold is based on Summary profit, falling back to total SKU profit when that is missing.
    """
    reported_profit = line_amount_expr("current", "profit")
    return with_side_statements(runs).select(
        *runs.columns,
        *named_columns(
            period_profit=f"coalesce({reported_profit}, total_profit, 0)",
            profit_source=f"IF({reported_profit} IS NULL, 'skus', 'summary')",
            gate=f"greatest({policy.gate_floor}, {multiply_by_share('abs(period_profit)', policy.gate_share)})",
        ),
    )


def segment_migration(segments: DataFrame) -> DataFrame:
    """Compute the SKU count and profit change per run, lens and segment transition. Expects segmented side facts."""
    pivot_exprs = {
        f"{side}_{name}": f"max({_side_value_expr(side, name)})"
        for side in SIDES
        for name in ("segment", "profit")
    }
    sku_segments = (
        segments.filter("active")
        .groupBy(*RUN_KEY, *LENS_FLAGS, "sku")
        .agg(*named_columns(**pivot_exprs))
    )
    return (
        explode_lenses(
            sku_segments, from_segment="{lens}_segment", baseline_profit="{lens}_profit"
        )
        .withColumnRenamed("current_segment", "to_segment")
        .dropna("all", subset=["from_segment", "to_segment"])
        .fillna("Inactive", ["from_segment", "to_segment"])
        .groupBy(*RUN_KEY, "lens", "from_segment", "to_segment")
        .agg(
            *named_columns(
                skus="count(*)",
                profit_delta=f"sum({change_from_baseline('current_profit', 'baseline_profit')})",
            )
        )
    )


def compute_theme_totals(facts: DataFrame) -> DataFrame:
    """Aggregate side facts by run and theme, with profit deltas for both baselines. Each side uses its own themes."""
    profit_by_side = {side: total("profit", f"side = '{side}'") for side in SIDES}
    return (
        facts.filter("active")
        .fillna("(none)", "theme")
        .groupBy(*RUN_KEY, *LENS_FLAGS, "theme")
        .agg(
            *named_columns(
                active_skus="count_if(side = 'current')",
                gross=total("gross", "side = 'current'"),
                profit=profit_by_side["current"],
                **{
                    f"profit_delta_{lens}": only_if(
                        f"has_{lens}",
                        f"{profit_by_side['current']} - {profit_by_side[lens]}",
                    )
                    for lens in LENSES
                },
            )
        )
    )


def with_gross_share(themes: DataFrame) -> DataFrame:
    """Add each theme's margin and its share of the run's gross. Expects staged theme totals."""
    run_gross = themes.groupBy(*RUN_KEY).agg(*named_columns(run_gross="sum(gross)"))
    ratio_cols = named_columns(
        margin_pct=percent("profit", "gross"),
        gross_share=safe_ratio("gross", "run_gross"),
    )
    return join_lookup(themes, run_gross, RUN_KEY).select(*themes.columns, *ratio_cols)
