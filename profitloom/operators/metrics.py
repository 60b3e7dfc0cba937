"""Monthly SKU profitability metrics, rankings and segmentation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.arithmetic import percent, safe_ratio
from profitloom.functions.sql import (
    named_columns,
    only_if,
    sql_literal,
    sql_literal_list,
    explode_rows,
    total,
)
from profitloom.layout import HEADLINE_AMOUNTS, RUN_KEY
from profitloom.operators import ordering
from profitloom.skew import join_lookup

METRIC_AMOUNTS = (*HEADLINE_AMOUNTS, "ad_cost")
UNIT_AMOUNTS = (*HEADLINE_AMOUNTS, "cogs", "ocean_freight", "customs", "returned_units")

# Action segments and their conditions, in priority order. A SKU is assigned the first segment that matches.
SEGMENT_CONDITIONS = {
    "PauseAds": "profit - ad_cost > 0 AND profit <= 0",
    "Scale": "gross >= gross_p75 AND profit_margin_pct >= margin_p50 AND profit > 0",
    "TestMore": "profit_margin_pct >= margin_p75 AND gross < gross_p50",
    "Fix": "gross >= gross_p75 AND profit_margin_pct < margin_p25",
    "Deprioritize": "gross <= gross_p25 AND profit <= 0",
    "Steady": "true",
}
WEAK_SEGMENTS = ("PauseAds", "Fix", "Deprioritize")


def with_margin(facts: DataFrame) -> DataFrame:
    """Add ``profit_margin_pct``, which is null when gross is zero."""
    return facts.select(
        "*", *named_columns(profit_margin_pct=percent("profit", "gross"))
    )


def with_ad_economics(facts: DataFrame) -> DataFrame:
    """Add ad spend, profit before ads, contribution margin and break-even return on ad spend (ROAS)."""
    return facts.select(
        "*",
        *named_columns(
            ad_spend="-ad_cost",
            profit_before_ads="profit - ad_cost",
            contribution_margin=safe_ratio("profit_before_ads", "gross"),
            breakeven_roas=only_if(
                "ad_spend > 0 AND contribution_margin > 0",
                safe_ratio("gross", "profit_before_ads"),
            ),
        ),
    )


def with_unit_economics(facts: DataFrame) -> DataFrame:
    """Add per-unit metrics derived from the aggregated amounts, with costs as positive numbers."""
    return facts.select(
        "*",
        *named_columns(
            price_per_unit=safe_ratio("gross", "units"),
            cogs_per_unit=safe_ratio("-cogs", "units"),
            freight_per_unit=safe_ratio("-ocean_freight", "units"),
            customs_per_unit=safe_ratio("-customs", "units"),
            profit_per_unit=safe_ratio("profit", "units"),
            return_rate=safe_ratio("returned_units", "units"),
        ),
    )


def rank_active_facts(facts: DataFrame, month_cols: Sequence[str]) -> DataFrame:
    """Rank active facts by gross, profit and margin within each ``month_cols`` group. Expects staged facts."""
    rank_cols = {
        "rank_by_gross": "gross",
        "rank_by_profit": "profit",
        "rank_by_margin": "profit_margin_pct",
    }
    return ordering.with_ranks(
        with_margin(facts.filter("active")), month_cols, "sku", rank_cols
    )


def cut_points(facts: DataFrame, month_cols: Sequence[str]) -> DataFrame:
    """Compute exact gross and margin quartiles over the active facts in each ``month_cols`` group. Expects staged facts."""
    measures = with_margin(facts.filter("active")).selectExpr(
        *month_cols, "sku", "double(gross) AS gross", "profit_margin_pct AS margin"
    )
    quartiles = ordering.compute_quartiles(
        measures, month_cols, "sku", ["gross", "margin"]
    )
    # Amounts have six decimal places, so their quartiles have at most eight; further digits are floating-point error.
    return quartiles.withColumns(
        {f"gross_{name}": F.round(f"gross_{name}", 8) for name in ordering.QUARTILES}
    )


def with_cut_points(facts: DataFrame, month_cols: Sequence[str]) -> DataFrame:
    """Add each fact's margin and the quartile cut points of its ``month_cols`` group. Expects staged facts."""
    return with_margin(
        join_lookup(facts, cut_points(facts, month_cols), month_cols, "left")
    )


def with_segment(facts: DataFrame) -> DataFrame:
    """Add ``segment``, which is null for inactive facts. Requires the margin and cut point columns."""
    segment_cases = " ".join(
        f"WHEN {condition} THEN '{segment}'"
        for segment, condition in SEGMENT_CONDITIONS.items()
    )
    return facts.select(
        "*", *named_columns(segment=only_if("active", f"CASE {segment_cases} END"))
    )


def assign_segments(facts: DataFrame, month_cols: Sequence[str]) -> DataFrame:
    """Add each fact's margin, the cut points of its ``month_cols`` group and its segment. Expects staged facts."""
    return with_segment(with_cut_points(facts, month_cols))


def compute_segment_totals(segments: DataFrame, month_cols: Sequence[str]) -> DataFrame:
    """Aggregate SKU count, gross and profit by ``month_cols`` and segment, with zeros for empty segments."""
    measures = {"skus": "1", "gross": "gross", "profit": "profit"}
    agg_exprs = {
        f"{name}_{segment}": total(value, f"segment = '{segment}'")
        for segment in SEGMENT_CONDITIONS
        for name, value in measures.items()
    }
    rows = [
        {"segment": sql_literal(label)} | {name: f"{name}_{label}" for name in measures}
        for label in SEGMENT_CONDITIONS
    ]
    return (
        segments.groupBy(*month_cols)
        .agg(*named_columns(**agg_exprs))
        .select(*month_cols, explode_rows(*rows))
    )


def compute_ad_concentration(segments: DataFrame) -> DataFrame:
    """Compute each run's share of ad spend on its highest-spend SKU and on weak segments, and its spend on inactive SKUs."""
    ad_totals = (
        segments.filter("ad_cost < 0")
        .groupBy(*RUN_KEY)
        .agg(
            *named_columns(
                advertised_skus="count_if(active)",
                ad_spend=total("-ad_cost", "active"),
                top="min(struct(ad_cost, sku)) FILTER (WHERE active)",
                weak_spend=total(
                    "-ad_cost", f"segment IN ({sql_literal_list(WEAK_SEGMENTS)})"
                ),
                idle_spend=total("-ad_cost", "NOT active"),
            )
        )
    )
    shares = named_columns(
        top_share=safe_ratio("-top.ad_cost", "ad_spend"),
        weak_share=safe_ratio("weak_spend", "ad_spend"),
    )
    return (
        ad_totals.filter("advertised_skus > 0")
        .select("*", *named_columns(top_sku="top.sku"), *shares)
        .drop("top")
    )
