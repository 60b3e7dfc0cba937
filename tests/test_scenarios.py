"""Scenario tests on small datasets with hand-calculated results. Each shop in the portfolio is one scenario."""

import json
from dataclasses import replace
from decimal import Decimal
from functools import cache

import pytest

from profitloom.plans.analysis import Analysis
from profitloom.plans.landing import Landing
from profitloom.policy import DEFAULT_POLICY
from profitloom.queries.catalog import QUERIES
from profitloom.sources.tables import Tables
from tests.portfolio import (
    APRIL,
    LAST_APRIL,
    MARCH,
    Portfolio,
    format_month_range,
    add_months,
    sale,
)
from tests.support import sort_rows, collect_rows

MERGING, SEGMENTS, BRIDGES, TRENDS, ADS, COSTS, QUALITY, TRAILING, NOTES = range(1, 10)


def build_scenario_portfolio() -> Portfolio:
    portfolio = Portfolio()
    portfolio.workbook(
        MERGING,
        now=[
            sale("MUG", 0, None, "n/a", product_name="Mug"),
            sale("MUG", 2, "20.005", 4, product_name="Big mug", theme="Fox"),
            sale("MUG", 1, 10, 2, ad_cost=-4),
            sale("mug", 1, 0, -1),
            sale(None, 9, 90, 9),
            sale("IDLE", 0, 5, -3),
        ],
    )
    portfolio.workbook(
        SEGMENTS,
        now=[
            sale("weak", 1, 100, -10),
            sale("promising", 1, 200, 120),
            sale("overadvertised", 1, 300, 0, ad_cost=-50),
            sale("middling", 1, 400, 80),
            sale("median", 1, 500, 150),
            sale("twin margin", 1, 600, 180),
            sale("star", 1, 700, 350),
            sale("leaking", 1, 800, -160),
            sale("big", 1, 900, 90),
        ],
    )
    portfolio.workbook(
        BRIDGES,
        before=[sale("kept", 10, 100, 30), sale("gone", 5, 50, 20)],
        now=[sale("kept", 12, 144, 40), sale("new", 3, 60, 10), sale("gone", 0, 0, -2)],
        lines={
            "gross": (1000, 1500),
            "cogs": (-400, -550),
            "discount": (0, -99),
            "profit": (600, 1250),
        },
    )
    units_by_sku = {"both": 20, "quiet": 20, "split": 20, "noise": 20, "tiny": 9}
    current_rows = [sale(sku, units, 5000, 1000) for sku, units in units_by_sku.items()]
    for lens, profits in {
        "mom": (1100, 1099.99, 950, 1099.99, 1100),
        "yoy": (1100, 1100, 1100, 900.01, 1000),
    }.items():
        baseline_rows = [
            row | {"gross": 9000, "profit": profit}
            for row, profit in zip(current_rows, profits)
        ]
        baseline_rows[-1]["gross"] = 5100
        portfolio.workbook(TRENDS, lens, now=current_rows, before=baseline_rows)
    portfolio.workbook(
        ADS,
        now=[
            sale("fifth", 20, 100, 10, ad_cost=-20),
            sale("erased", 20, 50, -1, ad_cost=-80),
        ],
        before=[sale("fifth", 20, 900, 110)],
        lines={"profit": (50000, 20000), "ad_cost": (-100, -300)},
    )
    for period in (MARCH, APRIL):
        cost_error_row = sale(
            "flag", 0, "14.99", -20, ocean_freight="-31.50", customs="-14.99", cogs=-99
        )
        portfolio.workbook(COSTS, period=period, now=[cost_error_row])
    unsettled_orders = [
        (1, "O1", "99.99"),
        (2, "O2", 50),
        ("2.0", "O2", 50),
        (3, "O3", 7),
    ]
    portfolio.workbook(
        QUALITY, quality={"Orders Without Payout": unsettled_orders, "Unmapped Ads": []}
    )
    portfolio.workbook(
        QUALITY, "yoy", quality={"Unmapped Ads": [(1, None, 4), (2, None, 6)]}
    )
    april_rows = [
        sale("level", 1, 1000, 200, ad_cost=-100),
        sale("worse", 1, 1000, 199, ad_cost=-101),
    ]
    portfolio.workbook(TRAILING, now=april_rows)
    for months_ago, (profit, ad_cost) in {
        0: (0, 0),
        1: (30, -10),
        3: (60, -31),
        7: (90, -49),
        8: (300, 0),
    }.items():
        sku_rows = [
            sale(sku, 1, 300, profit, ad_cost=ad_cost) for sku in ("level", "worse")
        ]
        portfolio.stored_month(TRAILING, add_months(APRIL, -months_ago), sku_rows)
    portfolio.workbook(
        NOTES,
        "yoy",
        summary=[
            [
                "Summaries",
                format_month_range(APRIL),
                " note ",
                format_month_range(LAST_APRIL),
            ],
            ["Total AD Cost", -2000, "75% or so, on 12 items: $1,512.40", -900],
            ["Total Referral Fee", -60, "rate rose to 6.5 in Q2", -50],
            [
                "Total Other Expense",
                0,
                f"goodwill of 32.99 for {format_month_range(LAST_APRIL)}",
                "32.99",
            ],
            ["Total Profit", -2060, None, "-917.01"],
        ],
    )
    return portfolio


@pytest.fixture(scope="module")
def scenario_dir(tmp_path_factory):
    return build_scenario_portfolio().save(tmp_path_factory.mktemp("scenarios"))


@pytest.fixture(scope="module")
def result(spark, scenario_dir):
    """Return a function that filters a query's cached result to one shop and selects the given columns."""
    run_query = cache(lambda name: QUERIES[name](spark, scenario_dir).collect())
    return lambda name, shop_id, *columns: sort_rows(
        [row[c] for c in columns] for row in run_query(name) if row.shop_id == shop_id
    )


def test_duplicate_sku_rows_are_merged_keeping_first_name_and_theme(result):
    assert result(
        "normalize_sku_sheet",
        MERGING,
        "sku",
        "product_name",
        "theme",
        "gross",
        "source_rows",
        "active",
    ) == [
        ("IDLE", None, None, 5, 1, False),
        ("MUG", "Mug", "Fox", 30.005, 3, True),
        ("mug", None, None, 0, 1, True),
    ]
    count_columns = (
        "raw_rows",
        "keyless_rows",
        "junk_cells",
        "fact_count",
        "duplicate_groups",
        "merged_rows",
    )
    assert result("sku_sheet_audit", MERGING, *count_columns) == [(6, 1, 1, 3, 1, 2)]


def test_package_metrics_round_half_even_and_are_null_when_undefined(result):
    metric_columns = ("gross", "profit_margin_pct", "ad_cost", "break_even_roas")
    assert result("package_sku_metrics", MERGING, "sku", *metric_columns) == [
        ("MUG", 30.0, 20.0, 4, 3.0),
        ("mug", 0, None, 0, None),
    ]


def test_each_segment_rule_matches_expected_sku(result):
    threshold_columns = [
        f"{measure}_p{percentile}"
        for measure in ("gross", "margin")
        for percentile in (25, 50, 75)
    ]
    assert result("segment_thresholds", SEGMENTS, *threshold_columns) == [
        (300, 500, 700, 0, 20, 30)
    ]
    assert dict(result("sku_segments", SEGMENTS, "sku", "segment")) == {
        "weak": "Deprioritize",
        "promising": "TestMore",
        "overadvertised": "PauseAds",
        "star": "Scale",
        "leaking": "Fix",
    } | dict.fromkeys(["middling", "median", "twin margin", "big"], "Steady")
    assert result("flag_high_gross_low_margin", SEGMENTS, "sku", "severity") == [
        ("leaking", "high")
    ]


def test_margin_rank_is_shared_by_ties_and_null_for_zero_gross(result):
    assert [rank for (rank,) in result("sku_ranks", SEGMENTS, "rank_by_margin")] == [
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
    ]
    assert result("sku_ranks", MERGING, "sku", "rank_by_margin") == [
        ("MUG", 1),
        ("mug", None),
    ]


def test_deltas_mark_inactive_sku_as_lapsed_and_are_null_for_missing_lens(result):
    assert result(
        "sku_deltas",
        BRIDGES,
        "sku",
        "profit_delta_mom",
        "status_mom",
        "profit_delta_yoy",
        "status_yoy",
    ) == [
        ("gone", -20, "lapsed", None, None),
        ("kept", 10, "continuing", None, None),
        ("new", 10, "new", None, None),
    ]


def test_revenue_bridge_decomposes_gross_change(result):
    effect_columns = (
        "total_change",
        "volume_effect",
        "price_effect",
        "new_effect",
        "lapsed_effect",
        "residual",
    )
    assert result("revenue_bridge", BRIDGES, *effect_columns) == [
        (54, 20, 24, 60, -50, 0)
    ]


def test_cost_bridge_reports_unexplained_residual(result):
    columns = ("profit_change", "sum_of_line_deltas", "residual", "reconciles")
    assert result("cost_bridge", BRIDGES, *columns) == [(650, 350, 300, False)]


def test_trend_rules_trigger_exactly_at_materiality_threshold(result):
    assert result("detect_anomalies", TRENDS, "sku", "rule", "detail") == [
        ("both", "A", ""),
        ("quiet", "C", ""),
        ("split", "B", ""),
        ("split", "C", ""),
        ("tiny", "D2", "mom"),
        ("tiny", "H", ""),
    ]


def test_stricter_policy_raises_materiality_threshold(spark, scenario_dir):
    policy = replace(DEFAULT_POLICY, gate_floor=Decimal("100.01"))
    analysis = Analysis.of(Landing(Tables(spark, scenario_dir), policy))
    assert collect_rows(analysis.evidence(analysis.scored(), "A", "B", "C")) == []


def test_ad_flags_include_supporting_metrics(result):
    assert result("materiality_gate", ADS, "gate") == [(200,)]
    flags = dict(result("package_anomaly_flags", ADS, "rule", "evidence"))
    assert json.loads(flags.pop("E1")) == {
        "ad_cost_change": -200,
        "profit_change": -30000,
        "gate": 200,
    }
    assert json.loads(flags.pop("E2")) == {
        "ad_spend": 80,
        "ad_share": 0.8,
        "profit": -1,
        "profit_before_ads": 79,
    }
    assert (
        not flags
    ), "a fifth of the ad money is a concentration, but a fall of 100 is below this shop's gate"
    assert (
        "$79.00 before ads"
        in dict(result("detect_anomalies", ADS, "rule", "reason"))["E2"]
    )


def test_cost_setup_error_is_flagged_without_sales_and_tracked_across_months(result):
    assert result("flag_cost_setup_error", COSTS, "period", "component", "cost") == [
        (MARCH, "ocean_freight", -31.5),
        (APRIL, "ocean_freight", -31.5),
    ]
    assert result(
        "recurring_cost_errors", COSTS, "months", "excess_cost", "still_open"
    ) == [(2, 33.02, True)]


def test_warnings_resolve_period_numbers_and_prefer_mom_file(result):
    assert result(
        "quality_sheet_warnings",
        QUALITY,
        "code",
        "about_period",
        "amount",
        "row_count",
        "severity",
    ) == [
        ("orders_without_payout", MARCH, 99.99, 1, "info"),
        ("orders_without_payout", APRIL, 100, 2, "caution"),
        ("unmapped_ads", LAST_APRIL, 4, 1, "info"),
        ("unmapped_ads", APRIL, 0, 0, "info"),
    ]
    message = "In April 2025, 2 order lines worth $100.00 had no payout yet at export."
    assert ("warn", message) in result(
        "data_quality_report", QUALITY, "severity", "message"
    )


def test_value_equal_to_trailing_mean_is_not_flagged(result):
    assert result(
        "flag_against_trailing", TRAILING, "sku", "measure", "current_pct", "trail_rows"
    ) == [
        ("worse", "ad", 10.1, 3),
        ("worse", "margin", 19.9, 3),
    ]


def test_amounts_parsed_from_notes_generate_caveats(result):
    assert result("summary_note_figures", NOTES, "period", "line_item", "amount") == [
        (LAST_APRIL, "Unallocated Credit", 32.99),
        (APRIL, "AD Cost Mapped", -1512.4),
    ]
    assert result("channel_caveats", NOTES, "code") == []
    assert result("channel_caveats_with_notes", NOTES, "code", "amount") == [
        ("ad_cost_mapping_gap", 487.6),
        ("yoy_unallocated_credit", 32.99),
    ]
