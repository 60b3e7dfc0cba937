"""Tests that compare query output on one small portfolio with hand-calculated results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from profitloom.queries.catalog import QUERIES
from tests.portfolio import APRIL, LAST_APRIL, MARCH, Portfolio, add_months, sale
from tests.support import assert_same_rows, collect_rows

JANUARY, FEBRUARY, MAY, JUNE, JULY = (date(2025, month, 1) for month in (1, 2, 5, 6, 7))
UNSETTLED = "Orders Without Payout"
PROFIT = "Total Profit"
MONTHLY = "P&L 2025.03 vs 2025.04.xlsm"
YEARLY = "P&L 2024.04 vs 2025.04.xlsm"
IN_APRIL = "month(period) = 4"
MONTHLY_FILE = "file_id = 1"


def build_example_portfolio() -> Portfolio:
    """Build three shops: 1 has MoM and YoY workbooks for April, 2 has two MoM workbooks, and 3 has only history."""
    portfolio = Portfolio()
    april_rows = [
        sale(
            "MUG",
            10,
            1000,
            200,
            theme="Home",
            ad_cost=-300,
            cogs=-400,
            customs=-20,
            returned_units=1,
        ),
        sale("CAP", 40, 800, 320, theme="Wear", ad_cost=-100),
        sale("PEN", 4, 200, -20, ad_cost=-100),
        sale("OLD", 0, 0, -10, ad_cost=-10),
    ]
    march_rows = [
        sale("MUG", 10, 1000, 500, theme="Home"),
        sale("CAP", 20, 400, 100, theme="Wear"),
        sale("OLD", 5, 100, 20),
    ]
    prior_year_rows = [
        sale("MUG", 10, 1000, 600, theme="Home"),
        sale("CAP", 50, 1000, 500),
        sale("PEN", 1, 50, -200),
    ]
    line_items = {
        "gross": (1500, 2000),
        "profit": (620, 490),
        "ad_cost": (-100, -510),
        "units": (36, 54),
    }
    line_items |= {
        "ad_cost_mapped": (None, -500),
        "unsettled_referral_fee": ("n/a", -12),
    }
    quality_sheets = {
        UNSETTLED: [(2, "x", 150), (2, "y", 50), (1, "z", 30)],
        "Unmapped Ads": [],
    }
    portfolio.workbook(
        1, now=april_rows, before=march_rows, lines=line_items, quality=quality_sheets
    )
    portfolio.workbook(
        1,
        "yoy",
        now=april_rows,
        before=prior_year_rows,
        lines={"gross": (2050, 2000), "profit": (900, 490)},
    )
    portfolio.stored_month(
        1,
        MARCH,
        [sale("MUG", 10, 1000, 510), march_rows[1], sale("GONE", 1, 10, 5)],
        {PROFIT: 615},
    )
    portfolio.package(
        1,
        APRIL,
        {
            "channel_metrics.json": json.dumps(
                {"current": {"gross": 2000.01, "profit": 500}}
            )
        },
    )
    portfolio.add(
        "season_calendar",
        event_id=1,
        event_name="Spring",
        start_date=date(2025, 4, 10),
        themes=["Home"],
    )

    portfolio.workbook(
        2, period=MARCH, quality={UNSETTLED: [(2, "a", 10), (2, "a", 5), (2, "b", 20)]}
    )
    header = ["Date Range", "Marketplace SKU", "Total Profit ", "Total Gross Sale"]
    portfolio.workbook(
        2, quality={UNSETTLED: [(1, "a", 15)]}, header=header, header_row=5
    )
    for file_name in ("~$lock.xlsm", "final.xlsm", "2025.01 vs 2025.04.xlsm"):
        portfolio.file(2, file_name)
    portfolio.add("run_manifest", shop_id=2, period=MARCH, status="complete")
    portfolio.add("run_manifest", shop_id=2, period=APRIL, status="Complete")

    for month_offset, profit in enumerate([100, 90, 80, 70, 70, 110, 20]):
        sku_rows = [sale("H", 10, 200, profit)] + [
            sale("LINE", 1, 100, 10 + 10 * month_offset)
        ] * (month_offset in (0, 1, 3))
        portfolio.stored_month(
            3, add_months(JANUARY, month_offset), sku_rows, {PROFIT: profit}
        )
    return portfolio


# Query name -> (filter predicate, space-separated columns, expected rows).
EXAMPLES = {
    "workbook_validation": (
        "shop_id = 2",
        "status period lens",
        [("valid", MARCH, "mom"), ("valid", APRIL, "mom")]
        + [(status, None, None) for status in ("ignored", "no_periods", "bad_gap")],
    ),
    "sheet_presence": (
        f"{MONTHLY_FILE} AND sheet RLIKE 'Margin|Payout|Ads'",
        "sheet state data_rows",
        [("Profit Margin", "filled", 7), (UNSETTLED, "filled", 3)]
        + [("Unmapped Ads", "empty", 0), ("Unmapped Payout", "absent", None)],
    ),
    "header_discovery": (
        "shop_id = 2",
        "header_row missing_required unknown_columns",
        [(2, "", ""), (5, "Total Profit|Total Sold Units", "Total Profit ")],
    ),
    "sku_metrics": (
        f"{MONTHLY_FILE} AND {IN_APRIL}",
        "sku ad_spend profit_before_ads profit_margin_pct contribution_margin breakeven_roas",
        [
            ("MUG", 300, 500, 20, 0.5, 2),
            ("CAP", 100, 420, 40, 0.525, 800 / 420),
            ("PEN", 100, 80, -10, 0.4, 2.5),
        ],
    ),
    "quality_sheet_totals": (
        MONTHLY_FILE,
        "sheet about_period row_count amount empty_sheet",
        [
            (UNSETTLED, APRIL, 2, 200, False),
            (UNSETTLED, MARCH, 1, 30, False),
            ("Unmapped Ads", APRIL, 0, 0, True),
        ],
    ),
    "package_sku_comparisons": (
        "shop_id = 1 AND lens = 'mom'",
        "sku theme profit_current profit_baseline profit_delta_pct units_delta materiality",
        [
            ("MUG", "Home", 200, 500, -60, 0, "material"),
            ("CAP", "Wear", 320, 100, 220, 20, "material"),
        ]
        + [
            ("PEN", None, -20, 0, None, 4, "noise"),
            ("OLD", None, 0, 20, -100, -5, "noise"),
        ],
    ),
    "lens_pairing": (
        "main_file_id = mom_file_id",
        "shop_id period unused_files is_latest",
        [(1, APRIL, 0, True), (2, MARCH, 0, False), (2, APRIL, 0, True)],
    ),
    "pending_runs": (
        "true",
        "shop_id period reason old_status lenses",
        [
            (1, APRIL, "new", None, "mom,yoy"),
            (2, APRIL, "not_complete", "Complete", "mom"),
        ],
    ),
    "normalize_summary": (
        f"{MONTHLY_FILE} AND line_item = 'Unsettled Referral Fee'",
        "period amount",
        [(MARCH, None), (APRIL, -12)],
    ),
    "period_selfcheck": (
        f"{MONTHLY_FILE} AND {IN_APRIL}",
        "skus active_skus units gross profit active_profit idle_loss_makers",
        [(4, 3, 54, 2000, 490, 500, 1)],
    ),
    "summary_tieout": (
        "shop_id = 1",
        "period line_item summary_amount sku_total gap",
        [
            (MARCH, "Total AD Cost", -100, 0, -100),
            (MARCH, "Total Sold Units", 36, 35, 1),
        ],
    ),
    "merged_summary": (
        f"shop_id = 1 AND line_item = '{PROFIT}'",
        "about_period amount source_lens",
        [(LAST_APRIL, 900, "yoy"), (MARCH, 620, "mom"), (APRIL, 490, "mom")],
    ),
    "segment_counts": (
        f"{MONTHLY_FILE} AND {IN_APRIL}",
        "segment skus gross profit",
        [("PauseAds", 1, 200, -20), ("Scale", 1, 1000, 200), ("Steady", 1, 800, 320)]
        + [(segment, 0, 0, 0) for segment in ("TestMore", "Fix", "Deprioritize")],
    ),
    "unit_economics": (
        f"{MONTHLY_FILE} AND {IN_APRIL} AND sku = 'MUG'",
        "price_per_unit cogs_per_unit freight_per_unit customs_per_unit profit_per_unit return_rate",
        [(100, 40, 0, 2, 20, 0.1)],
    ),
    "segment_migration": (
        "lens = 'mom'",
        "from_segment to_segment skus profit_delta",
        [("Scale", "Scale", 1, -300), ("Steady", "Steady", 1, 220)]
        + [("Steady", "Inactive", 1, -20), ("Inactive", "PauseAds", 1, -20)],
    ),
    "theme_performance": (
        "true",
        "theme gross margin_pct gross_share profit_delta_mom profit_delta_yoy",
        [
            ("Home", 1000, 20, 0.5, -300, -400),
            ("Wear", 800, 40, 0.4, 220, 320),
            ("(none)", 200, -10, 0.1, -40, -320),
        ],
    ),
    "ad_spend_concentration": (
        "true",
        "advertised_skus ad_spend top_sku top_share weak_share idle_spend",
        [(3, 500, "MUG", 0.6, 0.2, 10)],
    ),
    "settlement_followup": (
        "true",
        "shop_id period open_orders open_amount still_open_orders still_open_amount",
        [(2, MARCH, 2, 35, 1, 15)],
    ),
    "cost_bridge_lines": (
        "shop_id = 1 AND delta != 0",
        "lens line_no delta pct_of_profit_delta",
        [
            ("mom", 1, 500, -384.62),
            ("mom", 10, -410, 315.38),
            ("yoy", 1, -50, None),
            ("yoy", 10, -510, None),
        ],
    ),
    "package_channel_lenses": (
        "shop_id = 1",
        "lens gross_pct profit_pct units_pct margin_pts baseline_margin_pct",
        [
            ("mom", 33.33, -20.97, 50, -16.83, 41.33),
            ("yoy", -2.44, -45.56, None, -19.4, 43.9),
        ],
    ),
    "raw_vs_package_conflicts": (
        "true",
        "metric package_value raw_value conflict",
        [("gross", 2000.01, 2000, False), ("profit", 500, 490, True)],
    ),
    "report_caveats": (
        "source = 'raw' AND message LIKE '% 500 % 490.%'",
        "code subject severity",
        [("raw_vs_package_conflict", "profit", None)],
    ),
    "data_quality_evidence": (
        "shop_id = 1 AND about_period = period",
        "figure value",
        [
            ("empty_sheet", 1),
            ("period_int", 2),
            ("share_of_gross", 0.1),
            ("period_gross", 2000),
        ]
        + [("total_ad_cost", 510), ("mapped_ad_cost", 500)]
        + [("unsettled_referral_fee", -12), ("orders_without_payout_gross", 200)]
        + [("residual", 150), ("profit_change", -410), ("threshold", 1)],
    ),
    "data_quality_report": (
        "message LIKE '%-$12.00%$200.00%' OR message LIKE '%$510.00%$500.00%$10.00%'",
        "code amount",
        [("unsettled_referral_fee", -12), ("ad_cost_mapping_gap", 10)],
    ),
    "structural_movers": (
        "true",
        "mover_rank sku divergence",
        [(1, "CAP", 400), (2, "PEN", 200)],
    ),
    "flag_margin_erosion": (
        "rule = 'D1'",
        "lens profit_change gross_change gate",
        [("mom", -130, 500, 100), ("yoy", -410, -50, 100)],
    ),
    "flag_ad_efficiency": (
        "rule = 'E3'",
        "sku ad_amount ad_share",
        [("MUG", 300, 0.6)],
    ),
    "flags_by_sku": (
        "true",
        "sku flag_count high_count rules",
        [
            ("MUG", 4, 2, "A,D2,E3"),
            ("CAP", 2, 1, "B,C"),
            ("PEN", 3, 1, "B,E2,H"),
            ("channel", 4, 0, "D1,E1"),
        ],
    ),
    "flag_summary": (
        "shop_id = 1",
        "category flag_count high_count flagged_skus",
        [
            ("trend", 4, 2, 3),
            ("ad", 4, 2, 2),
            ("margin", 4, 0, 1),
            ("data_integrity", 0, 0, 0),
            ("caution", 1, 0, 1),
        ],
    ),
    "flag_calendar_context": (
        "true",
        "sku first_event unexplained",
        [("MUG", "Spring", False), ("CAP", None, True), ("PEN", None, True)],
    ),
    "trailing_periods": (
        "month(period_start) IN (3, 7)",
        "shop_id sufficient periods",
        [
            (1, False, ""),
            (3, False, "2025-01,2025-02"),
            (3, True, "2025-01,2025-02,2025-03,2025-04,2025-05,2025-06"),
        ],
    ),
    "sku_trailing_history": (
        "shop_id = 3 AND point_no IN (1, 3)",
        "sku point_no period_start profit",
        [
            ("H", 1, FEBRUARY, 90),
            ("H", 3, APRIL, 70),
            ("LINE", 1, JANUARY, 10),
            ("LINE", 3, APRIL, 40),
        ],
    ),
    "channel_trailing_history": (
        "shop_id = 3",
        "month_no period_start amount trailing_mean",
        [(1, MAY, 70, 200 / 3), (2, JUNE, 110, 200 / 3), (3, JULY, 20, 200 / 3)],
    ),
    "trailing_means": (
        "month(period_start) = 5",
        "prior_rows profit_avg_3 profit_avg_6 units_avg_6 margin_avg_3 margin_avg_6",
        [(4, 80, 85, 10, 40, 42.5)],
    ),
    "baseline_restatements": (
        "true",
        "sku change units_change gross_change profit_change",
        [
            ("MUG", "restated", 0, 0, -10),
            ("OLD", "added", 5, 100, 20),
            ("GONE", "removed", -1, -10, -5),
        ],
    ),
    "decline_watchlist": (
        "true",
        "sku first_fall last_fall falls profit_before profit_after ongoing",
        [("H", FEBRUARY, APRIL, 3, 100, 70, False)],
    ),
    "sku_outlier_scores": (
        "true",
        "period_start trail_median trail_spread score",
        [(JULY, 85, 15, -65 / 15)],
    ),
    "sku_trend_fit": (
        "sku = 'LINE'",
        "points last_period slope next_profit r_squared",
        [(3, APRIL, 10, 50, 1)],
    ),
    "portfolio_statement": (
        "month(period_start) = 3",
        "shops total mom_shops mom_change yoy_shops yoy_change",
        [(2, 695, 1, -10, 0, None)],
    ),
    "stream_workbook_arrivals": (
        IN_APRIL,
        "shop_id mom_files yoy_files mom_file yoy_file",
        [(1, 1, 1, MONTHLY, YEARLY), (2, 1, 0, MONTHLY, None)],
    ),
    "stream_period_totals": (
        MONTHLY_FILE,
        "period row_count units gross profit gross_gap",
        [(MARCH, 3, 35, 1500, 620, 0), (APRIL, 4, 54, 2000, 490, 0)],
    ),
    "stream_unsettled_exposure": (
        MONTHLY_FILE,
        "about_period row_count amount share_of_gross severity",
        [(MARCH, 1, 30, 0.02, "info"), (APRIL, 2, 200, 0.1, "caution")],
    ),
    "stream_history_upsert": (
        "shop_id = 1",
        "period_start source_file from_stream sku_count sku_profit line_count",
        [(MARCH, "earlier.xlsm", False, 3, 615, 1), (APRIL, MONTHLY, True, 3, 500, 6)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected query. Queries run concurrently because one alone leaves most cores idle."""
    data_dir = build_example_portfolio().save(tmp_path_factory.mktemp("worked"))

    def run_query(name: str) -> list[tuple]:
        predicate, columns, _ = EXAMPLES[name]
        return collect_rows(
            QUERIES[name](spark, data_dir).filter(predicate), *columns.split()
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][-1])
