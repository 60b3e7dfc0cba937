"""Tests for the anchor check and other blocking preflight checks, using hand-calculated cases."""

import pytest

from profitloom.queries import landing
from tests.portfolio import Portfolio, sale
from tests.support import collect_by_key

GAPS = (
    "catalog_gross_gap",
    "catalog_profit_gap",
    "active_gross_gap",
    "active_profit_gap",
    "active_units_gap",
)
MONTHLY = [sale("CAP", 10, "100.10", "30.30"), sale("OLD", 0, 5, -2)]
# Case name -> (YoY workbook rows for the same month, expected status, expected gaps), with one shop per case.
YEARLY_CASES = {
    "equal": (MONTHLY[::-1], "ok", (0, 0, 0, 0, 0)),
    "only the active units differ": (
        [sale("CAP", 9, "100.10", "30.30"), MONTHLY[1]],
        "mismatch",
        (0, 0, 0, 0, -1),
    ),
    "exactly a cent": (
        [sale("CAP", "10.01", "100.11", "30.29"), MONTHLY[1]],
        "ok",
        (0.01, -0.01, 0.01, -0.01, 0.01),
    ),
    "just over": (
        [sale("CAP", 10, "100.110001", "30.30"), MONTHLY[1]],
        "mismatch",
        (0.010001, 0, 0.010001, 0, 0),
    ),
    "only a dormant SKU differs": (
        [MONTHLY[0], sale("OLD", 0, 5, -3)],
        "mismatch",
        (0, -1, 0, 0, 0),
    ),
    "gross moves to a dormant SKU": (
        [sale("CAP", 10, "99.10", "30.30"), sale("OLD", 0, 6, -2)],
        "mismatch",
        (0, 0, -1, 0, 0),
    ),
    "no rows": ([], "mismatch", (-105.1, -28.3, -100.1, -30.3, -10)),
}
SHOP_ID_BY_CASE = {case: shop_id for shop_id, case in enumerate(YEARLY_CASES)}
ONE_LENS, NO_TOTALS, ALL_FAULTS = 20, 21, 22


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    portfolio = Portfolio()
    for case, (rows, *_) in YEARLY_CASES.items():
        portfolio.workbook(
            SHOP_ID_BY_CASE[case], now=MONTHLY, before=[sale("CAP", 1, 1, 1)]
        )
        portfolio.workbook(SHOP_ID_BY_CASE[case], "yoy", now=rows)
    portfolio.workbook(ONE_LENS, "yoy", now=MONTHLY)
    for shop_id in (NO_TOTALS, ALL_FAULTS):
        portfolio.workbook(shop_id, now=MONTHLY, lines={"profit": (1, "#REF!")})
    portfolio.workbook(
        ALL_FAULTS, "yoy", now=[sale("CAP", 1, 1, 1, date_range="April")]
    )
    return portfolio.save(tmp_path_factory.mktemp("anchors"))


@pytest.fixture(scope="module")
def anchors(spark, folder) -> dict:
    return collect_by_key(landing.anchor_check(spark, folder), "shop_id")


@pytest.mark.parametrize("case", YEARLY_CASES)
def test_gaps_equal_yoy_total_minus_mom_total(anchors, case):
    row = anchors[SHOP_ID_BY_CASE[case]]
    assert (row["status"], tuple(row[gap] for gap in GAPS)) == YEARLY_CASES[case][1:]


def test_anchor_check_is_skipped_for_single_workbook(anchors):
    assert [anchors[ONE_LENS][column] for column in ("status", *GAPS)] == [
        "skipped",
        *[None] * 5,
    ]


def test_preflight_reports_first_failed_check(spark, folder):
    verdicts = {
        shop_id: row["verdict"]
        for shop_id, row in collect_by_key(
            landing.run_preflight(spark, folder), "shop_id"
        ).items()
    }
    expected_anchor_verdicts = {
        shop_id: "ready" if YEARLY_CASES[case][1] == "ok" else "anchor_mismatch"
        for case, shop_id in SHOP_ID_BY_CASE.items()
    }
    assert verdicts == expected_anchor_verdicts | {
        ONE_LENS: "ready",
        NO_TOTALS: "channel_missing",
        ALL_FAULTS: "load_failed",
    }
