"""Tests for margin drivers and anomaly flag follow-up, using hand-calculated expected values."""

from datetime import date

from profitloom.queries.anomalies import flag_followup
from profitloom.queries.comparisons import sku_margin_drivers
from tests.portfolio import Portfolio, sale
from tests.support import assert_same_rows, collect_rows


def test_margin_change_is_broken_down_by_component(spark, tmp_path):
    portfolio = Portfolio()
    current_sales = [
        sale("MUG", 20, 2000, 500, cogs=-800, ad_cost=-600),
        sale("TIE", 1, 600, "399.999991", cogs="-200.000009"),
        sale(
            "HUGE",
            1,
            "0.000001",
            "0.000001",
            cogs=-999_999_999_999,
            refund=999_999_999_999,
        ),
        sale("NEW", 1, 10, 5),
        sale("FREE", 1, 0, -5),
    ]
    prior_sales = [sale("MUG", 10, 1000, 600, cogs=-400), sale("TIE", 1, 3, 2, cogs=-1)]
    portfolio.workbook(
        1,
        now=current_sales,
        before=[*prior_sales, sale("HUGE", 1, 1, 1), sale("FREE", 1, 10, 5)],
    )
    drivers_df = sku_margin_drivers(spark, portfolio.save(tmp_path))

    assert collect_rows(drivers_df, "sku", "component", "effect_pts", "margin_pts") == [
        ("HUGE", "cogs", -9.99999999999e19, 0),
        ("HUGE", "refund", 9.99999999999e19, 0),
        ("MUG", "ad_cost", -30, -35),
        ("MUG", "cogs", 0, -35),
        ("MUG", "residual", -5, -35),
        ("TIE", "cogs", -0.000002, -0.000002),
    ]


def test_flag_status_is_tracked_across_month_without_run(spark, tmp_path):
    portfolio = Portfolio()
    january, february, april, may, june = months = [
        date(2025, month, 1) for month in (1, 2, 4, 5, 6)
    ]
    for month in months:
        costs = (
            {}
            if month == may
            else {"customs": -500, "ocean_freight": -500 * (month == february)}
        )
        portfolio.workbook(1, period=month, now=[sale("channel", 2, 100, 10, **costs)])
    followup_df = flag_followup(spark, portfolio.save(tmp_path)).filter(
        "pipeline_rule_id IN ('G', 'H')"
    )

    assert_same_rows(
        collect_rows(
            followup_df,
            "period",
            "scope",
            "previous_period",
            "status",
            "flag_count",
            "runs_flagged",
            "first_period",
        ),
        [
            (january, "sku", None, "new", 1, 1, january),
            (february, "sku", january, "persisting", 2, 2, january),
            (april, "sku", february, "persisting", 1, 3, january),
            (may, "sku", april, "ended", 0, 3, january),
            (june, "sku", may, "new", 1, 1, june),
        ],
    )
