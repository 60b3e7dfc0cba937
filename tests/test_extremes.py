"""Test that valid but extreme cell values yield exact results and never fail the job for other shops."""

from decimal import Decimal
from fractions import Fraction

from profitloom.functions.arithmetic import rounded_percent
from profitloom.queries import comparisons, history
from tests.portfolio import APRIL, Portfolio, sale
from tests.support import assert_same_rows, collect_rows

LARGEST = "999999999999.999999"
SMALLEST = "0.000001"


def test_percentages_are_rounded_from_the_exact_quotient(spark):
    near_ties = [
        ("833099744.572631", "2673190260.14"),
        ("49999999.999999", "999999999999.979999"),
        (LARGEST, SMALLEST),
    ]
    pairs = [
        (a * Decimal(numerator), b * Decimal(denominator))
        for numerator, denominator in near_ties
        for a in (1, -1)
        for b in (1, -1)
    ]
    df = spark.createDataFrame(pairs, "a DECIMAL(18, 6), b DECIMAL(18, 6)")
    actual = collect_rows(df.selectExpr("*", rounded_percent("a", "b")))
    assert actual == [
        (a, b, round(100 * Fraction(a) / Fraction(b), 2)) for a, b in sorted(pairs)
    ]


def test_revenue_bridge_handles_extreme_valid_values(spark, tmp_path):
    portfolio, expected = Portfolio(), []
    cases = [
        (1, "3", "10", "4", "12"),
        (1, "7", LARGEST, LARGEST, LARGEST),
        (200, SMALLEST, LARGEST, LARGEST, "1"),
    ]
    for shop, (row_count, *cells) in enumerate(cases):
        portfolio.workbook(
            shop,
            before=[sale("A", *cells[:2], 0)],
            now=[sale("A", *cells[2:], 0)] * row_count,
        )
        baseline_units, baseline_gross, current_units, current_gross = map(
            Fraction, cells
        )
        gross_at_baseline_price = (
            row_count * current_units * baseline_gross / baseline_units
        )
        expected.append(
            (
                shop,
                round(gross_at_baseline_price - baseline_gross, 6),
                round(row_count * current_gross - gross_at_baseline_price, 6),
                True,
            )
        )
    bridge_df = comparisons.revenue_bridge(spark, portfolio.save(tmp_path))
    assert_same_rows(
        collect_rows(
            bridge_df, "shop_id", "volume_effect", "price_effect", "reconciles"
        ),
        expected,
    )


def test_history_deduplication_keeps_last_written_row(spark, tmp_path):
    portfolio = Portfolio()
    portfolio.stored_month(1, APRIL, [sale("A", 1, 10, 9), sale("A", 1, 10, 2)])
    assert collect_rows(
        history.sku_trailing_history(spark, portfolio.save(tmp_path)),
        "point_no",
        "profit",
    ) == [(1, 2)]
