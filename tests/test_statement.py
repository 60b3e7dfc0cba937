"""Tests for the P&L statement aggregated by shop, category and theme."""

import math
import re
from collections import defaultdict

from profitloom.operators.statement import AMOUNTS, GROUPING_LEVELS
from profitloom.queries.skus import category_theme_statement
from profitloom.skew import LARGE_GROUP_SETTING
from tests.portfolio import Portfolio, sale
from tests.support import assert_same_rows, collect_rows, settings


def test_null_theme_is_distinct_from_subtotal_and_empty_string(spark, tmp_path):
    portfolio = Portfolio()
    april_rows = [
        sale("MUG", 1, 100, 10, category="Home", theme="Fox"),
        sale("MUG", 1, 100, 10, category="Garden"),
        sale("JUG", 1, 50, 25, category="Home"),
        sale("OLD", 0, 0, -5, category="Home", theme=""),
    ]
    portfolio.workbook(1, now=april_rows, before=april_rows)
    portfolio.workbook(1, "yoy", now=april_rows)
    portfolio.workbook(2, now=[sale("CAP", 3, 150, 60)])

    statement_df = category_theme_statement(spark, portfolio.save(tmp_path))

    assert_same_rows(
        collect_rows(
            statement_df,
            "level",
            "shop_id",
            "category",
            "theme",
            "skus",
            "active_skus",
            "profit",
            "margin_pct",
        ),
        [
            ("portfolio", None, None, None, 4, 3, 100, 25),
            ("shop", 1, None, None, 3, 2, 40, 16),
            ("category", 1, "Home", None, 3, 2, 40, 16),
            ("theme", 1, None, "Fox", 1, 1, 20, 10),
            ("theme", 1, None, None, 1, 1, 25, 50),
            ("theme", 1, None, "", 1, 0, -5, None),
            ("category_theme", 1, "Home", "Fox", 1, 1, 20, 10),
            ("category_theme", 1, "Home", None, 1, 1, 25, 50),
            ("category_theme", 1, "Home", "", 1, 0, -5, None),
            *(
                (level, 2, None, None, 1, 1, 60, 40)
                for level in GROUPING_LEVELS
                if level != "portfolio"
            ),
        ],
    )


def test_grouping_levels_reconcile_to_portfolio_total_in_single_scan(
    spark, sample_dir, capsys
):
    statement_df = category_theme_statement(spark, sample_dir)
    statement_df.explain()
    plan = capsys.readouterr().out
    totals = defaultdict(float)
    for row in statement_df.toArrow().to_pylist():
        for metric in ("skus", "active_skus", *AMOUNTS):
            totals[row["level"], row["period"], metric] += row[metric]

    assert {level for level, *_ in totals} == GROUPING_LEVELS.keys()
    assert all(
        math.isclose(total, totals["portfolio", *key], abs_tol=1e-5)
        for (_, *key), total in totals.items()
    )
    assert (
        plan.count("Expand") == 1 and "partial_sum" in plan.split("Expand")[1]
    ), "only sums are repeated"


def test_expand_partition_count_scales_with_fact_rows(spark, tmp_path, capsys):
    portfolio = Portfolio()
    portfolio.workbook(
        1, now=[sale(f"CAP-{n}", 1, 10, 2, category=str(n)) for n in range(40)]
    )
    with settings(spark, {LARGE_GROUP_SETTING: 20}):
        category_theme_statement(spark, portfolio.save(tmp_path)).explain()
    assert re.search(
        r"Expand (?s:.*)Exchange hashpartitioning\(.*, 11\)", capsys.readouterr().out
    )
