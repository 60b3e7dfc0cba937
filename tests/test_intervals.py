"""Tests for date interval merging and season calendar coverage per theme."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby
from random import Random

from profitloom.queries.history import season_coverage
from tests.portfolio import APRIL, MARCH, Portfolio, sale
from tests.support import collect_rows


def build_calendar_portfolio(*events: tuple) -> Portfolio:
    portfolio = Portfolio()
    for event_id, (start, end, themes) in enumerate(events):
        portfolio.add(
            "season_calendar",
            event_id=event_id,
            event_name="",
            start_date=start,
            end_date=end,
            themes=themes,
        )
    return portfolio


def test_overlapping_and_adjacent_events_count_each_day_once(spark, tmp_path):
    portfolio = build_calendar_portfolio(
        (date(2025, 3, 30), date(2025, 4, 10), ["Fox", "Fox", None]),
        (date(2025, 4, 2), date(2025, 4, 3), ["Fox"]),
        (date(2025, 4, 11), None, ["Fox"]),
        (date(2025, 4, 13), date(2025, 4, 16), ["Fox"]),
        (date(2025, 4, 20), date(2025, 4, 19), ["Fox"]),
        (None, date(2025, 4, 30), ["Fox"]),
        (APRIL, None, None),
    )
    sales = [
        sale("A", 1, 10, 2, theme="Fox"),
        sale("B", 2, 5, 1, theme="fox"),
        sale("C", 1, 1, 1),
    ]
    for shop_id in (1, 2):
        portfolio.stored_month(shop_id, APRIL, sales)

    assert collect_rows(season_coverage(spark, portfolio.save(tmp_path))) == [
        ("Fox", MARCH, 2, 2 / 31, 2, 1, 0, 0, 0),
        ("Fox", APRIL, 15, 0.5, 11, 4, 2, 20, 4),
        ("fox", APRIL, 0, 0, 0, 0, 4, 10, 2),
    ]


def test_sweep_line_coverage_matches_brute_force_count(spark, tmp_path):
    rng = Random(6)
    events = []
    covered_days = defaultdict(set)
    event_ids = defaultdict(set)
    for event_id in range(400):
        start, length = date(2023, 12, 1) + timedelta(rng.randrange(500)), rng.choice(
            [1, 1, 2, 3, 7, 70]
        )
        themes = rng.choices("ABCDEFGHIJKL", k=2)
        events.append((start, start + timedelta(length - 1), themes))
        for day in (start + timedelta(offset) for offset in range(length)):
            for theme in themes:
                covered_days[theme, day.replace(day=1)].add(day.day)
                event_ids[theme, day.replace(day=1)].add(event_id)

    def get_longest_streak(days: set[int]) -> int:
        return max(
            len(list(streak))
            for is_covered, streak in groupby(range(32), days.__contains__)
            if is_covered
        )

    coverage_df = season_coverage(
        spark, build_calendar_portfolio(*events).save(tmp_path)
    )
    assert collect_rows(
        coverage_df, "theme", "period", "covered_days", "longest_stretch", "event_count"
    ) == sorted(
        (*key, len(days), get_longest_streak(days), len(event_ids[key]))
        for key, days in covered_days.items()
    )
