"""Validate model fits, approximate aggregates and predictions against brute-force results and held-out months."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from profitloom.operators import identity
from profitloom.operators.forecast import UnitsModel
from profitloom.operators.lapse import LapseModel, build_lapse_examples
from profitloom.queries import estimates, history, sheets
from profitloom.skew import LARGE_GROUP_SETTING
from profitloom.sources.scratch import stage
from profitloom.sources.tables import Tables
from tests.portfolio import MARCH, month_end, add_months
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    settings,
    read_table_rows,
)

CUTOFF = date(2025, 1, 1)
MONTH_KEY = ("shop_id", "sku", "period_start")


def read_stored_months(data_dir: str) -> dict[tuple, dict]:
    rows = read_table_rows(data_dir, "sku_period_metrics")
    return dict(
        sorted((tuple(row[column] for column in MONTH_KEY), row) for row in rows)
    )


def test_seasonal_indexes_match_reference_fit(spark, data_dir):
    rows_by_theme = defaultdict(list)
    for (shop, sku, period), row in read_stored_months(data_dir).items():
        if row["theme"] is not None and row["units"] > 0:
            rows_by_theme[row["theme"]].append(
                ((shop, sku), period.month, row["units"])
            )

    def fit_factors(rows: list[tuple], axis: int, other_factors: dict) -> dict:
        observed, expected = Counter(), Counter()
        for row in rows:
            observed[row[axis]] += row[2]
            expected[row[axis]] += other_factors[row[1 - axis]]
        return {key: observed[key] / expected[key] for key in observed}

    fitted_rows = []
    for theme, rows in rows_by_theme.items():
        indexes, month_counts = defaultdict(lambda: 1), Counter(
            month for _, month, _ in rows
        )
        for _ in range(10):
            indexes = fit_factors(rows, 1, fit_factors(rows, 0, indexes))
        fitted_rows += [
            (theme, month, month_counts[month], index / fmean(indexes.values()))
            for month, index in indexes.items()
        ]
    assert_same_rows(
        collect_rows(estimates.theme_seasonality(spark, data_dir)), fitted_rows
    )
    with settings(spark, {LARGE_GROUP_SETTING: 20}):
        assert_same_rows(
            collect_rows(estimates.theme_seasonality(spark, data_dir)), fitted_rows
        )


def test_approx_quartile_rank_error_is_within_half_a_percent(spark, data_dir):
    rows = read_stored_months(data_dir).values()
    thresholds_by_month = collect_by_key(
        estimates.approx_segment_thresholds(spark, data_dir), "period_start"
    )
    assert {
        period: row["sku_count"] for period, row in thresholds_by_month.items()
    } == Counter(row["period_start"] for row in rows)
    for period, thresholds in thresholds_by_month.items():
        for measure, column in (("gross", "gross"), ("margin", "profit_margin_pct")):
            values = sorted(
                float(r[column])
                for r in rows
                if r["period_start"] == period and r[column] is not None
            )
            for percentile in (25, 50, 75):
                threshold = thresholds[f"{measure}_p{percentile}"]
                assert (
                    bisect_left(values, threshold)
                    <= (percentile + 0.5) / 100 * len(values) + 1
                )
                assert (
                    bisect_right(values, threshold)
                    >= (percentile - 0.5) / 100 * len(values) - 1
                )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    active_keys = [
        key for key, row in read_stored_months(data_dir).items() if row["units"] > 0
    ]
    counts_by_month = collect_by_key(
        estimates.approx_active_sku_counts(spark, data_dir), "period_start"
    )
    assert {
        period: row["active_items"] for period, row in counts_by_month.items()
    } == Counter(key[2] for key in active_keys)
    for period, counts in counts_by_month.items():
        for window_months in (3, 12):
            window_start = add_months(period, 1 - window_months)
            items = {
                (shop, sku)
                for shop, sku, month in active_keys
                if window_start <= month <= period
            }
            assert counts[f"items_{window_months}m"] == pytest.approx(
                len(items), rel=0.05, abs=2
            )


def test_trend_direction_is_consistent_with_profit_deltas(spark, data_dir):
    stored_months = read_stored_months(data_dir)
    series = collect_by_key(
        history.sku_trend_series(spark, data_dir), "shop_id", "sku", "period_end"
    )
    for shop, sku, period in stored_months:
        window = (
            stored_months.get((shop, sku, add_months(period, -lag)))
            for lag in (2, 1, 0)
        )
        profits = [row["profit"] for row in window if row]
        deltas = [
            (current - previous, previous)
            for previous, current in zip(profits, profits[1:])
        ]
        direction = series[shop, sku, month_end(period)]["trend_direction"]
        assert direction == "flat" or any(
            delta > 0 if direction == "rising" else delta < 0 for delta, _ in deltas
        )
        large_deltas = [
            delta
            for delta, previous in deltas
            if abs(delta) > max(1000, abs(previous) / 2)
        ]
        assert (
            direction != "flat"
            or len(large_deltas) < 2
            or large_deltas[0] * large_deltas[1] < 0
        )


def test_extracts_amount_from_every_sample_note_containing_a_number(spark, sample_dir):
    parsed_notes = sheets.summary_note_figures(spark, sample_dir).collect()
    rows = [
        row
        for row in read_table_rows(sample_dir, "sheet_rows")
        if row["sheet"] == "Summary"
    ]
    files_with_note_header = {
        row["file_id"] for row in rows if row["row_idx"] == 0 and "Note" in row["cells"]
    }
    cells = [
        cell or ""
        for row in rows
        if row["row_idx"] > 0 and row["file_id"] in files_with_note_header
        for cell in row["cells"][1:]
    ]

    assert sorted(row.note for row in parsed_notes) == sorted(
        c for c in cells if re.search(r"(?=.*\d).*[a-z]{4}", c)
    )
    assert all(
        abs(row.amount) == float(re.search(r"[\d.]+", row.note)[0])
        for row in parsed_notes
    )


def test_forecasts_beat_naive_baseline_on_held_out_months(spark, data_dir, sample_dir):
    forecasts = estimates.units_forecast(spark, data_dir).collect()
    months = list(read_stored_months(data_dir).items())
    expected = [
        (*key, row["units"], previous_row["units"])
        for (previous_key, previous_row), (key, row) in zip(months, months[1:])
        if key[:2] == previous_key[:2] and key[2] >= CUTOFF
    ]

    assert_same_rows([row[:-1] for row in forecasts], expected)
    assert all(0 <= row.predicted_units < float("inf") for row in forecasts)
    if data_dir == sample_dir:
        model_error = sum(
            abs(row.predicted_units - row.actual_units) for row in forecasts
        )
        naive_error = sum(abs(row.naive_units - row.actual_units) for row in forecasts)
        assert model_error <= 0.9 * naive_error


def test_lapse_scores_meet_auc_and_calibration_targets_on_held_out_months(
    spark, data_dir, sample_dir
):
    scores = estimates.lapse_risk(spark, data_dir).collect()
    stored_months = read_stored_months(data_dir)
    recorded_months = {
        (row["shop_id"], row["period_start"])
        for row in read_table_rows(data_dir, "run_history")
    }
    expected = [
        (shop, sku, period, (shop, sku, add_months(period, 1)) not in stored_months)
        for shop, sku, period in stored_months
        if period >= CUTOFF and (shop, add_months(period, 1)) in recorded_months
    ]

    assert_same_rows([row[:-1] for row in scores], expected)
    assert all(0 <= row.lapse_probability <= 1 for row in scores)
    if data_dir == sample_dir:
        lapsed, retained = (
            sorted(r.lapse_probability for r in scores if r.lapsed == label)
            for label in (True, False)
        )
        roc_auc = fmean(
            (bisect_left(retained, p) + bisect_right(retained, p)) / 2 / len(retained)
            for p in lapsed
        )
        assert roc_auc >= 0.8
        assert fmean(lapsed + retained) == pytest.approx(
            len(lapsed) / len(scores), abs=0.02
        )


def triple_units_from(sku_history, start_month: date):
    """Triple units from ``start_month`` onward and repartition to change the row order."""
    units = F.when(F.col("period_start") >= start_month, 3 * F.col("units")).otherwise(
        F.col("units")
    )
    return sku_history.repartition(5).withColumn("units", units)


def test_forecast_has_no_leakage_from_target_or_future_months(spark, sample_dir):
    def forecast_through_march(sku_history) -> list[tuple]:
        forecasts = UnitsModel.train(sku_history, CUTOFF).predict(sku_history, CUTOFF)
        return collect_rows(
            forecasts.filter(F.col("period_start") <= MARCH),
            *MONTH_KEY,
            "predicted_units",
        )

    history_df = Tables(spark, sample_dir).sku_period_metrics
    assert forecast_through_march(history_df) == forecast_through_march(
        triple_units_from(history_df, MARCH)
    )


def test_lapse_score_has_no_leakage_from_future_months(spark, sample_dir):
    tables = Tables(spark, sample_dir)

    def score_before_march(sku_history) -> list[tuple]:
        examples = stage(build_lapse_examples(sku_history, tables.run_history))
        scores = LapseModel.train(examples, CUTOFF).score(examples, CUTOFF)
        return collect_rows(
            scores.filter(F.col("period_start") < MARCH),
            *MONTH_KEY,
            "lapse_probability",
        )

    assert score_before_march(tables.sku_period_metrics) == score_before_march(
        triple_units_from(tables.sku_period_metrics, MARCH)
    )


def test_models_return_fallback_predictions_without_training_data(spark, awkward_dir):
    early_cutoff = date(2000, 1, 1)
    assert set(
        collect_rows(
            estimates.lapse_risk(spark, awkward_dir, cutoff=early_cutoff),
            "lapse_probability",
        )
    ) == {(0.5,)}
    steady_df = estimates.units_forecast(
        spark, awkward_dir, cutoff=early_cutoff
    ).filter("sku = 'steady'")
    assert set(collect_rows(steady_df, "predicted_units")) == {(2,)}


@pytest.mark.parametrize("links_per_task", [1000, 10], ids=["small shop", "large shop"])
def test_long_rename_chain_converges_to_one_group_in_few_iterations(
    spark, monkeypatch, links_per_task
):
    skus = [f"S{i:03d}" for i in range(200)]
    Random(11).shuffle(skus)
    chain_rows = [
        (1, sku, f"L{i + offset}") for i, sku in enumerate(skus) for offset in (0, 1)
    ]
    isolated_rows = [(2, "S150", "L7"), (1, "Z", " ")]
    links_df = spark.createDataFrame(
        chain_rows + isolated_rows, "shop_id BIGINT, sku STRING, listing_ref STRING"
    )
    staged_dfs = []
    monkeypatch.setattr(
        identity, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )

    with settings(spark, {LARGE_GROUP_SETTING: links_per_task}):
        members_df = identity.resolve_identity_groups(links_df)
    group_sizes = Counter(
        collect_rows(members_df, "shop_id", "group_sku", "group_skus", "group_listings")
    )

    assert group_sizes == {
        (1, "S000", 200, 201): 200,
        (2, "S150", 1, 1): 1,
        (1, "Z", 1, 0): 1,
    }
    assert len(staged_dfs) < 15
