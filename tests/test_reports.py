"""Tests for documents and reports generated from hand-written packages."""

import json
import re

import pytest

from profitloom.queries import archive
from tests.portfolio import APRIL, Portfolio
from tests.support import collect_rows

DECLINING, WITHOUT_FLAGS, UNFLAGGED, UNUSUAL, EXTENDED = range(1, 6)
CHANNEL_FILES = {"channel_metrics.json": '{"current": {"gross": 10, "profit": 1}}'}


def make_anomaly_flag(
    sku: str | None, kind: str | None, severity: str = "high", **evidence: object
) -> dict:
    return {"sku": sku, "kind": kind, "severity": severity, "evidence": evidence}


@pytest.fixture(scope="module")
def packages(tmp_path_factory) -> str:
    decline_flags = [
        make_anomaly_flag(f"S{n:02}", "both_lenses_down", profit_delta_mom=-100 * n)
        for n in range(1, 13)
    ]
    flags_by_shop = {
        DECLINING: [
            *decline_flags,
            make_anomaly_flag("S12", "low_volume_caution", "low", units=2),
        ],
        UNFLAGGED: [],
        UNUSUAL: [
            make_anomaly_flag("A", "never_seen", "medium", cost=9),
            make_anomaly_flag("B", "below_historical_avg"),
            make_anomaly_flag(None, None, "?"),
        ],
    }
    portfolio = Portfolio()
    for shop_id, flags in flags_by_shop.items():
        portfolio.package(
            shop_id, APRIL, CHANNEL_FILES | {"anomaly_flags.json": json.dumps(flags)}
        )
    portfolio.package(WITHOUT_FLAGS, APRIL, CHANNEL_FILES)
    extended_files = {
        "anomaly_flags.json": '[{"sku": "A", "owner": {"team": 7}, "evidence": {"cost": 1, "cost": 2}}, {}]',
        "sku_metrics_current.csv": "sku,gross,profit,segment,shelf,tag\n007,50.5,-3,Fix,12,12 [new]\n",
        "sku_comparisons_mom.json": '[{"sku": "B", "profit_delta": " 5 ", "profit_current": "n/a", "tags": [1, "x"]}]',
    }
    portfolio.package(EXTENDED, APRIL, CHANNEL_FILES | extended_files)
    return portfolio.save(tmp_path_factory.mktemp("packages"))


def test_json_with_trailing_content_is_reported_as_malformed(spark, tmp_path):
    # These files are intentionally malformed.
    files = [
        ("anomaly_flags.json", '[{"sku":"A"}], "n": 1'),
        ("sku_metrics_current.json", '[{"sku":"A"}], "n": []'),
        ("channel_metrics.json", '{"current":{}}, "mom": {}'),
        ("run_metadata.json", '{}}, "envelope": {"a": {}'),
        ("data_quality_warnings.json", "[] []"),
    ]
    portfolio = Portfolio()
    portfolio.package(1, APRIL, dict(files))
    malformed_df = archive.broken_package_components(spark, portfolio.save(tmp_path))
    assert collect_rows(malformed_df, "file_name") == sorted(file[:1] for file in files)
