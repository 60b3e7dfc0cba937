"""Tests for reconciliation across the manifest, history, archive and workbooks."""

import json
from collections import defaultdict
from fractions import Fraction

from profitloom.queries.archive import close_audit
from tests.plain_loader import number, read_packages, text
from tests.portfolio import APRIL, MARCH, Portfolio, sale
from tests.support import assert_same_rows, collect_rows, run_sql, read_table_rows

TOTAL_LABELS = {"gross": "Total Gross Sale", "profit": "Total Profit"}


def read_latest_rows(data_dir: str, table: str, key_column: str) -> dict[tuple, dict]:
    rows_by_month = defaultdict(dict)
    for row in sorted(read_table_rows(data_dir, table), key=lambda row: row["row_id"]):
        rows_by_month[row["shop_id"], row["period_start"]][row[key_column]] = row
    return rows_by_month


def compute_difference(reported: object, stored: object) -> Fraction | None:
    return (
        None
        if number(reported) is None or stored is None
        else number(reported) - Fraction(stored)
    )


def reference_audit(data_dir: str) -> list[tuple]:
    manifest = {
        (row["shop_id"], row["period"]): row
        for row in read_table_rows(data_dir, "run_manifest")
    }
    recorded_months = {
        (row["shop_id"], row["period_start"])
        for row in read_table_rows(data_dir, "run_history")
    }
    sku_history = read_latest_rows(data_dir, "sku_period_metrics", "sku")
    channel_history = read_latest_rows(data_dir, "channel_period_metrics", "line_item")
    selected_files = {
        row[:2]: row[2:] for row in run_sql("run_file_names", data_dir)[1]
    }
    packages = read_packages(data_dir)

    def reconcile_month(month_key: tuple) -> list:
        current = packages[month_key].channel.get("current") or {}
        stored_skus = sku_history[month_key]
        total_diffs = [
            compute_difference(
                current.get(name),
                channel_history[month_key].get(label, {}).get("amount"),
            )
            for name, label in TOTAL_LABELS.items()
        ]
        package_skus = {
            text(row.get("sku")): row
            for row in packages[month_key].parts["sku_metrics_current"]
        }
        package_skus.pop(None, None)
        mismatched_skus = {
            sku
            for sku in package_skus.keys() & stored_skus.keys()
            for name in ("units", "gross", "profit")
            if (
                diff := compute_difference(
                    package_skus[sku].get(name), stored_skus[sku][name]
                )
            )
            is None
            or abs(diff) > Fraction(1, 100)
        }
        return [
            *total_diffs,
            len(package_skus.keys() - stored_skus.keys()),
            len(stored_skus.keys() - package_skus.keys()),
            len(mismatched_skus),
        ]

    rows = []
    for month_key in {
        *manifest,
        *recorded_months,
        *sku_history,
        *channel_history,
        *packages,
    }:
        entry = manifest.get(month_key, {})
        is_complete = entry.get("status") == "complete"
        is_superseded = (
            is_complete
            and month_key in selected_files
            and selected_files[month_key] != (entry["mom_file"], entry["yoy_file"])
        )
        outcome = packages[month_key].outcome if month_key in packages else "absent"
        diffs = (
            reconcile_month(month_key)
            if month_key in recorded_months and outcome == "loaded"
            else [None] * 5
        )
        rows.append(
            (
                *month_key,
                is_complete,
                month_key in recorded_months,
                outcome,
                is_superseded,
                *diffs,
            )
        )
    return rows


def test_audit_matches_reference_implementation(spark, data_dir):
    assert_same_rows(
        collect_rows(close_audit(spark, data_dir)), reference_audit(data_dir)
    )


def test_audit_matches_hand_computed_example(spark, tmp_path):
    portfolio = Portfolio()
    for shop, mom_file in ((1, "early.xlsm"), (2, "P&L 2025.03 vs 2025.04.xlsm")):
        portfolio.workbook(shop)
        portfolio.add(
            "run_manifest",
            shop_id=shop,
            period=APRIL,
            status="complete",
            mom_file=mom_file,
        )
    stored_rows = [
        sale(sku, 1, 10, 5) for sku in ("CENT", "TWICE", "OFF", "TEXT", "STORED")
    ]
    portfolio.stored_month(
        1, APRIL, stored_rows, {"Total Gross Sale": 50, "Total Profit": None}
    )
    csv_rows = "CENT,1,10.01,5 TWICE,9,9,9 TWICE,1,10,5 OFF,1,10,5.02 TEXT,n/a,10,5 NEW,1,1,1 ,1,1,1".split()
    channel_files = {
        "channel_metrics.json": json.dumps({"current": {"gross": 52.5, "profit": 20}})
    }
    portfolio.package(
        1,
        APRIL,
        channel_files
        | {"sku_metrics_current.csv": "\n".join(["sku,units,gross,profit", *csv_rows])},
    )
    portfolio.package(1, MARCH, channel_files)

    assert collect_rows(close_audit(spark, portfolio.save(tmp_path))) == [
        (1, MARCH, False, False, "loaded", False, None, None, None, None, None),
        (1, APRIL, True, True, "loaded", True, 2.5, None, 1, 1, 2),
        (2, APRIL, True, False, "absent", False, None, None, None, None, None),
    ]
