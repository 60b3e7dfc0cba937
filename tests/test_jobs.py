"""Tests for batch job outputs, idempotency, interruptions and partial failures."""

import csv
import io
import json
import re
from pathlib import Path

import pytest
from profitloom.plans import ingest
from profitloom.plans.landing import Landing
from profitloom.sources.tables import Tables
from tests.portfolio import APRIL, MARCH, Portfolio, add_months, sale
from tests.support import collect_rows

SOUND, MISMATCHED, NO_TOTALS, UNLOADABLE, NOTHING_SOLD = range(1, 6)
NAME = ' Mug, "large"\r\n桜 '
NOTE = "Out of stock for nine days.\r\n"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    portfolio = Portfolio()
    mug_sale = sale("007", 4, "100.125", 30, product_name=NAME, ad_cost=-10)
    april_sales = [mug_sale, sale("CAP", 20, 400, -5), sale(None, 1, 1, 1)]
    portfolio.workbook(
        SOUND,
        now=april_sales,
        before=[sale("CAP", 20, 400, 200)],
        lines={"ad_cost": (None, -10)},
    )
    portfolio.workbook(
        SOUND,
        period=MARCH,
        now=[sale("CAP", 20, 400, 200)],
        quality={"Unmapped Ads": [(2, None, 5)]},
    )
    portfolio.file(SOUND, "report_context.md", note_text=NOTE)
    portfolio.file(SOUND, "final.xlsm")
    portfolio.workbook(MISMATCHED, now=[sale("A", 1, 10, 5)])
    portfolio.workbook(MISMATCHED, "yoy", now=[sale("A", 1, "10.02", 5)])
    portfolio.workbook(
        NO_TOTALS, now=[sale("A", 1, 10, 5)], lines={"profit": (1, "#REF!")}
    )
    portfolio.workbook(
        UNLOADABLE, now=[sale("A", 1, 10, 5), sale("B", 1, 10, 5, date_range="April")]
    )
    portfolio.workbook(NOTHING_SOLD, "yoy")
    for shop_id, period in (
        (SOUND, add_months(APRIL, -2)),
        (MISMATCHED, APRIL),
        (NOTHING_SOLD, APRIL),
    ):
        portfolio.stored_month(shop_id, period, [sale("CAP", 1, 100, 50)], {"Rent": 1})
    portfolio.add("run_manifest", shop_id=MISMATCHED, period=APRIL, status="redo")
    return Tables(spark, portfolio.save(tmp_path_factory.mktemp("jobs")))


def failing_job(*_args, **_kwargs):
    raise OSError("made-up outage")


def test_ingest_quarantines_entire_invalid_files_and_is_idempotent(
    spark, tables, tmp_path
):
    store = ingest.open_ingest_store(spark, str(tmp_path))
    ingest.ingest(Landing(tables), store)
    first_run_output = {name: collect_rows(store.read(name)) for name in store.schemas}
    ingest.ingest(Landing(tables), store)

    assert {
        name: collect_rows(store.read(name)) for name in store.schemas
    } == first_run_output
    quarantined = [
        (shop_id, reason) for shop_id, *_, reason in first_run_output.pop("quarantine")
    ]
    assert quarantined == [(SOUND, "no_periods"), (UNLOADABLE, "bad_date_range")]
    assert all(
        rows and UNLOADABLE not in {row[0] for row in rows}
        for rows in first_run_output.values()
    )
    assert {("rows_without_sku", "", 1), ("absent_sheet", "Unmapped Ads", 1)} <= {
        row[2:] for row in first_run_output["notices"]
    }


@pytest.fixture(scope="module")
def large_shop(spark, tmp_path_factory) -> Tables:
    """Return tables where file 1 is the April close with 30 loss-making SKUs and March is not due for processing."""
    portfolio = Portfolio()
    portfolio.workbook(
        1, now=[sale(f"S{loss}", 2, 100, -loss, ad_cost=-50) for loss in range(1, 31)]
    )
    portfolio.workbook(1, period=MARCH, now=[sale("S1", 2, 100, 5)])
    return Tables(spark, portfolio.save(tmp_path_factory.mktemp("large")))
