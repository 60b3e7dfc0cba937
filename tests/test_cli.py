"""Tests for CLI commands not covered by the job tests."""

import pytest

from profitloom.cli import main
from tests.portfolio import Portfolio, sale
from tests.support import collect_rows


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Return the ``--data`` arguments for an initial close: one workbook, with no history or manifest."""
    portfolio = Portfolio()
    input_dir = tmp_path_factory.mktemp("first")
    unsettled_orders = {"Orders Without Payout": [(2, "O1", 200)]}
    portfolio.workbook(
        1,
        now=[sale("CAP", 20, 400, -5)],
        before=[sale("CAP", 20, 400, 200)],
        quality=unsettled_orders,
    )
    for table in ("landed_files", "sheet_rows", "sku_rows", "quality_rows"):
        Portfolio.append(input_dir, table, portfolio.rows[table])
    return ["--data", str(input_dir)]


def test_packages_load_and_report_commands_run_end_to_end(
    spark, data, tmp_path, capsys
):
    for command in (
        ["packages", "--with-history", "--read-notes"],
        ["load"],
        ["report"],
    ):
        assert main([*command, *data, "--books", str(tmp_path)]) == 0

    (report,) = tmp_path.glob("reports/1/2025-04/*/report.md")
    assert (
        "**[MEDIUM] CAP: profit margin drop.** Profit moved -$205.00 against the month before"
        in report.read_text()
    )
    assert {file.name for file in report.parent.iterdir()} == {
        "report.md",
        "bridge_mom.svg",
        "trend.svg",
    }
    assert "|loaded |1" in capsys.readouterr().out


def test_compact_prints_superseded_batches(spark, data, tmp_path, capsys):
    for command in (
        ["history", "--rebuild"],
        ["watch", "history"],
        ["watch", "arrivals"],
        ["compact"],
    ):
        assert main([*command, *data, "--books", str(tmp_path)]) == 0

    batches = sorted(map(str, tmp_path.glob("history/batches/*")))
    assert capsys.readouterr().out.split() == batches[:2] and len(batches) == 3


def test_query_writes_parquet_output(spark, data, tmp_path):
    assert main(["query", "sku_deltas", *data, "--out", str(tmp_path / "deltas")]) == 0
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "deltas")), "sku", "profit_delta_mom"
    ) == [("CAP", -205)]
