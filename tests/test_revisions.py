"""Tests for row-level diffs between a workbook and its re-export, or between a month's MoM and YoY workbooks."""

from collections import Counter
from itertools import pairwise
from random import Random

from profitloom.queries.sheets import workbook_change_counts, workbook_row_changes
from tests.portfolio import Portfolio, sale
from tests.support import sort_rows, collect_rows


def test_diff_compares_raw_cells_and_limits_anchor_pairs_to_shared_month(
    spark, tmp_path
):
    cap_row = sale("CAP", 1, 10, 5)
    null_sku_row = sale(None, 1, 1, 1)
    portfolio = Portfolio()
    portfolio.workbook(
        1,
        now=[cap_row, sale("MUG", 1, 10, 5), cap_row, null_sku_row, cap_row],
        before=[sale("OLD", 1, 1, 1)],
    )
    portfolio.workbook(
        1,
        "yoy",
        now=[null_sku_row | {"theme": ""}, sale("MUG", "1.0", 10, 5), cap_row],
        before=[cap_row],
    )
    portfolio.workbook(2, now=[cap_row, null_sku_row])
    portfolio.workbook(
        2, now=[null_sku_row, cap_row], name="moved rows 2025.03 vs 2025.04.xlsm"
    )

    changes_df = workbook_row_changes(spark, portfolio.save(tmp_path))

    assert collect_rows(
        changes_df, "pairing", "change", "row_idx", "copies", "sku", "units", "theme"
    ) == [
        ("anchor", "added", 10, 1, None, "1", ""),
        ("anchor", "added", 11, 1, "MUG", "1.0", None),
        ("anchor", "removed", 3, 2, "CAP", "1", None),
        ("anchor", "removed", 4, 1, "MUG", "1", None),
        ("anchor", "removed", 6, 1, None, "1", None),
    ]


def test_consecutive_reexport_diffs_match_multiset_difference(spark, tmp_path):
    rng = Random(4)
    portfolio = Portfolio()
    row_counts_by_file = {}
    for index, num_rows in enumerate([40, 40, 0, 0, 5, 300, 300]):
        rows = [
            (rng.choice(["A", "a", "", None]), rng.choice(["1", "1.0", "null", None]))
            for _ in range(num_rows)
        ]
        file_name = f"export {9 - index} of 2025.03 vs 2025.04.xlsm"
        row_counts_by_file[
            portfolio.workbook(
                1, now=[sale(*row, 0, 0) for row in rows], name=file_name
            )
        ] = Counter(rows)
    data_dir = portfolio.save(tmp_path)

    expected_changes, expected_counts = [], []
    for (old_id, old), (new_id, new) in pairwise(row_counts_by_file.items()):
        for change, diff in (("added", new - old), ("removed", old - new)):
            expected_changes += [
                (old_id, new_id, change, *row, copies) for row, copies in diff.items()
            ]
        expected_counts.append(
            (
                old_id,
                new_id,
                (old & new).total(),
                (new - old).total(),
                (old - new).total(),
            )
        )

    key_columns = "old_file_id", "new_file_id"
    assert collect_rows(
        workbook_row_changes(spark, data_dir),
        *key_columns,
        "change",
        "sku",
        "units",
        "copies",
    ) == sort_rows(expected_changes)
    assert (
        collect_rows(
            workbook_change_counts(spark, data_dir),
            *key_columns,
            "shared_rows",
            "added_rows",
            "removed_rows",
        )
        == expected_counts
    )
