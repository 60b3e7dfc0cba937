"""Diff the SKU sheet rows of two workbooks that are expected to match.

A sheet is treated as a multiset: row order is ignored, but duplicates count. ``EXCEPT ALL`` in both directions plus
``INTERSECT ALL`` would shuffle all 43 cells of every row three times, even though nearly all rows match. Instead, a
single aggregation over row hashes gives all three results, and cell values are fetched only for the rows that differ.
"""

from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns, only_if, explode_rows, total
from profitloom.layout import RUN_KEY, SKU_SHEET_HEADERS, WORKBOOK_KEY
from profitloom.operators.runs import pair_lenses
from profitloom.operators.sku_sheet import with_period
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage
from profitloom.sources.sieve import Sieve

PAIR_KEY = (*RUN_KEY, "pairing", "old_file_id", "new_file_id")

_ROW_KEY = (*WORKBOOK_KEY, "row_idx")


def build_file_pairs(workbooks: DataFrame) -> DataFrame:
    """Return the pairs of valid workbooks to compare.

    A ``reexport`` pair compares a file with the previously landed file for the same month and lens. An ``anchor`` pair
    compares a run's ``yoy`` file with its ``mom`` file for the month they share.
    """
    previous_file_id = f"lag(file_id) OVER (PARTITION BY {', '.join(RUN_KEY)}, lens ORDER BY landed_at, file_id)"
    valid_workbooks = workbooks.filter("status = 'valid'")
    reexports = valid_workbooks.select(
        *RUN_KEY,
        *named_columns(
            pairing="'reexport'", old_file_id=previous_file_id, new_file_id="file_id"
        ),
    )
    return reexports.union(
        pair_lenses(valid_workbooks).selectExpr(
            *RUN_KEY, "'anchor'", "mom_file_id", "yoy_file_id"
        )
    ).dropna()


def unpivot_file_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into one row per file, with its ``file_id`` and an ``is_new`` flag."""
    return pairs.select(
        *PAIR_KEY,
        explode_rows(
            {"file_id": "old_file_id", "is_new": "false"},
            {"file_id": "new_file_id", "is_new": "true"},
        ),
    )


def count_row_occurrences(pairs: DataFrame, sku_rows: DataFrame) -> DataFrame:
    """Return the occurrence count and first row index in the old and new file, per pair and row hash.

    Cells are compared verbatim: null equals null but not an empty string, and ``1.0`` differs from ``1``.
    """
    row_hash = f"unhex(sha2(to_json(array({', '.join(SKU_SHEET_HEADERS)})), 256))"
    hashed_rows = with_period(sku_rows).select(
        *_ROW_KEY, *named_columns(about_period="period", content=row_hash)
    )
    paired_rows = join_lookup(
        hashed_rows, unpivot_file_pairs(pairs), WORKBOOK_KEY
    ).filter("pairing = 'reexport' OR about_period = period")
    side_conditions = {"old": "NOT is_new", "new": "is_new"}
    return paired_rows.groupBy(*PAIR_KEY, "content").agg(
        *named_columns(
            **{
                f"{side}_copies": f"count_if({condition})"
                for side, condition in side_conditions.items()
            },
            **{
                f"{side}_row": f"min({only_if(condition, 'row_idx')})"
                for side, condition in side_conditions.items()
            },
        )
    )


def find_changed_rows(row_counts: DataFrame, sku_rows: DataFrame) -> DataFrame:
    """Return the rows with more ``copies`` in one file, with their cells. An edit is a removal plus an addition."""
    change_columns = named_columns(
        change="IF(new_copies > old_copies, 'added', 'removed')",
        file_id="IF(new_copies > old_copies, new_file_id, old_file_id)",
        row_idx="IF(new_copies > old_copies, new_row, old_row)",
        copies="abs(new_copies - old_copies)",
    )
    changes = stage(
        row_counts.filter("new_copies != old_copies").select(*PAIR_KEY, *change_columns)
    )
    return changes.join(Sieve(changes, _ROW_KEY).sift(sku_rows), list(_ROW_KEY))


def count_changes(pairs: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Count the shared, added and removed rows for each pair, including pairs of identical files."""
    counts = named_columns(
        shared_rows=total("least(old_copies, new_copies)"),
        added_rows=total("greatest(new_copies - old_copies, 0)"),
        removed_rows=total("greatest(old_copies - new_copies, 0)"),
    )
    return (
        row_counts.unionByName(pairs, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(*counts)
    )
