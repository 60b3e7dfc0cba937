"""Tests for exact deduplication."""

import hashlib
import re

from pyspark.sql import functions as F

from profitloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    collect_ids_and_texts,
    generate_text,
)
from tests.support import sort_rows, collect_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
WHITESPACE_ROWS = [
    (20, "a b"),
    (21, "a\t\n b"),
    (22, "a\nb"),
    (23, "a  b"),
    (24, "a b "),
    (25, "a\xa0b"),
    (26, "A b"),
]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    normalised = [
        (doc_id, re.sub(r"[ \t-\r]+", " ", text or "")) for doc_id, text in rows
    ]
    result = []
    for doc_id, text in normalised:
        group_ids = [
            other_id for other_id, other_text in normalised if other_text == text
        ]
        keep_id = min(set(group_ids) - {None}, default=None)
        result.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    return sort_rows(result)


def test_edge_cases_and_whitespace_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + WHITESPACE_ROWS
    assert collect_rows(
        mark_exact_duplicates(make_documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    marked_df = mark_exact_duplicates(
        make_documents(spark, WHITESPACE_ROWS),
        content_hash=lambda text: F.substring(text, 1, 1).cast("binary"),
    )
    assert collect_rows(marked_df, *RESULT_COLUMNS) == brute_force_dedup(
        WHITESPACE_ROWS
    )


def test_keeps_one_unmodified_row_per_group_even_with_tied_ids(spark):
    tied_rows = [(30, "tied text"), (30, "tied\ntext")]
    deduped_rows = collect_ids_and_texts(
        drop_exact_duplicates(make_documents(spark, EDGE_CASE_ROWS + tied_rows))
    )
    assert len(set(deduped_rows) & set(tied_rows)) == 1
    expected = set(EDGE_CASE_ROWS) - {(2, ""), (None, None), (None, generate_text(1))}
    assert [row for row in deduped_rows if row not in tied_rows] == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0
