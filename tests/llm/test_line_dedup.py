"""Tests for line deduplication and its Bloom filters."""

from collections import defaultdict

import numpy as np
import pytest

from profitloom.llm.bloom import FILTER_BYTES_CONF, BloomFilter, bloom_prefilter
from profitloom.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import sort_rows, collect_rows, settings

NOTICE = "All rights are reserved by us."


def brute_force_dedup_lines(rows: list[tuple], newest_first: bool) -> list[tuple]:
    def normalise(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    select_keep_id = max if newest_first else min
    keep_id_by_line = {
        line: select_keep_id(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(result)


def test_keeps_repeated_line_only_in_newest_document(spark):
    rows = [
        (1, f"one\n{NOTICE}\n\n{NOTICE}"),
        (2, f" {NOTICE.upper()}\r"),
        (3, f"{NOTICE}\nthree\n{NOTICE}"),
        *((doc_id, "é" * 19) for doc_id in (4, 5, 6)),
        *((doc_id, "a long line in just two documents") for doc_id in (7, 8, 8)),
    ]
    deduped_rows = collect_rows(
        drop_repeated_lines(make_documents(spark, rows), newest_first=True)
    )
    assert deduped_rows[:3] == [
        (1, "one\n", 4, 2),
        (2, "", 1, 1),
        (3, rows[2][1], 3, 0),
    ]
    assert deduped_rows[3:] == [(*row, 1, 0) for row in rows[3:]]


@pytest.mark.parametrize(
    ("filter_bytes", "newest_first"), [(1, False), (1 << 20, False), (1 << 20, True)]
)
def test_edge_cases_match_brute_force_for_any_filter_size(
    spark, filter_bytes, newest_first
):
    rows = [*EDGE_CASE_ROWS, (None, NOTICE)]
    rows += [
        (doc_id, f"{generate_text(doc_id % 7)}\n{generate_text(doc_id)}\n{NOTICE}\n")
        for doc_id in range(20, 60)
    ]
    with settings(spark, {FILTER_BYTES_CONF: filter_bytes}):
        deduped_df = drop_repeated_lines(
            make_documents(spark, rows), newest_first=newest_first
        )
        assert collect_rows(deduped_df) == brute_force_dedup_lines(rows, newest_first)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents(spark, [])).count() == 0


def test_seen_twice_filter_contains_all_duplicates_with_few_false_positives(spark):
    unique_df = spark.range(100_000)
    cross_partition_df = spark.range(500)
    single_partition_df = spark.range(-1000, 0, 1, 1)
    keys_df = (
        unique_df.union(cross_partition_df)
        .union(single_partition_df.selectExpr("floor(id / 2)"))
        .selectExpr("xxhash64(id) AS key")
    )
    duplicate_filter = BloomFilter.of(
        keys_df, lambda batch: batch["key"].to_numpy(), 101_500, seen_twice=True
    )
    values, counts = np.unique(keys_df.toArrow()["key"].to_numpy(), return_counts=True)
    assert duplicate_filter.might_contain(values[counts > 1]).sum() == 1000
    assert duplicate_filter.might_contain(values[counts == 1]).mean() < 0.01


def test_bloom_prefilter_keeps_all_matching_rows(spark):
    retained_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(20_000), spark.range(0, 20_000, 20), "id"
        ).collect()
    }
    assert retained_ids >= set(range(0, 20_000, 20)) and len(retained_ids) < 1100
