"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from profitloom.llm.automaton import Automaton
from profitloom.llm.decontamination import drop_contaminated, find_overlaps
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    collect_ids_and_texts,
    generate_text,
)
from tests.support import sort_rows, collect_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (None, generate_text(3, 12)),
    (4, generate_text(2, 15)),
    (4, generate_text(2, 15)),
    (5, LONG_TEXT[-200:]),
]


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_decontaminate(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        for start in range(max(len(words(text)) - 9, bool(words(text)))):
            ngram_index.setdefault(tuple(words(text)[start : start + 10]), set()).add(
                item_id
            )
    result = []
    for doc_id, text in rows:
        tokens = words(text)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(tokens) - ngram_size + 1):
                if item_ids := ngram_index.get(
                    tuple(tokens[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids
        result.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return sort_rows(result)


@given(
    st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=5)),
    st.lists(st.integers(-1, 1), max_size=40),
)
def test_automaton_finds_all_occurrences(patterns, repeated_tokens):
    text = repeated_tokens * 5
    lengths = np.array(list(map(len, patterns)), int)
    automaton, nodes = Automaton.of(
        np.array([*sum(patterns, []), 1]), np.cumsum(lengths) - lengths, lengths
    )
    expected = {
        (start + len(pattern) - 1, node)
        for pattern, node in zip(patterns, nodes)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(np.array(text, int)))) == sorted(expected)


def test_million_ngrams_are_matched_in_single_scan(spark, capsys):
    text_expr = "array_join(transform(sequence(1, 1009), n -> string(abs(hash(id, n)) % 50000)), ' ')"
    benchmark_df = spark.range(1000).selectExpr("id AS item_id", f"{text_expr} AS text")
    suffixes_df = benchmark_df.selectExpr(
        "item_id AS doc_id", "substring_index(text, ' ', -item_id) AS text"
    )
    overlaps_df = find_overlaps(suffixes_df.filter("doc_id < 20"), benchmark_df).select(
        "doc_id", "n_hit", "item_ids"
    )
    overlaps_df.explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
    assert collect_rows(overlaps_df) == [
        (n, n, [str(n)]) if n > 9 else (n, 0, []) for n in range(20)
    ]


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Quiz: WHAT is the\ncapital -- of Ruritania?! Strelsau, not strelsauer."
    benchmark_df = make_documents(
        spark,
        [(7, "What is the capital of Ruritania?"), (7, "Strelsau"), (10, "quiz what")],
        ITEMS_SCHEMA,
    )
    overlap = find_overlaps(make_documents(spark, [(1, text)]), benchmark_df).first()
    assert (overlap.n_words, overlap.n_hit, overlap.item_ids) == (11, 8, ["10", "7"])
    assert [text[span.start : span.end] for span in overlap.spans] == [
        text[2 : text.index(",")]
    ]


@pytest.mark.parametrize("max_windows", [40, 1000])
def test_edge_cases_match_brute_force_in_single_or_multiple_passes(spark, max_windows):
    rng = random.Random(0)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    rows = EDGE_CASE_ROWS + [
        (doc_id, random_text(rng.randrange(40))) for doc_id in range(100, 200)
    ]
    items = EDGE_CASE_ITEMS + [
        (item_id, random_text(rng.randint(7, 14))) for item_id in range(8, 28)
    ]
    docs_df = make_documents(spark, rows)
    benchmark_df = make_documents(spark, items, ITEMS_SCHEMA)
    overlaps_df = find_overlaps(docs_df, benchmark_df, max_windows=max_windows)
    assert collect_rows(
        overlaps_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == brute_force_decontaminate(rows, items)
    clean_rows = [
        row for row in rows if not brute_force_decontaminate([row], items)[0][2]
    ]
    assert collect_ids_and_texts(
        drop_contaminated(docs_df, benchmark_df, max_windows=max_windows)
    ) == sorted(clean_rows, key=repr)


def test_handles_empty_inputs(spark):
    assert (
        find_overlaps(
            make_documents(spark, []),
            make_documents(spark, EDGE_CASE_ITEMS, ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert collect_rows(
        find_overlaps(
            make_documents(spark, [(1, "a b")]), make_documents(spark, [], ITEMS_SCHEMA)
        )
    ) == [(1, 2, 0, [], [])]
