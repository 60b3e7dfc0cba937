"""Tests for near-duplicate detection and the underlying edit distance and connected components."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from profitloom.llm import near_dedup
from profitloom.llm.alignment import banded_edit_distance
from profitloom.llm.components import components, find_forest_roots, merge_components
from profitloom.llm.crowds import find_spanning_edges
from profitloom.llm.near_dedup import (
    BLOCK_WORDS_CONF,
    drop_near_duplicates,
    mark_near_duplicates,
)
from profitloom.llm.order_minhash import OrderMinHash, split_words, hash_words
from profitloom.llm.short_texts import compute_segment_keys
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    collect_ids_and_texts,
    generate_text,
    near_duplicates_with_boilerplate,
)
from tests.support import collect_rows, settings

SHORT_SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def edit_distance(first: list, second: list) -> int:
    row = list(range(len(second) + 1))
    for i, first_token in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_token in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_token != second_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_similar_pairs(rows: list[tuple]) -> list[tuple]:
    """Return all pairs with an edit similarity of at least 0.8.

    Each word present in only one text costs an edit, so word counts serve as a prefilter.
    """
    words = {doc_id: text.lower().split() for doc_id, text in rows}
    word_counts = {doc_id: Counter(text) for doc_id, text in words.items()}

    def are_similar(a: int, b: int) -> bool:
        max_length = max(len(words[a]), len(words[b]))
        return (
            5 * (word_counts[a] - word_counts[b]).total() <= max_length
            and 5 * edit_distance(words[a], words[b]) <= max_length
        )

    return [pair for pair in combinations(words, 2) if are_similar(*pair)]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    clusters = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in brute_force_similar_pairs(rows):
        low, high = sorted((clusters[a], clusters[b]))
        clusters = {
            doc_id: low if cluster_id == high else cluster_id
            for doc_id, cluster_id in clusters.items()
        }
    return sorted(clusters.items())


def build_near_duplicate_corpus() -> list[tuple]:
    """Build rows covering variants of an absent original, sliding windows, shared boilerplate and swapped halves."""
    rng = random.Random(1)
    variants = [
        replace_words(generate_text(1), *rng.sample(range(100), rng.randint(1, 4)))
        for _ in range(60)
    ]
    windows = [
        " ".join(generate_text(2, 300).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    with_boilerplate = [
        f"{generate_text(3, 70)} {generate_text(seed, 30)}" for seed in range(100, 140)
    ]
    texts = [
        *variants,
        *windows,
        *with_boilerplate,
        replace_words(with_boilerplate[7], 90),
        f"{generate_text(4)} {generate_text(5)}",
        f"{generate_text(5)} {generate_text(4)}",
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@given(SHORT_SEQUENCES, SHORT_SEQUENCES, st.integers(0, 15))
def test_banded_edit_distance_is_exact_within_band(first, second, band):
    distance = edit_distance(first, second)
    assert banded_edit_distance(np.array(first), np.array(second), band) == (
        distance if distance <= band else None
    )


def test_order_minhash_is_sensitive_to_order_and_repetition():
    def collision_rate(first: str, second: str) -> float:
        first_keys, second_keys = (
            OrderMinHash(tables=500).keys(hash_words(split_words(text)))
            for text in (first, second)
        )
        return (first_keys == second_keys).mean()

    paragraphs = [generate_text(seed, 200) for seed in range(8)]
    assert (
        collision_rate(
            " ".join(paragraphs), replace_words(" ".join(paragraphs), 100, 900)
        )
        > 0.9
    )
    assert collision_rate(" ".join(paragraphs), " ".join(reversed(paragraphs))) < 0.05
    assert collision_rate(f"{paragraphs[0]} " * 2, f"{paragraphs[0]} " * 8) < 0.05


def test_clusters_match_brute_force_with_oversized_buckets(spark):
    rows = build_near_duplicate_corpus()
    assert collect_rows(
        mark_near_duplicates(make_documents(spark, rows)), "doc_id", "class_id"
    ) == brute_force_clusters(rows)


def test_detects_scattered_edits_up_to_threshold_without_false_positives(spark):
    rng, rows = random.Random(3), []
    for seed in range(125):
        text = f"{generate_text(0, 40)} {generate_text(seed + 1, 60)}"
        rows += [
            (2 * seed, text),
            (2 * seed + 1, replace_words(text, *rng.sample(range(100), seed % 25 + 1))),
        ]

    actual_pairs = set(
        collect_rows(
            mark_near_duplicates(make_documents(spark, rows)).filter("NOT kept"),
            "class_id",
            "doc_id",
        )
    )

    expected_pairs = set(brute_force_similar_pairs(rows))
    assert (
        actual_pairs <= expected_pairs
        and len(actual_pairs) >= 0.95 * len(expected_pairs) == 95
    )
    assert all(a // 2 % 25 >= 10 for a, _ in expected_pairs - actual_pairs)


def test_candidate_pairs_grow_linearly_for_shuffled_paragraphs(spark, monkeypatch):
    rng = random.Random(4)
    paragraphs = [generate_text(seed, 30) for seed in range(14)]
    counts = []

    def record_pair_count(pairs, *_):
        counts.append(pairs.count())
        return pairs.limit(0)

    def count_candidate_pairs(num_texts: int) -> int:
        counts.clear()
        mark_near_duplicates(
            make_documents(
                spark,
                [(n, " ".join(rng.sample(paragraphs, 14))) for n in range(num_texts)],
            )
        )
        return sum(counts)

    monkeypatch.setattr(near_dedup, "_verified", record_pair_count)
    assert count_candidate_pairs(1200) < 2.5 * count_candidate_pairs(600)


@pytest.mark.parametrize(
    "block_words", [1_000_000, 10_000], ids=["one tile", "many tiles"]
)
def test_detects_pairs_whose_similarity_depends_on_shared_boilerplate(
    spark, block_words
):
    rows = near_duplicates_with_boilerplate(150)
    with settings(spark, {BLOCK_WORDS_CONF: block_words}):
        actual = collect_rows(
            mark_near_duplicates(make_documents(spark, rows)), "doc_id", "class_id"
        )
    assert actual == [(doc_id, doc_id - doc_id % 2) for doc_id, _ in rows]


@given(
    st.lists(st.integers(0, 40), max_size=60),
    st.randoms(),
    st.sampled_from([0.5, 0.8, 0.9]),
)
def test_distance_bounds_never_prune_similar_pairs(words, rng, similarity):
    edited = list(words)
    minhash = OrderMinHash(similarity)
    for _ in range(rng.randint(0, 5)):
        start = rng.randint(0, len(edited))
        edited[start : start + rng.randint(0, 4)] = [99] * rng.randint(0, 4)
    pair = [np.array(text, np.uint32) for text in (words, edited)]
    assert len(
        list(find_spanning_edges(pair, [0, 1], [0, 1], minhash))
    ) == minhash.are_similar(*pair)


def test_tile_of_shuffled_paragraphs_needs_fewer_alignments_than_texts(monkeypatch):
    rng = random.Random(4)
    paragraphs = [generate_text(seed, 30) for seed in range(14)]
    aligned_pairs = []
    texts = [
        hash_words(split_words(" ".join(rng.sample(paragraphs, 14))))
        for _ in range(1200)
    ]
    monkeypatch.setattr(
        OrderMinHash, "are_similar", lambda _, *pair: aligned_pairs.append(pair)
    )
    assert not list(
        find_spanning_edges(texts, range(1200), range(1200), OrderMinHash())
    )
    assert len(aligned_pairs) < len(texts)


def test_keeps_one_unmodified_row_per_cluster(spark):
    at_threshold = [(20, generate_text(20, 44)), (21, generate_text(20, 55))]
    below_threshold = [(22, generate_text(22, 44)), (23, generate_text(22, 56))]
    duplicates = [
        (24, replace_words(LONG_TEXT, *range(0, 60_000, 3000))),
        (25, generate_text(2).upper()),
    ]
    same_id_rows = [(30, generate_text(30)), (30, replace_words(generate_text(30), 50))]
    rows = EDGE_CASE_ROWS + at_threshold + below_threshold + duplicates + same_id_rows
    deduplicated = collect_ids_and_texts(
        drop_near_duplicates(make_documents(spark, rows))
    )
    assert len(set(deduplicated) & set(same_id_rows)) == 1
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (None, 2, 3)} | {
        at_threshold[0],
        *below_threshold,
    }
    assert [row for row in deduplicated if row not in same_id_rows] == sorted(
        expected, key=repr
    )


def test_pipeline_deduplicates_pairs_with_shared_boilerplate(spark):
    rows = near_duplicates_with_boilerplate(150)
    assert (
        sorted(
            collect_ids_and_texts(
                corpus_pipeline.near_dedup(spark, make_documents(spark, rows), "")
            )
        )
        == rows[::2]
    )


def test_pipeline_drops_short_near_duplicates_without_shared_shingles(spark):
    rows = []
    for size in range(5, 20):
        text = generate_text(size, size)
        positions = range(4, size, 5)
        rows += [
            (3 * size, text),
            (3 * size + 1, replace_words(text, *positions)),
            (3 * size + 2, replace_words(text, 0, 1, 2, 3)),
        ]
    deduplicated = collect_ids_and_texts(
        corpus_pipeline.near_dedup(spark, make_documents(spark, rows), "")
    )
    assert sorted(deduplicated) == [row for row in rows if row[0] % 3 != 1]


def test_short_text_clusters_match_brute_force_with_oversized_buckets(spark):
    rng, rows = random.Random(6), []
    for doc_id in range(300):
        words = generate_text(doc_id % 3, rng.randint(4, 16)).split()
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(words))
            words[start : start + rng.randint(0, 1)] = [f"only{doc_id}"] * rng.randint(
                0, 1
            )
        rows.append((doc_id, " ".join(words)))
    with settings(spark, {BLOCK_WORDS_CONF: 100}):
        actual = collect_rows(
            mark_near_duplicates(make_documents(spark, rows)), "doc_id", "class_id"
        )
    assert actual == brute_force_clusters(rows)


@pytest.mark.parametrize("words_per_edit", [2, 5])
def test_segment_keys_match_similar_texts_but_not_unrelated_texts(words_per_edit):
    def compute_keys(words: tuple) -> set[int]:
        return set(
            compute_segment_keys(
                np.array(words, np.uint32), 1 - 1 / words_per_edit
            ).tolist()
        )

    for size in range(1, 4 * words_per_edit):
        text = tuple(range(size))
        text_keys, variants = compute_keys(text), {text}
        for _ in range(size // words_per_edit):
            edits = product(
                variants, range(size + 3), [(0, (99,)), (1, (99,)), (1, ())]
            )
            variants |= {
                words[:position] + inserted + words[position + num_deleted :]
                for words, position, (num_deleted, inserted) in edits
            }
        assert all(
            text_keys & compute_keys(variant)
            for variant in variants - {text}
            if len(variant) <= size
        )
        assert not text_keys & compute_keys(tuple(range(100, 100 + size)))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    actual = collect_rows(
        components(spark.createDataFrame(edges, "node BIGINT, other BIGINT"))
    )
    assert actual == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 200), 500]),
    ]


def test_finds_forest_roots_at_any_depth(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((leaf, 500) for leaf in range(100, 110))]
    actual = collect_rows(
        find_forest_roots(spark.createDataFrame(edges, "node BIGINT, other BIGINT"))
    )
    assert actual == [
        *((node, chain[-1]) for node in sorted(chain[:-1])),
        *((leaf, 500) for leaf in range(100, 110)),
    ]


def test_edges_between_members_merge_entire_components(spark):
    roots = spark.createDataFrame(
        [(1, 9), (2, 9), (3, 8), (20, 21)], "node BIGINT, root BIGINT"
    )
    edges = spark.createDataFrame(
        [(2, 3), (1, 2), (30, 3), (41, 40)], "node BIGINT, other BIGINT"
    )
    assert collect_rows(merge_components(roots, edges)) == [
        (1, 8),
        (2, 8),
        (3, 8),
        (9, 8),
        (20, 21),
        (30, 8),
        (41, 40),
    ]
