"""Tests for document quality scoring. All spam samples are synthetic."""

import math

import numpy as np
import pytest

from profitloom.llm import quality
from profitloom.llm.latent_semantics import (
    NUM_TERMS,
    fit_latent_space,
    compute_idf,
    term_weights,
)
from profitloom.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def generate_spam(seed: int) -> str:
    words = generate_text(seed, 60).split()
    return [
        " >> ".join(words),
        " ".join(f"{word.upper()}???" for word in words),
        " ".join(words[:3] * 30),
    ][seed % 3]


CORPUS = [
    (
        n,
        (
            generate_spam(n)
            if n % 4 == 0
            else generate_text(n, 80, ["en", "de", "el"][n % 3])
        ),
    )
    for n in range(300)
]
LABEL_ROWS = [(n, int(n % 4 > 0)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        make_documents(spark, CORPUS), make_documents(spark, LABEL_ROWS, LABELS_SCHEMA)
    )


def scores(spark, rows: list[tuple], model) -> dict:
    return dict(collect_rows(score_quality(make_documents(spark, rows), model)))


def dense_features(text: str) -> np.ndarray:
    terms, weights = term_weights(text)
    return np.bincount(terms, weights, NUM_TERMS)


def test_classifies_unlabelled_documents(spark, model):
    assert all(
        (score >= 0.5) == (n % 4 > 0)
        for n, score in scores(spark, CORPUS[200:], model).items()
    )


def test_scores_match_brute_force_knn(spark, monkeypatch):
    monkeypatch.setattr(quality, "_COSINES_AT_ONCE", 7 * len(LABEL_ROWS))
    arbitrary_labels = [(n, int(n % 20 >= 5)) for n, _ in LABEL_ROWS]
    model = fit_quality_model(
        make_documents(spark, CORPUS),
        make_documents(spark, arbitrary_labels, LABELS_SCHEMA),
    )
    mixed_rows = [
        (n, f"{generate_text(900 + n, 80)} {generate_spam(n)[: 12 * n]}")
        for n in range(40)
    ]
    labelled_vectors = [
        (dense_features(CORPUS[n][1]) @ model.space.axes, label)
        for n, label in arbitrary_labels
    ]
    actual = scores(spark, mixed_rows, model)
    for n, text in mixed_rows:
        query = dense_features(text) @ model.space.axes
        nearest = sorted(
            (query @ vector / math.hypot(*query) / math.hypot(*vector), label)
            for vector, label in labelled_vectors
        )[-5:]
        votes = [*nearest, (0.01, 0.75)]
        assert actual[n] == pytest.approx(
            sum(w * label for w, label in votes) / sum(w for w, _ in votes), abs=1e-8
        )
    assert any(0.1 < score < 0.9 for score in actual.values())


def test_latent_space_approximates_top_singular_vectors(spark):
    df = spark.createDataFrame([row[1:] for row in CORPUS], "text STRING")
    counts = np.array([dense_features(text) for _, text in CORPUS])
    idf = compute_idf(df)
    assert idf == pytest.approx(
        1 + np.log(301 / (1 + np.count_nonzero(counts, axis=0)))
    )

    tfidf = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    basis = fit_latent_space(df, idf, 6, seed=1).axes / idf[:, None]
    assert basis.T @ basis == pytest.approx(np.eye(6), abs=1e-9)
    assert np.sum((tfidf @ basis) ** 2) > 0.95 * np.sum(
        np.linalg.eigvalsh(tfidf @ tfidf.T)[-6:]
    )


def test_training_sample_is_bounded_deduplicated_and_order_independent(spark):
    duplicates = [(1000 + n, CORPUS[1][1]) for n in range(150)]
    labels = make_documents(
        spark, LABEL_ROWS + [(n, 1) for n, _ in duplicates], LABELS_SCHEMA
    )
    rows = CORPUS + duplicates
    forward_model, reversed_model = (
        fit_quality_model(make_documents(spark, ordered_rows), labels, max_voters=50)
        for ordered_rows in (rows, rows[::-1])
    )
    assert (
        len(np.unique(forward_model.voters, axis=0)) == len(forward_model.voters) == 50
    )
    assert scores(spark, CORPUS, forward_model) == pytest.approx(
        scores(spark, CORPUS, reversed_model), abs=1e-6
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    actual = collect_rows(score_quality(make_documents(spark, EDGE_CASE_ROWS), model))
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert {score for doc_id, score in actual if doc_id in (1, 2, 3)} == {0.75}
    assert len({score for doc_id, score in actual if doc_id == 5}) == 1
    with_trailing_spam = f"{LONG_TEXT[:20_000]} {' '.join([generate_spam(2)] * 500)}"
    assert scores(
        spark, [(1, LONG_TEXT[:20_000]), (2, with_trailing_spam)], model
    ) == pytest.approx({1: 1, 2: 0}, abs=0.05)


def test_includes_tied_neighbours_and_averages_conflicting_labels(spark):
    # The texts differ only in whitespace, so their vectors are equal.
    rows = [(n, "the same" + " " * n) for n in range(4)] + [(None, "no id"), (9, None)]
    labels = [(0, 1), (1, 0), (2, 0), (3, 1), (3, 0), (3, None), (None, 1), (9, 7)]
    tied_model = fit_quality_model(
        make_documents(spark, rows),
        make_documents(spark, labels, LABELS_SCHEMA),
        neighbours=1,
    )
    assert scores(spark, rows[:1], tied_model) == pytest.approx({0: 1.5 / 4})


@pytest.mark.parametrize("rows", [[], CORPUS[:3]], ids=["no documents", "no labels"])
def test_score_defaults_to_half_without_training_data(spark, rows):
    untrained_model = fit_quality_model(
        make_documents(spark, rows), make_documents(spark, [], LABELS_SCHEMA)
    )
    assert scores(spark, rows, untrained_model) == {n: 0.5 for n, _ in rows}
