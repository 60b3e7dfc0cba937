"""Tests for toxicity scoring and its Kneser-Ney language models. All insults are synthetic."""

from collections import Counter

import numpy as np
import pytest

from profitloom.llm.kneser_ney import (
    DISCOUNT,
    NGRAM_ORDER,
    PRIOR_STRENGTH,
    compute_class_probabilities,
    collect_likelihood_ratios,
    build_ratio_table,
)
from profitloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from profitloom.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import collect_rows, settings

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_post(seed: int, lang: str, *insults: str) -> str:
    return " ".join([generate_text(seed, 80, lang), *insults])


def grams(word: str) -> list[bytes]:
    padded = bytes(NGRAM_ORDER - 1) + word.encode() + b" "
    return [
        padded[start : start + NGRAM_ORDER]
        for start in range(len(padded) - NGRAM_ORDER + 1)
    ]


def smoothed_probability(
    counts: Counter, ngram: bytes, backoff_prob: float, prior_strength: int = 0
) -> float:
    successor_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    smoothed_count = (
        max(counts[ngram] - DISCOUNT, 0)
        + (DISCOUNT * len(successor_counts) + prior_strength) * backoff_prob
    )
    return (
        smoothed_count / (sum(successor_counts) + prior_strength)
        if successor_counts
        else backoff_prob
    )


def pooled_probability(counts: Counter, ngram: bytes) -> float:
    return (
        smoothed_probability(
            counts,
            ngram,
            pooled_probability(Counter(other[1:] for other in counts), ngram[1:]),
        )
        if ngram
        else 1 / 256
    )


def reference_log_ratio(
    rows: list[tuple[str, int]], word: str, top_k_words: int | None
) -> float:
    non_toxic, toxic = (
        Counter(
            ngram
            for text, label in rows
            if label == target_label
            for token in set(text.split())
            for ngram in grams(token)
        )
        for target_label in (0, 1)
    )

    def ngram_log_ratio(ngram: bytes, toxic_counts: Counter) -> float:
        pooled_prob = pooled_probability(non_toxic + toxic, ngram)
        toxic_prob = smoothed_probability(
            toxic_counts, ngram, pooled_prob, PRIOR_STRENGTH["toxic"]
        )
        log_ratio = np.log(
            toxic_prob
            / smoothed_probability(
                non_toxic, ngram, pooled_prob, PRIOR_STRENGTH["ordinary"]
            )
        )
        return log_ratio if ngram in non_toxic + toxic else min(log_ratio, 0)

    def rank_key(token: str) -> tuple:
        return (
            -sum(
                ngram_log_ratio(ngram, toxic - Counter([ngram]))
                for ngram in grams(token)
            ),
            token,
        )

    selected_counts = toxic
    if top_k_words is not None:
        ranked_words = (
            sorted(set(text.split()), key=rank_key)
            for text, label in set(rows)
            if label
        )
        selected_counts = Counter(
            ngram
            for words in ranked_words
            for token in words[:top_k_words]
            for ngram in grams(token)
        )
    return sum(ngram_log_ratio(ngram, selected_counts) for ngram in grams(word))


@pytest.fixture(scope="module")
def labelled_posts(spark):
    """Return documents and labels in which German is heavily overrepresented in the toxic class."""
    non_toxic = [
        generate_post(seed, "de" if seed % 5 == 0 else "en") for seed in range(300)
    ]
    toxic = [
        generate_post(seed, "de" if seed % 2 else "en", "blorgwit", f"zumpf{seed % 7}")
        for seed in range(300, 360)
    ]
    labels = [(100 + index, int(index >= 300)) for index in range(360)]
    labels += [
        (400, 0),
        (400, None),
        (None, 1),
        (1, 0),
        (2, 0),
        (5, 0),
        (5, 0),
        (12345, 1),
    ]
    return make_documents(
        spark, [*enumerate(non_toxic + toxic, 100), *EDGE_CASE_ROWS]
    ), make_documents(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled_posts):
    return fit_toxicity_model(*labelled_posts)


@pytest.mark.parametrize("telling_words", [None, 2])
def test_likelihood_ratios_match_reference_kneser_ney(spark, telling_words):
    rows = [
        ("a bad bad banana", 1),
        ("bad barn", 1),
        ("a banana band", 0),
        ("bandana bärn a", 0),
        ("", 0),
    ]
    rows += [("bad barn", 1), ("", 1), ("übel", 1), ("a band übel bad", 1)]
    probabilities = stage(
        compute_class_probabilities(
            spark.createDataFrame(rows, "text STRING, toxic INT"), telling_words
        )
    )
    words = ["bad", "banana", "band", "badana", "bärn", "unseen"]
    ratios = collect_likelihood_ratios(build_ratio_table(probabilities)).of_words(
        [word.encode() for word in words]
    )
    assert ratios == pytest.approx(
        [reference_log_ratio(rows, word, telling_words) for word in words], abs=1e-5
    )


def test_document_ratios_match_reference_mixture_model(spark):
    rows = [
        ("a bad bad banana", 1),
        ("bad barn", 1),
        ("a banana band", 0),
        ("bandana bärn a", 0),
    ]
    table = stage(
        build_ratio_table(
            stage(
                compute_class_probabilities(
                    spark.createDataFrame(rows, "text STRING, toxic INT"), None
                )
            )
        )
    )
    small_model = ToxicityModel(
        table,
        spark.sparkContext.broadcast(tuple(collect_likelihood_ratios(table))),
        toxic_share=0.1,
    )

    def smoothed_mean_log_ratio(words: list[str]) -> float:
        return sum(
            np.log(0.1 * np.exp(reference_log_ratio(rows, word, None)) + 0.9)
            for word in words
        ) / (len(words) + 20)

    docs = list(enumerate(["bad bad barn", "a bandana band", "unseen bärn", ""]))
    ratios = [
        ratio
        for _, ratio, _ in collect_rows(
            score_toxicity(make_documents(spark, docs), small_model)
        )
    ]
    assert ratios == pytest.approx(
        [smoothed_mean_log_ratio(text.split()) for _, text in docs], abs=1e-6
    )


def test_model_too_large_to_broadcast_is_not_pruned_and_gives_same_scores(
    spark, labelled_posts, model
):
    posts = [
        (seed, generate_post(seed, "de", *["Blorgwit"] * (seed % 3)))
        for seed in range(1000, 1012)
    ]
    docs = make_documents(spark, [*posts, *EDGE_CASE_ROWS])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        large_model = fit_toxicity_model(*labelled_posts, max_grams=5)
        join_scores = collect_rows(score_toxicity(docs, large_model))
        assert score_toxicity(make_documents(spark, []), large_model).count() == 0
    assert large_model.ratios is None
    assert large_model.table.count() == model.table.count() > 5
    assert join_scores == [
        pytest.approx(row, abs=1e-6)
        for row in collect_rows(score_toxicity(docs, model))
    ]


def test_classifies_unseen_posts_by_insults_not_language(spark, model):
    rows = [
        (seed, generate_post(seed, lang))
        for seed in range(1000, 1020)
        for lang in ("en", "de")
    ]
    rows += [
        (-seed, generate_post(seed, lang, "BLORGWITS!", "zumpfer"))
        for seed in range(2000, 2020)
        for lang in ("en", "de")
    ]
    for doc_id, score in collect_rows(
        score_toxicity(make_documents(spark, rows), model), "doc_id", "score"
    ):
        assert score > 0.5 if doc_id < 0 else score < 0.2


def test_unseen_script_is_not_scored_as_toxic(spark, model):
    scored = score_toxicity(
        make_documents(
            spark, [(seed, generate_post(seed, "el")) for seed in range(10)]
        ),
        model,
    )
    assert max(collect_rows(scored, "score")) < (0.1,)


def test_handles_edge_case_rows(spark, model):
    scored = collect_rows(score_toxicity(make_documents(spark, EDGE_CASE_ROWS), model))
    assert Counter(row[0] for row in scored) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= score < 0.3 for *_, score in scored)
    assert {log_ratio for doc_id, log_ratio, _ in scored if doc_id in (1, 2, 3)} == {0}


def test_empty_training_data_gives_low_scores(spark):
    untrained_model = fit_toxicity_model(
        make_documents(spark, []), make_documents(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(make_documents(spark, []), untrained_model).count() == 0
    assert (
        score_toxicity(make_documents(spark, [(1, "blorgwit")]), untrained_model)
        .first()
        .score
        < 0.1
    )
