"""Toxicity scoring based on a text's likelihood ratio under toxic and non-toxic Kneser-Ney language models."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.sql import named_columns
from profitloom.llm.bloom import bloom_prefilter
from profitloom.llm.kneser_ney import (
    LikelihoodRatios,
    compute_class_probabilities,
    collect_likelihood_ratios,
    build_ratio_table,
    compute_word_ratios,
)
from profitloom.llm.rows import HASH_KEY_SQL, select_typed_columns, select_texts
from profitloom.llm.tasks import make_text_udf, transform_rows
from profitloom.llm.words import folded, tokenize
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage, temporary_stages

# Pseudo-count of neutral words added to every text's length, so one unusual word cannot flag a very short text.
_NEUTRAL_PRIOR_WORDS = 20
_CALIBRATION_SHARE = 5
_PRIOR_SLOPE = 5.0
_PRIOR_INTERCEPT = -4.0
_PRIOR_PRECISION = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, and the logistic calibration that maps their likelihood ratio to a score.

    Attributes:
        table: The staged output of ``build_ratio_table``, containing every counted n-gram.
        ratios: The same data as broadcast ``LikelihoodRatios``, or None if it is too large to broadcast.
        toxic_share: The fraction of a toxic text's words drawn from the toxic model.
    """

    table: DataFrame
    ratios: Broadcast | None
    toxic_share: float
    slope: float = _PRIOR_SLOPE
    intercept: float = _PRIOR_INTERCEPT

    def judge(self, df: DataFrame) -> DataFrame:
        """Add ``log_ratio``, its asinh-scaled form ``evidence``, and the calibrated ``score`` for each ``text``.

        ``log_ratio`` is the toxic minus the non-toxic log-likelihood, per word.
        """
        if self.ratios is None:
            ratio_df = _score_with_joins(df, self.table, self.toxic_share)
        else:
            ratio_df = _score_with_broadcast(df, self.ratios, self.toxic_share)
        evidence_df = ratio_df.select(
            "*", *named_columns(evidence=f"asinh(log_ratio / {self.toxic_share}D)")
        )
        return evidence_df.select(
            "*",
            *named_columns(
                score=f"1 / (1 + exp(-({self.slope}D * evidence + {self.intercept}D)))"
            ),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    toxic_share: float = 0.02,
    max_grams: int = 2_000_000,
    top_toxic_words: int | None = 3,
) -> ToxicityModel:
    """Fit a model on all labelled documents, using 80% of the texts for n-gram counts and the rest for calibration.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``toxic`` (0 or 1). Nulls are ignored, and conflicting labels resolve to 1.
            With no labels, every text gets the same low score.
        toxic_share: Mixture weight of the toxic model, since most words in a toxic text are non-toxic. This prevents
            a language or topic that is common among toxic rows from being scored as toxic.
        max_grams: Maximum number of n-grams to broadcast, at up to 24 bytes each. A larger model stays a DataFrame
            and is joined to the words of the texts, which shuffles those words but gives the same scores.
        top_toxic_words: Number of words in each toxic text that its label is attributed to. All words are counted and
            scored to select them, and remain in the shared backoff counts. If None, all words are treated as toxic.
    """
    spark = docs.sparkSession
    with temporary_stages(spark) as stage_to_keep:
        labelled_df = stage(_join_labels(docs, labels))
        is_calibration = F.expr(f"pmod(xxhash64(text), {_CALIBRATION_SHARE}) = 0")
        ratio_table = stage_to_keep(
            build_ratio_table(
                compute_class_probabilities(
                    labelled_df.filter(~is_calibration), top_toxic_words
                )
            )
        )
        ratios = (
            spark.sparkContext.broadcast(tuple(collect_likelihood_ratios(ratio_table)))
            if ratio_table.count() <= max_grams
            else None
        )
        model = ToxicityModel(ratio_table, ratios, toxic_share)
        # Rounding limits the evidence to a few thousand distinct values, so the histogram is safe to collect.
        histogram = (
            model.judge(labelled_df.filter(is_calibration))
            .groupBy(F.round("evidence", 2), "toxic")
            .count()
            .collect()
        )
    slope, intercept = _fit_logistic_regression(
        *np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept) if slope > 0 else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the per-word ``log_ratio`` and ``score`` (probability of toxicity) for each input row.

    The score depends only on the text, so identical texts get identical scores. Null or empty text has a ratio of 0,
    and long texts are not truncated. Duplicate rows are preserved, and ``doc_id`` may be null. Other columns are
    ignored, and empty input returns no rows.
    """
    return model.judge(select_texts(docs).select("doc_id", "text")).select(
        "doc_id", "log_ratio", "score"
    )


def _score_with_broadcast(
    df: DataFrame, broadcast_ratios: Broadcast, toxic_share: float
) -> DataFrame:
    def compute_log_ratios(batch: Sequence[str]) -> Iterator[tuple]:
        token_lists = pc.ascii_split_whitespace(
            pa.array([folded(text.lower()) for text in batch], pa.large_string())
        )
        is_word = pc.not_equal(token_lists.flatten(), "")
        words = (
            token_lists.flatten()
            .filter(is_word)
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        ratios = LikelihoodRatios(*broadcast_ratios.value).of_words(
            words.dictionary.to_numpy(zero_copy_only=False)
        )
        mixture_ratios = np.logaddexp(
            np.log(toxic_share) + ratios, np.log1p(-toxic_share)
        )
        lengths = np.bincount(text_indices, minlength=len(batch)) + _NEUTRAL_PRIOR_WORDS
        return zip(
            (
                np.bincount(
                    text_indices, mixture_ratios[words.indices.to_numpy()], len(batch)
                )
                / lengths
            ).tolist()
        )

    return df.withColumn(
        "log_ratio",
        make_text_udf(compute_log_ratios, "log_ratio DOUBLE")(F.col("text")).log_ratio,
    )


def _score_with_joins(
    df: DataFrame, ratio_table: DataFrame, toxic_share: float
) -> DataFrame:
    def count_words(text_key: bytes, text: str) -> Iterator[tuple]:
        words = tokenize(text.lower())
        for word, count in Counter(words).items():
            yield text_key, len(words), word, count

    keyed_df = df.select("*", *named_columns(text_key=HASH_KEY_SQL.format("text")))
    schema = "text_key BINARY, length BIGINT, word BINARY, times BIGINT"
    word_counts = transform_rows(
        keyed_df.select("text_key", "text"), count_words, schema
    )
    word_counts = word_counts.select(
        "*", *named_columns(word_key=HASH_KEY_SQL.format("word"))
    )
    vocabulary = compute_word_ratios(
        word_counts.select("word_key", "word").distinct(), ratio_table
    )
    toxic_expr = f"(ln({toxic_share}D) + ratio)"
    non_toxic_expr = f"log1p(-{toxic_share}D)"
    mixture_expr = f"greatest({toxic_expr}, {non_toxic_expr}) + log1p(exp(-abs({toxic_expr} - {non_toxic_expr})))"
    scored_words = join_lookup(
        word_counts.drop("word"),
        vocabulary.select("word_key", *named_columns(mixed=mixture_expr)),
        ["word_key"],
    )
    # Take the mean first so that the result does not depend on how many duplicates a text has.
    log_ratio_expr = f"sum(times * mixed) / sum(times) * max(length) / (max(length) + {_NEUTRAL_PRIOR_WORDS})"
    text_ratios = scored_words.groupBy("text_key").agg(
        *named_columns(log_ratio=log_ratio_expr)
    )
    return join_lookup(keyed_df, text_ratios, ["text_key"], "left").select(
        *df.columns, *named_columns(log_ratio="ifnull(log_ratio, 0)")
    )


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = select_typed_columns(labels, doc_id="BIGINT", toxic="INT").dropna()
    doc_labels = stage(
        valid_labels.groupBy("doc_id").agg(
            *named_columns(toxic="int(bool_or(toxic > 0))")
        )
    )
    candidates = bloom_prefilter(
        select_texts(docs).select("doc_id", "text"), doc_labels, "doc_id"
    )
    return join_lookup(candidates, doc_labels, ["doc_id"]).select("text", "toxic")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with damped Newton steps, under a weak prior that dominates when data is scarce."""
    features = np.stack([evidence, np.ones_like(evidence)])
    prior = np.array([_PRIOR_SLOPE, _PRIOR_INTERCEPT])
    weights = np.zeros(2)
    for _ in range(200):
        predicted = _sigmoid(weights @ features)
        gradient = features @ (counts * (predicted - labels)) + _PRIOR_PRECISION * (
            weights - prior
        )
        hessian = features * (
            counts * predicted * (1 - predicted)
        ) @ features.T + _PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.linalg.norm(step), 1)
    return float(weights[0]), float(weights[1])
