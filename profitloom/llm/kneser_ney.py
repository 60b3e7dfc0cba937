"""Byte-level Kneser-Ney models of toxic and ordinary words, both backing off to the same pooled counts.

The models predict each byte of a word, and the end of the word, from the previous six bytes. This generalises from the
insults in the training data to their inflections and compounds. Each n-gram is packed into a long, with its last byte
in the least significant position.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns
from profitloom.llm.rows import HASH_KEY_SQL
from profitloom.llm.tasks import iter_rows, split_batches, transform_rows
from profitloom.llm.words import tokenize
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage

NGRAM_ORDER = 7
DISCOUNT = 0.75
PRIOR_STRENGTH = {"ordinary": 10, "toxic": 1}
"""Number of observations of a context at which a class's own counts carry as much weight as the pooled counts."""

_CLASSES = tuple(PRIOR_STRENGTH)
# A context has at most 256 continuations and an n-gram at most 256 extensions, so these keys cannot cause skew.
_CONTEXT_WINDOW_SPEC = "OVER (PARTITION BY shiftright(gram, 8))"
_MAX_COUNTED_WORDS = 150_000


class LikelihoodRatios(NamedTuple):
    """Toxic-to-ordinary log-likelihood ratios for known n-grams, with a per-context backoff ratio for unseen ones.

    When both classes back off, the pooled probability cancels out, so scoring does not need the lower-order n-grams.
    """

    grams: np.ndarray
    gram_ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray

    def of_words(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the toxic log-likelihood minus the ordinary log-likelihood of each word."""
        ngrams, word_indices = extract_ngrams(words)
        unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
        ratios = np.zeros(len(unique_ngrams))
        for keys, values, lookup_keys in (
            (self.contexts, self.context_ratios, unique_ngrams >> 8),
            (self.grams, self.gram_ratios, unique_ngrams),
        ):
            if len(keys):
                positions = np.minimum(
                    np.searchsorted(keys, lookup_keys), len(keys) - 1
                )
                ratios = np.where(
                    keys[positions] == lookup_keys, values[positions], ratios
                )
        return np.bincount(word_indices, ratios[inverse_indices], len(words))


def extract_ngrams(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte of each word and at its trailing space, plus each n-gram's word index."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    padding = bytes(NGRAM_ORDER - 1)
    data = np.frombuffer(
        b"\0" + padding + (b" " + padding).join(words) + b" ", np.uint8
    )
    # Read a sliding 8-byte window at every offset as a big-endian integer. Words are left-padded with zeros.
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    return windows[data[7:] != 0][: lengths.sum()] & _ngram_mask(
        NGRAM_ORDER
    ), np.repeat(np.arange(len(words)), lengths)


def compute_class_probabilities(
    labelled_df: DataFrame, top_k_words: int | None = None
) -> DataFrame:
    """Estimate the per-class probability of each ``gram`` from rows with ``text`` and ``toxic`` columns.

    Each word is counted once per text, so no single text can dominate its count. Labels apply to whole texts and do not
    identify the toxic words. If ``top_k_words`` is set, the initial models select that many words from each toxic text
    and the toxic model is re-estimated from those, which is one step of hard expectation maximisation.
    """
    counts_df = _with_pooled_probability(
        stage(_count_ngrams_by_class(labelled_df)), NGRAM_ORDER
    )
    if top_k_words is not None:
        counts_df = stage(counts_df)
        top_words_df = _select_discriminative_words(
            labelled_df.filter("toxic = 1"), counts_df, top_k_words
        )
        toxic_counts_df = _count_ngrams_by_class(
            top_words_df.select(*named_columns(text="string(word)", toxic="1"))
        ).select("gram", "toxic")
        counts_df = (
            counts_df.drop("toxic")
            .join(toxic_counts_df, "gram", "left")
            .fillna(0, "toxic")
        )
    probability_exprs = {
        name: _interpolated_probability(name, "pooled", strength)
        for name, strength in PRIOR_STRENGTH.items()
    }
    return counts_df.select("gram", *named_columns(**probability_exprs))


def build_ratio_table(probabilities_df: DataFrame) -> DataFrame:
    """Compute each ``gram``'s log ``ratio`` and its context's backoff log ratio, ``rest``.

    Takes the output of ``compute_class_probabilities``. The smaller toxic model reserves more probability mass for
    unseen n-grams, which would make any unknown script look toxic. The backoff ratio is therefore capped at 0, so
    unseen n-grams can lower a toxicity score but never raise it.
    """
    ordinary_backoff, toxic_backoff = (
        f"greatest(1 - sum({name}) {_CONTEXT_WINDOW_SPEC}, 1e-12)" for name in _CLASSES
    )
    ratio_cols = named_columns(
        ratio="float(ln(toxic / ordinary))",
        rest=f"float(least(ln({toxic_backoff} / {ordinary_backoff}), 0))",
    )
    return probabilities_df.select("gram", *ratio_cols)


def collect_likelihood_ratios(ratios_df: DataFrame) -> LikelihoodRatios:
    """Collect the entire output of ``build_ratio_table`` to the driver. Check its row count first."""
    ngrams, ratios, backoff_ratios = (
        column.to_numpy() for column in ratios_df.toArrow().sort_by("gram").columns
    )
    contexts, first_indices = np.unique(ngrams >> 8, return_index=True)
    return LikelihoodRatios(ngrams, ratios, contexts, backoff_ratios[first_indices])


def compute_word_ratios(words_df: DataFrame, ratios_df: DataFrame) -> DataFrame:
    """Compute ``LikelihoodRatios.of_words`` using joins, for staged ``build_ratio_table`` output of any size.

    Takes one row per ``word_key`` with its ``word``, and returns the ``word_key`` with its ``ratio``.
    """
    context_cols = named_columns(context="shiftright(gram, 8)")
    ngram_ratios_df = join_lookup(
        _explode_ngrams(words_df), ratios_df.drop("rest"), ["gram"], "left"
    ).select("*", *context_cols)
    with_backoff_df = join_lookup(
        ngram_ratios_df,
        ratios_df.groupBy(*context_cols).agg(*named_columns(rest="min(rest)")),
        ["context"],
        "left",
    )
    return with_backoff_df.groupBy("word_key").agg(
        *named_columns(ratio="sum(coalesce(ratio, rest, 0))")
    )


def _explode_ngrams(words_df: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per ``gram``, keyed by ``word_key``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngrams, word_indices = extract_ngrams(batch["word"].to_pylist())
            yield pa.record_batch(
                [batch["word_key"].take(word_indices), ngrams], ["word_key", "gram"]
            )

    return words_df.select("word_key", "word").mapInArrow(
        explode_batches, "word_key BINARY, gram BIGINT"
    )


def _select_discriminative_words(
    toxic_df: DataFrame, counts_df: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` words of each distinct text by likelihood ratio, breaking ties lexicographically.

    Scoring is leave-one-out; otherwise every rare word would look toxic just because of its own occurrence.
    """

    def extract_vocabulary(text_key: bytes, text: str) -> Iterator[tuple]:
        yield text_key, sorted(set(tokenize(text.lower())))

    texts_df = (
        toxic_df.select("text")
        .distinct()
        .select(*named_columns(text_key=HASH_KEY_SQL.format("text")), "text")
    )
    words_df = stage(
        transform_rows(
            texts_df, extract_vocabulary, "text_key BINARY, words ARRAY<BINARY>"
        )
    )
    words_df = words_df.select(
        "text_key", *named_columns(word="explode(words)")
    ).select("*", *named_columns(word_key=HASH_KEY_SQL.format("word")))

    toxic_prob = _interpolated_probability(
        "toxic", "pooled", PRIOR_STRENGTH["toxic"], left_out=1
    )
    ordinary_prob = _interpolated_probability(
        "ordinary", "pooled", PRIOR_STRENGTH["ordinary"]
    )
    # Decimal sums do not depend on row order, so a retried task produces the same ranking.
    ngram_ratios_df = counts_df.select(
        "gram",
        "toxic",
        *named_columns(
            ratio=f"CAST(ln({toxic_prob} / {ordinary_prob}) AS DECIMAL(8, 5))"
        ),
    )
    scored_df = join_lookup(
        _explode_ngrams(words_df.drop("text_key").distinct()),
        ngram_ratios_df.filter("toxic > 0"),
        ["gram"],
    )
    word_ratios_df = scored_df.groupBy("word_key").agg(
        *named_columns(ratio="sum(ratio)")
    )
    rank_cols = named_columns(
        place="row_number() OVER (PARTITION BY text_key ORDER BY ratio DESC, word)"
    )
    return (
        join_lookup(words_df, word_ratios_df, ["word_key"])
        .select("word", *rank_cols)
        .filter(f"place <= {top_k}")
        .select("word")
    )


def _ngram_mask(order: int) -> int:
    return (1 << 8 * order) - 1


def _interpolated_probability(
    count_col: str, backoff_col: str, prior_strength: int = 0, left_out: int = 0
) -> str:
    """Build the SQL for absolute discounting, redistributing each context's discounted mass by ``backoff_col``.

    Each n-gram is scored as if ``left_out`` of its occurrences had not been seen.
    """
    excluded_count = f"least({count_col}, {left_out})"
    num_continuations = f"count_if({count_col} > 0) {_CONTEXT_WINDOW_SPEC} - int({count_col} > 0 AND {count_col} <= {left_out})"
    numerator = f"greatest({count_col} - {excluded_count} - {DISCOUNT}D, 0) + ({DISCOUNT}D * ({num_continuations}) + {prior_strength}) * {backoff_col}"
    return f"(({numerator}) / (sum({count_col}) {_CONTEXT_WINDOW_SPEC} - {excluded_count} + {prior_strength}))"


def _with_pooled_probability(counts_df: DataFrame, order: int) -> DataFrame:
    """Add the ``pooled`` column. Lower orders use continuation counts: the number of distinct preceding bytes."""
    if order == 1:
        with_backoff_df = counts_df.select("*", *named_columns(lower="1D / 256"))
    else:
        with_suffix_df = counts_df.select(
            "*", *named_columns(suffix=f"gram & {_ngram_mask(order - 1)}")
        )
        continuation_counts_df = with_suffix_df.groupBy(
            *named_columns(gram="suffix")
        ).agg(*named_columns(frequency="count(*)"))
        lower_order_df = _with_pooled_probability(
            continuation_counts_df, order - 1
        ).selectExpr("gram AS suffix", "pooled AS lower")
        with_backoff_df = with_suffix_df.join(lower_order_df, "suffix")
    return with_backoff_df.select(
        *counts_df.columns,
        *named_columns(pooled=_interpolated_probability("frequency", "lower")),
    )


def _count_ngrams_by_class(labelled_df: DataFrame) -> DataFrame:
    """Count each ``gram`` per class, with the total across both classes as ``frequency``."""
    sum_cols = named_columns(
        **{name: f"sum({name})" for name in _CLASSES}, frequency="sum(ordinary + toxic)"
    )
    partial_counts_df = labelled_df.select("text", "toxic").mapInArrow(
        _count_partition_ngrams, "gram BIGINT, ordinary BIGINT, toxic BIGINT"
    )
    return partial_counts_df.groupBy("gram").agg(*sum_cols)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    word_counts_by_class = Counter(), Counter()
    for batch in split_batches(batches):
        for text, label in iter_rows([batch]):
            word_counts_by_class[label].update(set(tokenize(text.lower())))
        if sum(map(len, word_counts_by_class)) > _MAX_COUNTED_WORDS:
            yield _build_ngram_count_batch(*word_counts_by_class)
            word_counts_by_class = Counter(), Counter()
    yield _build_ngram_count_batch(*word_counts_by_class)


def _build_ngram_count_batch(
    ordinary_counts: Counter, toxic_counts: Counter
) -> pa.RecordBatch:
    words = list(ordinary_counts.keys() | toxic_counts.keys())
    ngrams, word_indices = extract_ngrams(words)
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    word_counts = (
        np.array([counter.get(word, 0) for word in words], np.int64)
        for counter in (ordinary_counts, toxic_counts)
    )
    ngram_counts = [
        np.bincount(inverse_indices, counts[word_indices]).astype(np.int64)
        for counts in word_counts
    ]
    return pa.record_batch([unique_ngrams, *ngram_counts], ["gram", *_CLASSES])
