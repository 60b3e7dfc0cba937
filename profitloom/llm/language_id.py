"""Language identification with a byte-level bidirectional GRU."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.sql import named_columns
from profitloom.llm.gru import PAD_ID, ByteGru
from profitloom.llm.rows import select_typed_columns, select_texts, filter_by_text
from profitloom.llm.tasks import make_text_udf, transform_rows
from profitloom.sources.scratch import stage, temporary_stages

UNDETERMINED = "und"

_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 96
_SPARE_TURNS = 30
_IS_HOLDOUT = "place % 8 = 0"
_PREDICTION_SCHEMA = "lang STRING, score DOUBLE"
_WINDOW_SCHEMA = "lang STRING, window BINARY"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the language labels and a small network (tens of kilobytes).

    ``usual_scores`` holds each language's median score on the holdout set. These scores decrease as the languages
    become more numerous or more similar.
    """

    languages: tuple[str, ...]
    network: ByteGru
    window_bytes: int
    usual_scores: tuple[float, ...] = ()

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language of each text, with its probability averaged over all bytes of the text.

        Texts are processed in consecutive windows of the same length as in training.
        """
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if not valid_indices or not self.languages:
            return predictions
        windows, text_indices = _split_into_windows(
            [texts[i].encode() for i in valid_indices], self.window_bytes
        )
        prob_sums = np.zeros((len(valid_indices), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
            np.add.at(
                prob_sums,
                text_indices[batch_slice],
                self.network.label_sums(windows[batch_slice].T).astype(float),
            )
        scores = prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        for i, label, score in zip(
            valid_indices, prob_sums.argmax(axis=1).tolist(), scores.tolist()
        ):
            predictions[i] = self.languages[label], score
        return predictions


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 8000,
    hidden_size: int = 8,
    steps: int = 300,
    window_bytes: int = 64,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on a bounded sample of ``text`` and ``lang``. The sample does not depend on row order.

    Args:
        docs: Labelled rows. Rows with a null ``lang`` or no letters in the text are excluded.
        sample_size: Maximum number of texts to sample, split evenly across languages. Texts are deduplicated, and
            every eighth one is held out to compute the median scores.
        hidden_size: Hidden units per direction. Eight is enough for a handful of languages; increase it for more.
        steps: Number of training steps. Each uses new windows from random offsets in the sampled texts.
        window_bytes: Length of the input window in bytes, for both training and prediction.
        seed: Random seed for sampling, weight initialisation and batching.

    The model covers every language, and a ``ValueError`` is raised if there are more languages than ``sample_size``.
    Empty or unlabelled input produces a model with no languages.
    """
    rng = np.random.default_rng(seed)
    with temporary_stages(docs.sparkSession):
        sample_df = stage(_sample_texts(docs, sample_size, seed))
        examples = _sample_training_windows(
            sample_df.filter(f"NOT {_IS_HOLDOUT}"),
            steps * _TRAINING_BATCH_SIZE,
            window_bytes,
        )
        languages = tuple(sorted({lang for lang, _ in examples}))
        model = LanguageModel(
            languages, ByteGru.untrained(len(languages), hidden_size, rng), window_bytes
        )
        if len(languages) > 1:
            windows, _ = _split_into_windows(
                [window for _, window in examples], window_bytes
            )
            labels = np.array([languages.index(lang) for lang, _ in examples])
            batches = np.array_split(rng.permutation(len(examples)), steps)
            model.network.train(
                ((windows[batch].T, labels[batch]) for batch in batches), steps
            )
        return replace(
            model,
            usual_scores=_compute_median_scores(sample_df.filter(_IS_HOLDOUT), model),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id``, ``lang`` and ``score`` (0 to 1).

    Text that is null, empty or has no letters is labelled ``und`` with score 0, as is all text if the model had no
    training data. Long texts are never truncated. Ties are broken by language name. Duplicate rows are preserved, and
    ``doc_id`` may be null. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = select_texts(docs)
    predictions_df = texts_df.select(
        "doc_id",
        make_text_udf(model.predict, _PREDICTION_SCHEMA)(texts_df.text).alias(
            "prediction"
        ),
    )
    return predictions_df.select("doc_id", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.4
) -> DataFrame:
    """Keep rows whose ``identify_languages`` score exceeds ``min_score_ratio`` times their language's median score.

    Rows are returned unchanged. If the model had no training data, only texts with no letters are dropped.
    """
    if not model.languages:
        return filter_by_text(docs, lambda text: text.rlike(r"\p{L}"))
    median_scores = dict(zip(model.languages, model.usual_scores, strict=True))

    def exceeds_threshold(texts: list[str]) -> Iterator[tuple[bool]]:
        return (
            (score > min_score_ratio * median_scores.get(lang, 1),)
            for lang, score in model.predict(texts)
        )

    return filter_by_text(
        docs,
        lambda text: make_text_udf(exceeds_threshold, "is_clear BOOLEAN")(
            text
        ).is_clear,
    )


def _sample_texts(docs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a stratified sample: ``lang``, full ``text``, seeded hash ``draw`` and per-language rank ``place``."""
    labelled_df = select_typed_columns(docs, lang="STRING", text="STRING").filter(
        "lang IS NOT NULL"
    )
    labelled_df = labelled_df.filter(F.col("text").rlike(r"\p{L}")).select(
        "*", *named_columns(draw=f"xxhash64({seed}, text)")
    )
    counts_df = stage(
        labelled_df.groupBy("lang").agg(*named_columns(texts="count(DISTINCT draw)"))
    )
    if (num_languages := counts_df.count()) > sample_size:
        raise ValueError(
            f"There are more languages than a sample of {sample_size} texts can hold; raise sample_size."
        )
    # Duplicates share a hash, so the scaled hash is a text's expected rank among the distinct texts of its language.
    # Oversample each language's quota to allow for sampling variance, which matters most when the quota is small.
    is_candidate = f"(draw / {2**64}D + 0.5) * texts < {1.25 * sample_size / max(num_languages, 1) + _SPARE_TURNS}"
    candidates_df = stage(
        labelled_df.join(F.broadcast(counts_df), "lang")
        .filter(is_candidate)
        .dropDuplicates(["lang", "draw"])
    )
    ranked_df = candidates_df.select(
        "lang",
        "draw",
        *named_columns(place="row_number() OVER (PARTITION BY lang ORDER BY draw)"),
    )
    return candidates_df.drop("texts").join(
        ranked_df.orderBy("place", "lang").limit(sample_size), ["lang", "draw"]
    )


def _sample_training_windows(
    sample_df: DataFrame, min_windows: int, window_bytes: int
) -> list[tuple[str, bytes]]:
    """Sample at least ``min_windows`` windows from random offsets in the texts, roughly balanced across languages."""

    def sample_windows(
        lang: str, text: str, text_hash: int, num_windows: int
    ) -> Iterator[tuple[str, bytes]]:
        encoded = text.encode()
        for start in (
            np.random.default_rng(abs(text_hash))
            .integers(max(len(encoded) - window_bytes // 4, 1), size=num_windows)
            .tolist()
        ):
            yield lang, encoded[start : start + window_bytes]

    counts_df = sample_df.groupBy("lang").agg(*named_columns(texts="count(*)"))
    num_windows_cols = named_columns(
        times=f"ceil({min_windows / max(counts_df.count(), 1)}D / texts)"
    )
    windows_df = transform_rows(
        sample_df.join(counts_df, "lang").select(
            "lang", "text", "draw", *num_windows_cols
        ),
        sample_windows,
        _WINDOW_SCHEMA,
    )
    return sorted((lang, bytes(window)) for lang, window in windows_df.collect())


def _compute_median_scores(
    holdout_df: DataFrame, model: LanguageModel
) -> tuple[float, ...]:
    """Return each language's median holdout score, defaulting to chance level if it has no holdout texts."""
    scored_df = holdout_df.select(
        "lang",
        make_text_udf(model.predict, _PREDICTION_SCHEMA)(holdout_df.text).score.alias(
            "score"
        ),
    )
    medians = dict(scored_df.groupBy("lang").agg(F.median("score")).collect())
    return tuple(
        medians.get(lang, 1 / len(model.languages)) for lang in model.languages
    )


def _split_into_windows(
    encoded_texts: Sequence[bytes], window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows, returning a (window, time step) array and the text index of each window."""
    window_counts = [-(-len(text) // window_bytes) for text in encoded_texts]
    # 0xFF is a safe padding byte because it never occurs in UTF-8.
    padded = b"".join(
        text.ljust(count * window_bytes, b"\xff")
        for text, count in zip(encoded_texts, window_counts)
    )
    windows = np.frombuffer(padded, np.uint8).astype(np.int16).reshape(-1, window_bytes)
    windows[windows == 0xFF] = PAD_ID
    return windows, np.repeat(np.arange(len(encoded_texts)), window_counts)
