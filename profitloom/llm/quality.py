"""Document quality scoring with weighted k-nearest neighbours (k-NN) in a latent semantic space."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns
from profitloom.llm.latent_semantics import LatentSpace, fit_latent_space, compute_idf
from profitloom.llm.rows import select_typed_columns, select_texts
from profitloom.llm.tasks import make_text_udf
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage, temporary_stages

# Weight of the prior (the mean training label) in every score. It only dominates when no neighbour is similar.
_PRIOR_WEIGHT = 0.01
_COSINES_AT_ONCE = 1 << 20
_COSINE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: a latent space, the training examples' unit vectors (``voters``) and their labels in [0, 1]."""

    space: LatentSpace
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, batch: Sequence[str]) -> Iterator[float]:
        """Score each text by its cosine similarity to every training example, one chunk of texts at a time."""
        chunk_size = max(_COSINES_AT_ONCE // max(len(self.voters), 1), 1)
        for start in range(0, len(batch), chunk_size):
            yield from self._votes(
                self.space.vectors(batch[start : start + chunk_size]) @ self.voters.T
            ).tolist()

    def _votes(self, cosines: np.ndarray) -> np.ndarray:
        if not len(self.voters):
            return np.full(len(cosines), 0.5)
        kth = -min(self.neighbours, len(self.voters))
        min_cosine = np.partition(cosines, kth, axis=1)[:, [kth]] - _COSINE_TOLERANCE
        text_idx, neighbour_idx = np.nonzero(
            cosines > np.maximum(min_cosine, _COSINE_TOLERANCE)
        )
        weights = cosines[text_idx, neighbour_idx]
        label_sums, weight_sums = (
            np.bincount(text_idx, values, len(cosines))
            for values in (weights * self.labels[neighbour_idx], weights)
        )
        return np.minimum(
            (label_sums + _PRIOR_WEIGHT * self.labels.mean())
            / (weight_sums + _PRIOR_WEIGHT),
            1,
        ).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_voters: int = 10_000,
    dimensions: int = 32,
    neighbours: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Compute IDF weights over all documents, then fit the model on a bounded sample of the labelled ones.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``quality`` (0 or 1); other values are treated as unlabelled. Duplicate texts
            become one training example with their mean label. With no training examples, every text scores 0.5.
        max_voters: Maximum number of training examples, each used without truncation. Sampling is hash-based, so it is
            independent of row order. This also bounds the data that is collected and broadcast: 5 MB by default.
        dimensions: Dimensionality of the latent space.
        neighbours: Number of nearest neighbours used for scoring.
        seed: Seed for sampling and for initialising the decomposition.
    """
    rows = select_texts(docs).select("doc_id", "text")
    with temporary_stages(docs.sparkSession):
        idf = compute_idf(rows.select("text"))
        sample = stage(_sample_labelled_texts(rows, labels, max_voters, seed))
        space = fit_latent_space(sample.select("text"), idf, dimensions, seed)
        embed_udf = make_text_udf(
            lambda batch: zip(space.vectors(batch).tolist()), "vector ARRAY<DOUBLE>"
        )
        examples = (
            sample.select(
                "draw", "label", embed_udf(sample.text).vector.alias("vector")
            )
            .toArrow()
            .sort_by("draw")
        )
    vectors = np.array(examples["vector"].to_pylist()).reshape(
        len(examples), space.axes.shape[1]
    )
    return QualityModel(space, vectors, examples["label"].to_numpy(), neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` per input row: the cosine-weighted mean label of its nearest neighbours.

    Only the text is scored, and very long texts are not truncated. A null or empty text has no neighbours and gets the
    mean training label. Examples tied with the k-th nearest neighbour are included. Identical texts get identical
    scores, duplicate rows are preserved, and ``doc_id`` may be null. Other columns are ignored, and empty input returns
    no rows.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.space.axes, model.voters, model.labels, model.neighbours)
    )

    def score_batch(batch: list[str]) -> Iterator[tuple[float]]:
        axes, *knn_params = model_broadcast.value
        return zip(QualityModel(LatentSpace(axes), *knn_params).scores(batch))

    rows = select_texts(docs)
    return rows.select(
        "doc_id",
        make_text_udf(score_batch, "score DOUBLE")(rows.text).score.alias("score"),
    )


def _sample_labelled_texts(
    rows: DataFrame, labels: DataFrame, count: int, seed: int
) -> DataFrame:
    """Sample the labelled texts with the smallest hash (``draw``). Selecting by hash avoids shuffling other texts."""
    valid_labels = select_typed_columns(
        labels, doc_id="BIGINT", quality="DOUBLE"
    ).filter("quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *named_columns(quality="avg(quality)")
    )
    hashed_rows = rows.select("*", *named_columns(draw=f"xxhash64({seed}, text)"))
    labelled_hashes = (
        join_lookup(hashed_rows.drop("text"), doc_labels, ["doc_id"])
        .groupBy("draw")
        .agg(*named_columns(label="avg(quality)"))
    )
    sampled_hashes = stage(labelled_hashes.orderBy("draw").limit(count))
    return (
        hashed_rows.join(sampled_hashes.hint("broadcast"), "draw")
        .groupBy("draw", "label")
        .agg(*named_columns(text="min(text)"))
    )
