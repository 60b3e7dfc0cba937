"""Latent semantic analysis (LSA): TF-IDF vectors projected onto their top singular vectors.

A text's terms are its words, its token shapes (such as ``Xx,`` or ``X!!``), and the distance from each repeated bigram
to its previous occurrence. The resulting vector captures topic, formatting and repetitiveness.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.llm.tasks import iter_rows, transform_batches, transform_rows
from profitloom.llm.words import hash_keys, tokenize
from profitloom.sources.scratch import stage

_WORD_BUCKETS = 1 << 13
_SHAPE_BUCKETS = 1 << 10
_DISTANCE_BUCKETS = 40
NUM_TERMS = _WORD_BUCKETS + _SHAPE_BUCKETS + _DISTANCE_BUCKETS

_SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"9" * 10 + b"x" * (26 + 128),
)
_ITERATIONS = 3
_OVERSAMPLING_DIMS = 8
_NUM_FIT_TASKS = 8


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA projection. ``axes`` has one row per term, already scaled by the term's IDF."""

    axes: np.ndarray

    def vectors(self, texts: Sequence[str]) -> np.ndarray:
        """Return an L2-normalised vector for each text, or a zero vector if the text has no terms."""
        projections = (
            weights @ self.axes[term_ids]
            for term_ids, weights in map(term_weights, texts)
        )
        vectors = np.array(list(projections)).reshape(len(texts), self.axes.shape[1])
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors / np.where(norms > 0, norms, 1)


def term_weights(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of all terms in the text and the square roots of their counts."""
    word_hashes = hash_keys(tokenize(text))
    shapes = np.frombuffer(b" " + text.encode().translate(_SHAPE_OF_BYTE), np.uint8)
    collapsed_shapes = shapes[1:][shapes[1:] != shapes[:-1]].tobytes()
    occurrences = (
        word_hashes % _WORD_BUCKETS,
        _WORD_BUCKETS + hash_keys(collapsed_shapes.split()) % _SHAPE_BUCKETS,
        _WORD_BUCKETS
        + _SHAPE_BUCKETS
        + _repeat_distances(3 * word_hashes[:-1] + word_hashes[1:]),
    )
    term_ids, counts = np.unique(
        np.concatenate(occurrences, dtype=np.int32, casting="unsafe"),
        return_counts=True,
    )
    return term_ids, np.sqrt(counts)


def _repeat_distances(keys: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance from each repeated key to its previous occurrence."""
    order = np.argsort(keys, kind="stable")
    return np.frexp(np.diff(order)[keys[order[1:]] == keys[order[:-1]]])[1]


def compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all rows of a single-column DataFrame of texts."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        doc_freqs = np.zeros(NUM_TERMS + 1, np.int64)
        for (text,) in iter_rows(batches):
            doc_freqs[term_weights(text)[0]] += 1
            doc_freqs[NUM_TERMS] += 1
        yield (doc_freqs.tolist(),)

    partial_counts_df = transform_batches(
        texts_df, count_doc_freqs, "holding ARRAY<BIGINT>"
    ).selectExpr("posexplode(holding) AS (term, n)")
    totals = (
        partial_counts_df.filter("n > 0")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_TERMS + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return 1 + np.log((1 + doc_freqs[NUM_TERMS]) / (1 + doc_freqs[:NUM_TERMS]))


def fit_latent_space(
    texts_df: DataFrame, idf: np.ndarray, dimensions: int, seed: int
) -> LatentSpace:
    """Compute the top right singular vectors of the texts' TF-IDF matrix by subspace iteration.

    The matrix stays distributed. In each iteration, a few tasks each send the driver one partial product the same size
    as the basis.
    """

    def compute_tfidf(text: str) -> Iterator[tuple[bytes, bytes]]:
        term_ids, weights = term_weights(text)
        if len(term_ids):
            tfidf = weights * idf[term_ids]
            yield term_ids.tobytes(), (tfidf / np.linalg.norm(tfidf)).astype(
                np.float32
            ).tobytes()

    matrix_df = stage(
        transform_rows(texts_df, compute_tfidf, "terms BINARY, weights BINARY")
    ).coalesce(_NUM_FIT_TASKS)
    product = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, dimensions + _OVERSAMPLING_DIMS)
    )
    for _ in range(_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product = _gram_product(matrix_df, basis)
    singular_vectors, singular_values, _ = np.linalg.svd(product, full_matrices=False)
    rank = min(
        dimensions, np.count_nonzero(singular_values > 1e-9 * singular_values[0])
    )
    return LatentSpace(np.ascontiguousarray(idf[:, None] * singular_vectors[:, :rank]))


def _gram_product(matrix_df: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` is the sparse matrix stored in ``matrix_df``."""
    broadcast_basis = matrix_df.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        product = np.zeros(broadcast_basis.value.shape)
        for packed_terms, packed_weights in iter_rows(batches):
            term_ids = np.frombuffer(packed_terms, np.int32)
            weights = np.frombuffer(packed_weights, np.float32)
            product[term_ids] += np.outer(
                weights, weights @ broadcast_basis.value[term_ids]
            )
        yield (product.tobytes(),)

    partial_products = transform_batches(
        matrix_df, multiply_partition, "product BINARY"
    ).collect()
    broadcast_basis.destroy()
    return sum(
        (np.frombuffer(row.product).reshape(basis.shape) for row in partial_products),
        np.zeros(basis.shape),
    )
