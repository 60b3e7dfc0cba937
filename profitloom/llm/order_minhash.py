"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019) over word shingles."""

from dataclasses import dataclass

import numpy as np

from profitloom.llm.alignment import banded_edit_distance
from profitloom.llm.words import hash_keys

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MAX_CELLS = 1 << 22

# The low bits of a key hold one digit per additional sample. They are not part of the bucket id.
DIGITS, DIGIT_BITS = 5, 4
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate threshold and the LSH sketch used to generate candidate pairs.

    Attributes:
        similarity: Minimum edit similarity: 1 - word edit distance / word count of the longer text.
        shingle_words: Number of words per shingle.
        samples: Number of minimum-hash shingles that define a bucket, along with their order in the text.
        tables: Number of hash tables, each giving a text one bucket. With the defaults, two texts share a bucket with
            probability 99.9% if 10% of their words are replaced at random, 98% at 15%, and 85% at the threshold.
            Adjacent edits affect fewer shingles, so their recall is higher.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    samples: int = 2
    tables: int = 48

    def keys(self, words: np.ndarray) -> np.ndarray:
        """Return the text's signed 64-bit key for each hash table: the bucket id followed by ``DIGITS`` digits.

        Each digit encodes the next smallest shingle and its position in the text relative to the preceding samples.
        """
        shingles = _hash_shingle_occurrences(words, self.shingle_words)
        seeds = _splitmix64(np.arange(1, self.tables + 1, dtype=np.uint64))
        chunk_size = max(_MAX_CELLS // len(shingles), 1)
        chunks = [
            self._smallest(shingles, seeds[start : start + chunk_size])
            for start in range(0, self.tables, chunk_size)
        ]
        positions = np.hstack(chunks)
        relative_ranks = (
            np.tril(positions.T[:, :, None] > positions.T[:, None, :])
            .sum(axis=2, dtype=np.uint64)
            .T
        )
        sample_hashes = (shingles[positions] >> 8) + relative_ranks
        keys = seeds
        for sample in sample_hashes[: self.samples]:
            keys = _splitmix64(keys + sample)
        for sample in sample_hashes[self.samples :]:
            keys = keys << DIGIT_BITS | sample % (1 << DIGIT_BITS)
        return keys.view(np.int64)

    def are_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two word sequences meet the edit similarity threshold.

        An edit changes at most two bigrams, so alignment is skipped for texts that share too few bigrams.
        """
        max_length = max(len(first), len(second))
        band = int((1 - self.similarity) * max_length + TOLERANCE)
        shared_bigrams = np.intersect1d(
            _hash_shingle_occurrences(first, 2),
            _hash_shingle_occurrences(second, 2),
            assume_unique=True,
        )
        return (
            len(shared_bigrams) >= max_length - 1 - 2 * band
            and banded_edit_distance(first, second, band) is not None
        )

    def _smallest(self, shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return the positions of the smallest shingles under each seed's permutation, one column per seed."""
        ranks = (seeds.astype(np.uint32) | 1)[:, None] * shingles.astype(np.uint32)
        table_indices = np.arange(len(seeds))
        positions = np.empty((self.samples + DIGITS, len(seeds)), np.intp)
        for min_positions in positions:
            ranks.argmin(axis=1, out=min_positions)
            ranks[table_indices, min_positions] = 0xFFFFFFFF
        return positions


def split_words(text: str) -> list[bytes]:
    """Lowercase the text and split it on ASCII whitespace, keeping punctuation."""
    return text.lower().encode().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Hash each word to 32 bits, producing the sequence used for sketching and alignment."""
    return hash_keys(words).astype(np.uint32)


def _hash_shingle_occurrences(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle together with its occurrence index. A text shorter than ``width`` is a single shingle."""
    width = min(width, len(words))
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for shift in range(width):
        hashes = hashes * _GOLDEN_GAMMA + words[shift : shift + len(hashes)]
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    occurrences = np.empty(len(hashes), np.uint64)
    occurrences[order] = np.arange(len(hashes)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    return _splitmix64(hashes * _GOLDEN_GAMMA + occurrences)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
