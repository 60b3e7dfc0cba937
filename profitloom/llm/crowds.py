"""Link the similar texts within a tile without aligning every pair.

An edit changes at most ``n`` word n-grams, so similar texts share a known minimum number of n-grams, at nearly the same
positions. Their unedited words also stay in order. The candidate filters here rely only on these properties, so they
have no false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from profitloom.llm.order_minhash import TOLERANCE, OrderMinHash

_NUM_ZONES = 30
_SLOT_BITS = 15
_TEXT_BATCH_SIZE = 128
# Longer texts skip the LCS filter and go straight to alignment, which uses linear memory.
_MAX_BITS = 8192
# Indexed by zone and maximum shift: a bitmask of all zones within that distance.
_NEARBY_ZONE_MASKS = np.array(
    [
        [
            (1 << min(zone + shift + 1, _NUM_ZONES)) - (1 << max(zone - shift, 0))
            for shift in range(_NUM_ZONES + 1)
        ]
        for zone in range(_NUM_ZONES)
    ],
    np.uint32,
)


def find_spanning_edges(
    texts: Sequence[np.ndarray],
    cluster_ids: Sequence[int],
    sides: Sequence[int],
    minhash: OrderMinHash,
    other_tile_keys: np.ndarray | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield enough index pairs of similar texts to connect all clusters with similar texts on different ``sides``.

    Pairs whose rows in ``other_tile_keys`` match in any column are skipped, because another tile handles them.
    """
    cluster_ids = np.array(cluster_ids)
    sides = np.array(sides)
    lengths = np.array([len(text) for text in texts])
    indices = np.arange(len(texts))
    for n in (2, 1, 3):
        shared_counts = _count_cross_cluster_ngrams(
            [_hash_ngrams(texts[i], n) for i in indices], cluster_ids[indices]
        )
        indices = indices[
            shared_counts >= _min_shared_ngrams(lengths[indices], n, minhash)
        ]
        if len(indices) < 2:
            return

    slots_and_zones = {
        n: {i: _get_slots_and_zones(texts[i], n) for i in indices} for n in (1, 3)
    }
    for start in range(0, len(indices), _TEXT_BATCH_SIZE):
        batch = indices[start : start + _TEXT_BATCH_SIZE]
        zone_tables = {
            n: _build_zone_table([ngrams[j] for j in batch])
            for n, ngrams in slots_and_zones.items()
        }
        for i in indices[start + 1 :]:
            max_lengths = np.maximum(lengths[batch], lengths[i])
            length_diffs = abs(lengths[batch] - lengths[i])
            max_edits = ((1 - minhash.similarity) * max_lengths + TOLERANCE).astype(int)
            is_candidate = (
                (batch < i)
                & (cluster_ids[batch] != cluster_ids[i])
                & (sides[batch] != sides[i])
            )
            is_candidate &= length_diffs <= max_edits
            if other_tile_keys is not None:
                is_candidate[is_candidate] = (
                    other_tile_keys[batch[is_candidate]] != other_tile_keys[i]
                ).all(axis=1)
            # Only deletions from the longer text shift a word; each beyond the length difference needs an insertion too.
            max_shifts = -(
                (max_edits + length_diffs)
                // 2
                * _NUM_ZONES
                // -np.maximum(max_lengths, 1)
            )
            for n, table in zone_tables.items():
                if is_candidate.any():
                    slots, zones = slots_and_zones[n][i]
                    matches = (
                        table[slots].compress(is_candidate, axis=1)
                        & _NEARBY_ZONE_MASKS.take(max_shifts[is_candidate], axis=1)[
                            zones
                        ]
                    )
                    is_candidate[is_candidate] = np.count_nonzero(
                        matches, axis=0
                    ) >= _min_shared_ngrams(max_lengths[is_candidate], n, minhash)
            bitmasks = (
                _build_position_bitmasks(texts[i])
                if is_candidate.any() and lengths[i] <= _MAX_BITS
                else None
            )
            for j, min_lcs_length in zip(
                batch[is_candidate], (max_lengths - max_edits)[is_candidate]
            ):
                if cluster_ids[j] == cluster_ids[i] or (
                    bitmasks
                    and _bit_parallel_lcs_length(bitmasks, texts[j]) < min_lcs_length
                ):
                    continue
                if minhash.are_similar(texts[i], texts[j]):
                    cluster_ids[cluster_ids == cluster_ids[i]] = cluster_ids[j]
                    yield i, j


def _min_shared_ngrams(
    lengths: np.ndarray, n: int, minhash: OrderMinHash
) -> np.ndarray:
    """Return a lower bound on the n-grams two similar texts share if the longer has at least the given length."""
    return (
        lengths - (n - 1) - n * ((1 - minhash.similarity) * lengths + TOLERANCE) - 0.5
    )


def _hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    hashes = np.zeros(max(len(words) - n + 1, 0), np.uint32)
    for offset in range(n):
        hashes = (hashes + words[offset : offset + len(hashes)]) * np.uint32(0x9E3779B1)
    return hashes


def _count_cross_cluster_ngrams(
    ngrams: list[np.ndarray], cluster_ids: np.ndarray
) -> np.ndarray:
    """Count the n-grams of each text that also occur in a text from another cluster."""
    hashes = np.concatenate(ngrams)
    order = np.argsort(hashes)
    hashes = hashes[order]
    text_indices = np.repeat(np.arange(len(ngrams)), [len(text) for text in ngrams])[
        order
    ]
    run_ids = np.cumsum(hashes != np.roll(hashes, 1))
    ngram_clusters = cluster_ids[text_indices]
    is_shared = np.zeros(len(run_ids) + 1, bool)
    is_shared[
        run_ids[1:][
            (run_ids[1:] == run_ids[:-1]) & (ngram_clusters[1:] != ngram_clusters[:-1])
        ]
    ] = True
    return np.bincount(text_indices[is_shared[run_ids]], minlength=len(ngrams))


def _get_slots_and_zones(words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash table slot and the zone (relative position bucket) in which it starts."""
    slots = _hash_ngrams(words, n) >> 32 - _SLOT_BITS
    return slots, (np.arange(len(slots)) * _NUM_ZONES // max(len(words), 1)).astype(
        np.uint32
    )


def _build_zone_table(
    slots_and_zones: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Build a (slot, text) table of bitmasks marking the zones where the text has an n-gram in that slot."""
    table = np.zeros((1 << _SLOT_BITS, len(slots_and_zones)), np.uint32)
    for column, (slots, zones) in enumerate(slots_and_zones):
        np.bitwise_or.at(table[:, column], slots, np.uint32(1) << zones)
    return table


def _build_position_bitmasks(words: np.ndarray) -> dict[int, int]:
    """Map each word to a bitmask of the positions where it occurs."""
    bitmasks = {}
    for position, word in enumerate(words.tolist()):
        bitmasks[word] = bitmasks.get(word, 0) | 1 << position
    return bitmasks


def _bit_parallel_lcs_length(bitmasks: dict[int, int], other_words: np.ndarray) -> int:
    """Return the length of the longest common subsequence, computed one DP row at a time (Allison and Dix, 1986)."""
    row = 0
    for match_mask in filter(None, map(bitmasks.get, other_words.tolist())):
        combined = row | match_mask
        row = combined & (combined ^ combined - (row << 1 | 1))
    return row.bit_count()
