"""Blocking keys that similar short texts are guaranteed to share.

A single edit can change every shingle of a short text, so no sketch would match it with its near duplicate. However,
if the longer text may have up to k edits and is split into k + 2 *segments*, two segments appear unchanged in the other
text, at nearly the same positions (based on Li et al., "Pass-Join", 2011). Each key hashes two such segments, because
unrelated texts often share a single one.
"""

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import xxhash

from profitloom.llm.order_minhash import TOLERANCE

# A text is short if the similarity threshold allows at most this many edits: at 0.8, that is fewer than 20 words.
_MAX_SHORT_TEXT_EDITS = 3
# Keyed by word count and similarity. A function wrapped in ``functools.cache`` would not be serialized with the task.
_probe_cache: dict[tuple[int, float], list] = {}


def compute_segment_keys(words: np.ndarray, similarity: float) -> np.ndarray:
    """Return distinct signed 64-bit blocking keys, or no keys for a long text.

    Any two short texts that are similar but not identical share at least one key.
    """
    if (cache_key := (len(words), similarity)) not in _probe_cache:
        _probe_cache[cache_key] = _get_probes(*cache_key)
    keys = {
        xxhash.xxh3_64_digest(prefix + words[positions].tobytes())
        for prefix, positions in _probe_cache[cache_key]
    }
    return np.frombuffer(b"".join(sorted(keys)), np.int64)


def _get_probes(length: int, similarity: float) -> list[tuple[bytes, list[int]]]:
    """Return a key prefix and candidate word positions for each segment pair of a similar text at least this long."""
    return [
        (f"{longer_length} {first_segment} {second_segment} ".encode(), positions)
        for longer_length in range(length, length + _MAX_SHORT_TEXT_EDITS + 1)
        if 0
        < (max_edits := int((1 - similarity) * longer_length + TOLERANCE))
        <= _MAX_SHORT_TEXT_EDITS
        for first_segment, second_segment in combinations(range(max_edits + 2), 2)
        for positions in _places(
            length, longer_length, max_edits, first_segment, second_segment
        )
    ]


def _places(
    length: int,
    longer_length: int,
    max_edits: int,
    first_segment: int,
    second_segment: int,
) -> Iterator[list[int]]:
    """Yield the word positions that two segments of the longer text can occupy in a text of the given length.

    Scanning from the left, the segment count exceeds the edit count first by one and later by two, each time at an
    unchanged segment. Only those two need to match, and their indices bound the edits before, between and after them.
    """

    def get_shifted_range(segment: int, shift: int) -> range:
        return range(
            longer_length * segment // (max_edits + 2) + shift,
            longer_length * (segment + 1) // (max_edits + 2) + shift,
        )

    edits_before = first_segment
    edits_between = second_segment - first_segment - 1
    edits_after = max_edits + 1 - second_segment
    for shift, extra_shift in product(
        range(-edits_before, edits_before + 1), range(-edits_between, edits_between + 1)
    ):
        positions = [
            *get_shifted_range(first_segment, shift),
            *get_shifted_range(second_segment, shift + extra_shift),
        ]
        if abs(longer_length + shift + extra_shift - length) <= edits_after and all(
            0 <= position < length for position in positions
        ):
            yield positions
