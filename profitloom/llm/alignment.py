"""Linear-space alignment algorithms for sequences of hashes."""

import numpy as np

_UNREACHED = np.full(2, -(1 << 40))


def banded_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> int | None:
    """Return the Levenshtein distance between the sequences, or None if it exceeds ``max_distance``.

    Visits only the diagonals within the band, tracking the furthest-reaching cell on each for the current edit count
    (Ukkonen, "Algorithms for approximate string matching", 1985). This is fast for similar sequences.
    """
    target_diagonal = len(second) - len(first)
    if abs(target_diagonal) > max_distance:
        return None
    furthest = np.zeros(1, np.int64)
    for edits in range(max_distance + 1):
        diagonals = np.arange(-edits, edits + 1)
        limit = np.minimum(len(first), len(second) - diagonals)
        furthest = np.minimum(furthest, limit)
        active = np.flatnonzero(furthest < limit)
        for i in active[
            first[furthest[active]] == second[furthest[active] + diagonals[active]]
        ].tolist():
            furthest[i] += _common_prefix_length(
                first[furthest[i] :], second[furthest[i] + i - edits :]
            )
        if abs(target_diagonal) <= edits and furthest[target_diagonal + edits] == len(
            first
        ):
            return edits
        padded = np.concatenate([_UNREACHED, furthest, _UNREACHED])
        furthest = np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2])
    return None


def longest_common_subsequence(first: np.ndarray, second: np.ndarray) -> list[int]:
    """Return the ascending indices in ``first`` of a longest common subsequence (LCS) with ``second``."""
    common_items = set(first.tolist()).intersection(second.tolist())
    first_indices = [i for i, item in enumerate(first.tolist()) if item in common_items]
    second_indices = [
        i for i, item in enumerate(second.tolist()) if item in common_items
    ]
    return [
        first_indices[match]
        for match in _hirschberg_matches(
            first[first_indices], second[second_indices], 0
        )
    ]


def _hirschberg_matches(first: np.ndarray, second: np.ndarray, start: int) -> list[int]:
    """Find LCS indices with Hirschberg's algorithm: halve ``first``, split ``second`` optimally and recurse."""
    prefix_len = _common_prefix_length(first, second)
    suffix_len = _common_prefix_length(
        first[prefix_len:][::-1], second[prefix_len:][::-1]
    )
    end = start + len(first)
    first = first[prefix_len : len(first) - suffix_len]
    second = second[prefix_len : len(second) - suffix_len]
    if len(first) > 1 and len(second):
        mid = len(first) // 2
        split_scores = (
            _lcs_lengths(first[:mid], second)
            + _lcs_lengths(first[mid:][::-1], second[::-1])[::-1]
        )
        split = int(split_scores.argmax())
        inner_matches = _hirschberg_matches(
            first[:mid], second[:split], start + prefix_len
        )
        inner_matches += _hirschberg_matches(
            first[mid:], second[split:], start + prefix_len + mid
        )
    else:
        inner_matches = (
            [start + prefix_len] if len(first) and first[0] in second else []
        )
    return [
        *range(start, start + prefix_len),
        *inner_matches,
        *range(end - suffix_len, end),
    ]


def _lcs_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``first`` and each prefix of ``second``."""
    row = np.zeros(len(second) + 1, np.int32)
    for item in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (second == item))
        )
    return row


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    start = 0
    block_size = 256
    while start < length:
        end = min(start + block_size, length)
        mismatches = first[start:end] != second[start:end]
        if mismatches[offset := int(mismatches.argmax())]:
            return start + offset
        start, block_size = end, 4 * block_size
    return length
