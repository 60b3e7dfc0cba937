"""Text tokenization, token hashing and counting, and span replacement.

A token is a sequence of characters other than ASCII punctuation, control characters and spaces, with A-Z lowercased.
"""

import re
from collections import Counter
from collections.abc import Collection, Hashable, Iterable, Iterator

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_MAX_COUNTER_KEYS = 400_000


def folded(text: str) -> bytes:
    """Encode the text as UTF-8, lowercasing A-Z and replacing each separator character with a space."""
    return text.encode().translate(_NORMALIZATION_TABLE)


def tokenize(text: str) -> list[bytes]:
    """Split the text into UTF-8 tokens, one per match of ``WORD_PATTERN``, in the same order."""
    return folded(text).split()


def hash_keys(keys: Collection[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each key."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def iter_partial_counts(groups: Iterable[Iterable[Hashable]]) -> Iterator[Counter]:
    """Count keys across all groups, yielding partial counts to bound each task's memory use."""
    counts = Counter()
    for keys in groups:
        counts.update(keys)
        if len(counts) >= _MAX_COUNTER_KEYS:
            yield counts
            counts = Counter()
    if counts:
        yield counts


def replace_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Apply each ``(start, end, replacement)``. Overlapping spans are merged and use the first span's replacement."""
    parts, offset = [], 0
    for start, end, replacement in sorted(
        replacements, key=lambda span: (span[0], -span[1])
    ):
        if start >= offset:
            parts += [text[offset:start], replacement]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]
