"""Batch encoding of texts to token ids.

A byte-level BPE tokenizer never merges across pre-tokenizer word boundaries, and words repeat heavily in a corpus.
Texts are therefore split at guaranteed boundaries, and only the distinct fragments are tokenized.
"""

import codecs
import json
import string
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_END_MARKER = b"\xff"
_MAX_REMEMBERED = 200_000
_MAX_REMEMBERED_BYTES = 64

# Class of the character a byte encodes or starts. Classes >= _VISIBLE are never whitespace; >= _ASCII are single-byte.
_UNKNOWN, _SPACE, _NEWLINE, _VISIBLE, _ASCII, _STOP, _LETTER = range(7)
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Encodes texts to the same ids as ``tokenizers`` without special tokens, followed by an end-of-document id.

    Args:
        tokenizer_json: The contents of a ``tokenizers`` JSON file.
        end_id: The token id appended to every document.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._typecode = (
            "H" if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "I"
        )
        self.dtype = np.dtype(self._typecode)
        self._end = array(self._typecode, [end_id]).tobytes()
        self._remembered = {}
        self._alphabet = _build_byte_alphabet()
        added_tokens = list(self._tokenizer.get_added_tokens_decoder().values())
        self._kinds = _build_byte_class_table(
            unknown=[token.content.encode()[0] for token in added_tokens]
        )
        self._by_fragment = _has_plain_byte_level_pretokenizer(
            self._tokenizer
        ) and not any(
            token.lstrip
            or token.rstrip
            or token.content.isalpha()
            or self._boundaries(token.content.encode()).any()
            for token in added_tokens
        )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text as an array of type ``dtype``."""
        if not texts:
            return []
        data = _END_MARKER.join(map(str.encode, texts)) + _END_MARKER
        text_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == _END_MARKER[0])
        is_boundary = (
            self._boundaries(data)
            if self._by_fragment
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[0] = is_boundary[text_ends] = is_boundary[text_ends + 1] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()

        get_cached = self._remembered.get
        distinct_fragments = fragments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [
                get_cached(fragment) or self._ids(fragment)
                for fragment in distinct_fragments
            ],
            pa.large_binary(),
        )
        _, id_offsets, ids = encoded.take(fragments.indices).buffers()
        id_ends = (
            np.frombuffer(id_offsets, np.int64)[np.searchsorted(offsets, text_ends + 1)]
            // self.dtype.itemsize
        )
        return np.split(np.frombuffer(ids, self.dtype, id_ends[-1]), id_ends[:-1])

    def _boundaries(self, data: bytes) -> np.ndarray:
        """Return a mask of the byte offsets where the tokenizer is guaranteed to split, regardless of what follows."""
        byte_classes = np.pad(np.frombuffer(data.translate(self._kinds), np.uint8), 2)
        prev2 = byte_classes[:-3]
        prev1 = byte_classes[1:-2]
        next1 = byte_classes[2:-1]
        next2 = byte_classes[3:]
        is_boundary = (next1 == _SPACE) & (next2 >= _VISIBLE)
        is_boundary |= (prev1 == _LETTER) & (next1 == _STOP)
        is_boundary |= (prev1 >= _ASCII) & (next1 == _NEWLINE)
        is_boundary |= (prev2 >= _ASCII) & (prev1 == _NEWLINE) & (next1 >= _VISIBLE)
        return is_boundary

    def _ids(self, fragment: bytes) -> bytes:
        if fragment == _END_MARKER:
            return self._end
        text = fragment.decode()
        if self._by_fragment and text.removeprefix(" ").isalpha():
            byte_level_text, _ = codecs.charmap_decode(
                fragment, "strict", self._alphabet
            )
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = array(self._typecode, ids).tobytes()
        if (
            len(self._remembered) < _MAX_REMEMBERED
            and len(fragment) <= _MAX_REMEMBERED_BYTES
        ):
            self._remembered[fragment] = packed
        return packed


def _has_plain_byte_level_pretokenizer(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    return (
        config["type"] == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
    )


def _build_byte_class_table(unknown: Sequence[int]) -> bytes:
    byte_classes = np.full(256, _UNKNOWN, np.uint8)
    byte_classes[0x21:0x7F], byte_classes[0xC2:0xF5] = _ASCII, _VISIBLE
    byte_classes[ord(" ")], byte_classes[ord("\n")] = _SPACE, _NEWLINE
    byte_classes[list(b".,;:!?")] = _STOP
    byte_classes[list(string.ascii_letters.encode())] = _LETTER
    byte_classes[[*_WHITESPACE_LEAD_BYTES, *unknown]] = _UNKNOWN
    return byte_classes.tobytes()


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    )
