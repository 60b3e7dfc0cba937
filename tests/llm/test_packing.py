"""Tests for tokenisation and sequence packing."""

import random
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from profitloom.llm.packing import first_fit, pack_documents, assemble_sequences
from profitloom.llm.queries import tokenizer_file
from profitloom.llm.tokens import TextEncoder
from profitloom.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import sort_rows

WHITE_SPACE = [*" \n\t\r\xa0\x85　\x1c", "  ", "\n\n"]
EDGE_CASE_FRAGMENTS = [
    *WHITE_SPACE,
    *".,!?'\"<>|-_09aZé×\x00😀字",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(file_name):
    tokenizer_json = Path(tokenizer_file()).with_name(file_name).read_text("utf-8")
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(5000)
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [
        ids.tolist() for ids in TextEncoder(tokenizer_json, end_id=1).encode(texts)
    ] == expected


@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            bin_index for bin_index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 20) == expected


def test_packing_round_trips_token_ids_and_follows_first_fit_decreasing(spark):
    rows = (
        EDGE_CASE_ROWS
        + [(doc_id, generate_text(doc_id, doc_id % 97)) for doc_id in range(100, 900)]
        + [(10, "again")] * 50
    )
    docs = make_documents(spark, rows)
    packed = stage(
        pack_documents(
            docs, tokenizer_file(), 1, sequence_length=256, group_bytes=200_000
        )
    )
    chunks = packed.orderBy("sequence_id", "offset").collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }

    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    actual = [
        (
            chunk.doc_id,
            chunk.start,
            chunk.doc_tokens,
            sequences[chunk.sequence_id][chunk.offset :][: chunk.length],
        )
        for chunk in chunks
    ]
    assert sort_rows(actual) == sort_rows(expected)

    for sequence_id, group in groupby(chunks, key=lambda chunk: chunk.sequence_id):
        offsets, lengths = zip(*((chunk.offset, chunk.length) for chunk in group))
        assert [*offsets, len(sequences[sequence_id])] == list(
            accumulate(lengths, initial=0)
        )
    assert max(map(len, sequences.values())) == 256
    for _, group in groupby(chunks, key=lambda chunk: chunk.sequence_id >> 32):
        longest_first = sorted(group, key=lambda chunk: -chunk.length)
        placements = [
            (chunk.sequence_id % (1 << 32), chunk.offset) for chunk in longest_first
        ]
        assert placements == first_fit([chunk.length for chunk in longest_first], 256)
    assert len({chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id == 10}) > 3


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents(spark, []), tokenizer_file(), 1).count() == 0
