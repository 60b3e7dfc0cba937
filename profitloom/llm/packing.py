"""Pack tokenised documents into training sequences using first-fit decreasing bin packing."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns
from profitloom.llm.rows import select_texts
from profitloom.llm.tasks import split_batches, transform_batches
from profitloom.llm.tokens import TextEncoder

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most ``sequence_length`` tokens.

    A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into groups, whose
    number scales with the corpus, and each group is packed independently. Hashing keeps task retries deterministic.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        tokenizer_file: Path to a ``tokenizers`` JSON file. It is read only on the driver.
        end_id: End-of-document token id, appended to every document.
        sequence_length: Maximum number of tokens per sequence.
        group_bytes: Average text size per group, in bytes. Larger groups need slightly less padding.
        seed: Seed for the group assignment hash.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` (in the sequence, contiguous from 0).

    A null or empty text yields only ``end_id``, and a very long one yields many pieces. Every row is packed as a
    separate document, including duplicates and rows with a null id. Ties on piece length are broken by id and start.
    Other columns are ignored, and empty input returns no rows.
    """
    rows = select_texts(docs).select("doc_id", "text")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    id_dtype = TextEncoder(tokenizer_json, end_id).dtype
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    num_groups = math.ceil(
        (rows.selectExpr("sum(octet_length(text) + 1)").first()[0] or 1) / group_bytes
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = TextEncoder(tokenizer_broadcast.value, end_id)
        occurrences = Counter()
        for batch in split_batches(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())
            ):
                # Salt duplicate rows with their occurrence number to spread them across groups.
                occurrences[doc_key := (doc_id, xxhash.xxh3_64_intdigest(ids))] += 1
                for start in range(0, len(ids), sequence_length):
                    piece = ids[start : start + sequence_length]
                    yield doc_id, start, len(piece), len(
                        ids
                    ), piece.tobytes(), occurrences[doc_key]

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
        ]
        pieces = group.sort_by([("length", "descending"), *tie_breakers])
        bins, offsets = np.array(
            first_fit(pieces["length"].to_pylist(), sequence_length), np.int64
        ).T
        ids = [
            np.frombuffer(piece, id_dtype).astype("<u4").tobytes()
            for piece in pieces["ids"].to_pylist()
        ]
        packed_cols = {
            "ids": ids,
            "sequence_id": (group["group"][0].as_py() << 32) + bins,
            "offset": offsets,
        }
        return pa.table(
            {name: pieces[name] for name in ("doc_id", "start", "length", "doc_tokens")}
            | packed_cols
        )

    group_col = named_columns(
        group=f"pmod(xxhash64({seed}, doc_id, start, ids, copy), {num_groups})"
    )
    assigned_pieces = (
        transform_batches(rows, tokenize_and_split, f"{_PIECE_SCHEMA}, copy BIGINT")
        .select("*", *group_col)
        .drop("copy")
    )
    return assigned_pieces.groupBy("group").applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id BIGINT, offset BIGINT"
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item to the first bin with enough free space and return its ``(bin, offset)``.

    Bins are the leaves of a tournament tree whose nodes store the maximum free space in their subtree, so both finding
    and updating a bin take logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Merge ``pack_documents`` pieces into one row per ``sequence_id``, with ``ids``, ``length`` and ``offsets``."""
    sequences = pieces.groupBy("sequence_id").agg(
        *named_columns(
            pieces="sort_array(collect_list(struct(offset, ids)))", length="sum(length)"
        )
    )
    concat_ids_sql = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))"
    return sequences.select(
        "sequence_id",
        *named_columns(ids=concat_ids_sql, length="length", offsets="pieces.offset"),
    )
