"""Deduplicate lines across documents, using Bloom filters to keep unique lines out of the shuffle."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from profitloom.functions.sql import evaluate_once, named_columns
from profitloom.llm.bloom import BloomFilter
from profitloom.llm.rows import select_texts
from profitloom.llm.tasks import iter_rows, split_batches, transform_batches
from profitloom.llm.words import hash_keys
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    newest_first: bool = False,
) -> DataFrame:
    """Remove lines that are repeated across documents from all but the first document that contains them.

    Lines are split on ``\\n``. The deduplication key is the line with surrounding ASCII whitespace stripped and A-Z
    lowercased. The first pass adds the key hashes to seen-once and seen-twice Bloom filters. The second pass shuffles
    only the keys in the seen-twice filter, to count them by exact text and find the first document for each.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        min_length: Minimum key length in code points. Shorter lines are always kept.
        min_documents: Minimum number of distinct document ids for a key to count as repeated.
        newest_first: Whether to keep the line in the document with the largest id instead of the smallest.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining lines), ``n_lines`` and ``n_dropped``.

    Null or empty text counts as one empty line, and there is no limit on text or line length. Rows with the same id,
    including duplicate rows, are treated as one document. Rows with a null id also form one document, which sorts last.
    Other columns are ignored, and empty input returns no rows.
    """
    texts_df = select_texts(docs)
    candidates_df = stage(
        _find_candidate_duplicates(texts_df, min_length, seen_twice=min_documents > 1)
    )
    first_doc_expr = "max(doc_id)" if newest_first else "min(doc_id)"
    doc_counts_df = (
        candidates_df.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(*named_columns(holders="count(*)", owner=first_doc_expr))
    )
    duplicates_df = join_lookup(
        candidates_df, doc_counts_df.filter(f"holders >= {min_documents}"), ["key"]
    )
    lines_to_drop_df = duplicates_df.filter("NOT doc_id <=> owner").select(
        "row_key", *named_columns(place="explode(places)")
    )
    drop_positions_df = lines_to_drop_df.groupBy("row_key").agg(
        *named_columns(dropped="collect_set(place)")
    )

    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), place -> lines[place])"
    with_lines_df = join_lookup(
        texts_df, drop_positions_df, ["row_key"], "left"
    ).select("*", evaluate_once(lines=r"split(text, '\n')"))
    return with_lines_df.select(
        "doc_id",
        *named_columns(
            text=rf"IF(dropped IS NULL, text, array_join({remaining_lines_expr}, '\n'))",
            n_lines="bigint(size(lines))",
            n_dropped="bigint(ifnull(array_size(dropped), 0))",
        ),
    )


def _get_line_positions_by_key(text: str, min_length: int) -> dict[bytes, list[int]]:
    positions_by_key = defaultdict(list)
    for position, line in enumerate(text.encode().lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_length or len(key.decode()) >= min_length:
            positions_by_key[key].append(position)
    return positions_by_key


def _find_candidate_duplicates(
    texts_df: DataFrame, min_length: int, seen_twice: bool
) -> DataFrame:
    def hash_line_keys(batch: pa.RecordBatch) -> np.ndarray:
        return hash_keys(
            [
                key
                for text in batch["text"].to_pylist()
                for key in _get_line_positions_by_key(text, min_length)
            ]
        )

    num_lines = texts_df.selectExpr(
        r"sum(octet_length(text) - octet_length(replace(text, '\n')) + 1)"
    ).first()[0]
    bloom_filter = BloomFilter.of(
        texts_df.select("text"), hash_line_keys, num_lines or 0, seen_twice
    )

    def filter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches):
            keyed_lines = [
                (key, row_key, doc_id, positions)
                for row_key, doc_id, text in iter_rows([batch])
                for key, positions in _get_line_positions_by_key(
                    text, min_length
                ).items()
            ]
            yield from compress(
                keyed_lines,
                bloom_filter.might_contain(
                    hash_keys([line[0] for line in keyed_lines])
                ),
            )

    return transform_batches(
        texts_df,
        filter_candidates,
        "key BINARY, row_key BINARY, doc_id BIGINT, places ARRAY<INT>",
    )
