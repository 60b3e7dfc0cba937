"""Find benchmark questions and answers in a corpus with an Aho-Corasick automaton."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, pairwise, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from profitloom.functions.sql import named_columns, total
from profitloom.llm.automaton import UNKNOWN, Automaton
from profitloom.llm.rows import select_typed_columns, select_texts, filter_by_text
from profitloom.llm.tasks import iter_rows, make_text_udf, transform_rows
from profitloom.llm.words import WORD_PATTERN, tokenize
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage

_OVERLAP_SCHEMA = """n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>,
    spans ARRAY<STRUCT<first_word: BIGINT, last_word: BIGINT, start: BIGINT, end: BIGINT>>"""

_MAX_WINDOWS = 2_000_000

Span = tuple[int, int, int, int]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    max_windows: int = _MAX_WINDOWS,
) -> DataFrame:
    """Find where each document matches ``window_size`` consecutive words of a benchmark item, or all of a shorter item.

    All windows are compiled into one automaton over token ids, which scans each text once, ignoring case and ASCII
    punctuation. Windows are counted before they are broadcast, and a benchmark with more than about ``max_windows`` is
    scanned for in multiple passes, with the same result.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        benchmark: Rows with ``item_id`` and ``text``. A question and its answer may be two rows with the same id.
        window_size: Number of words per window.
        max_windows: Maximum number of windows per automaton. Each takes up to 180 bytes in every Python worker.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any matched window),
    ``item_ids`` (as sorted strings) and ``spans``. Each span is a run of matched words, given as 0-based ``first_word``
    and ``last_word`` indices and as ``start`` and ``end`` code point offsets in the original text, end exclusive.

    A null or empty document or item text has no words, and long texts are never truncated. A window shared by several
    items reports all their ids; an item with a null id still matches but is omitted from ``item_ids``. Duplicate items
    count once, and duplicate documents each get a row. ``doc_id`` may be null. Other columns are ignored. Empty
    ``docs`` returns no rows, and an empty ``benchmark`` produces no matches.
    """
    texts_df = select_texts(docs)
    first_pass, *other_passes = (
        texts_df.select("row_key", "doc_id", scan(texts_df.text).alias("found")).select(
            "row_key", "doc_id", "found.*"
        )
        for scan in _build_scanners(benchmark, window_size, max_windows)
    )
    return (
        _merge_scan_passes(first_pass, other_passes)
        if other_passes
        else first_pass.drop("row_key")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    max_windows: int = _MAX_WINDOWS,
) -> DataFrame:
    """Return the rows for which ``find_overlaps`` finds no match, unchanged."""
    scanners = _build_scanners(benchmark, window_size, max_windows)
    return filter_by_text(
        docs, *(lambda text, scan=scan: scan(text).n_hit == 0 for scan in scanners)
    )


class _Windows(NamedTuple):
    """An automaton over benchmark windows. ``owners`` holds sorted ``node << 32 | item_index`` values per window."""

    vocabulary: dict[bytes, int]
    automaton: Automaton
    owners: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(
        cls, passages: Iterable[tuple[str | None, bytes]], window_size: int
    ) -> "_Windows":
        vocabulary = {}
        item_ids = []
        encoded_passages = [np.zeros(0, np.int32)]
        for item_id, words in passages:
            item_ids.append(item_id)
            token_ids = [
                vocabulary.setdefault(word, len(vocabulary)) for word in words.split()
            ]
            encoded_passages.append(np.array(token_ids, np.int32))
        offsets = np.cumsum(list(map(len, encoded_passages)))
        item_indices = np.repeat(np.arange(len(item_ids)), np.diff(offsets))
        lengths = np.minimum(np.diff(offsets), window_size)[item_indices]
        starts = np.flatnonzero(
            np.arange(len(item_indices)) + lengths <= offsets[item_indices + 1]
        )
        automaton, nodes = Automaton.of(
            np.concatenate(encoded_passages), starts, lengths[starts]
        )
        return cls(
            vocabulary,
            automaton,
            np.unique(nodes << 32 | item_indices[starts]),
            item_ids,
        )

    def overlaps(self, batch: list[str]) -> Iterator[tuple]:
        encoded_texts = [
            np.fromiter(
                chain(
                    map(self.vocabulary.get, tokenize(text), repeat(UNKNOWN)), [UNKNOWN]
                ),
                np.int32,
            )
            for text in batch
        ]
        positions, nodes = self.automaton.matches(np.concatenate(encoded_texts))
        order = np.argsort(positions)
        starts = np.cumsum([0, *map(len, encoded_texts)])
        hit_ranges = pairwise(np.searchsorted(positions[order], starts))
        for text, token_ids, start, (low, high) in zip(
            batch, encoded_texts, starts, hit_ranges
        ):
            hits = order[low:high]
            yield (
                self._overlap(text, positions[hits] - start, nodes[hits])
                if len(hits)
                else (len(token_ids) - 1, 0, [], [])
            )

    def _overlap(
        self, text: str, end_positions: np.ndarray, nodes: np.ndarray
    ) -> tuple:
        word_spans = [match.span() for match in WORD_PATTERN.finditer(text)]
        word_ranges = zip(
            (end_positions + 1 - self.automaton.depths[nodes]).tolist(),
            end_positions.tolist(),
        )
        spans = [
            (first, last, word_spans[first][0], word_spans[last][1])
            for first, last in word_ranges
        ]
        matched_nodes = np.unique(nodes).astype(np.int64)
        owner_slices = (
            self.owners[low:high]
            for low, high in np.searchsorted(
                self.owners, [matched_nodes << 32, matched_nodes + 1 << 32]
            ).T
        )
        item_indices = set(
            chain.from_iterable(
                (owners & 0xFFFFFFFF).tolist() for owners in owner_slices
            )
        )
        return _summarize_overlaps(
            len(word_spans),
            {self.item_ids[index] for index in item_indices} - {None},
            spans,
        )


def _build_scanners(
    benchmark: DataFrame, window_size: int, max_windows: int
) -> list[Callable[[Column], Column]]:
    def split_into_passages(item_id: str | None, text: str | None) -> Iterator[tuple]:
        """Split a long item into overlapping passages, so that any benchmark can be partitioned across passes."""
        if words := tokenize(text or ""):
            num_windows = max(len(words) - window_size, 0) + 1
            step = math.ceil(max_windows / 100)
            for start in range(0, num_windows, step):
                yield item_id, b" ".join(
                    words[start : start + step + window_size - 1]
                ), min(step, num_windows - start)

    items = select_typed_columns(benchmark, item_id="STRING", text="STRING")
    passages = stage(
        transform_rows(
            items, split_into_passages, "item_id STRING, words BINARY, windows BIGINT"
        ).distinct()
    )
    num_passes = max(
        math.ceil(passages.selectExpr(total("windows")).first()[0] / max_windows), 1
    )
    shards = (
        passages.filter(f"pmod(xxhash64(words, item_id), {num_passes}) = {shard_id}")
        for shard_id in range(num_passes)
    )
    return [_build_scanner(shard.drop("windows"), window_size) for shard in shards]


def _build_scanner(passages: DataFrame, window_size: int) -> Callable[[Column], Column]:
    windows = _Windows.of(iter_rows(passages.toArrow().to_batches()), window_size)
    # Broadcast plain tuples so that executors can deserialize them without this library installed.
    broadcast_windows = passages.sparkSession.sparkContext.broadcast(
        tuple(windows._replace(automaton=tuple(windows.automaton)))
    )

    def scan(batch: list[str]) -> Iterator[tuple]:
        vocabulary, automaton_arrays, *item_fields = broadcast_windows.value
        return _Windows(
            vocabulary, Automaton(*automaton_arrays), *item_fields
        ).overlaps(batch)

    return make_text_udf(scan, _OVERLAP_SCHEMA)


def _summarize_overlaps(
    n_words: int, item_ids: Iterable[str], spans: Iterable[Span]
) -> tuple:
    merged_spans: list[Span] = []
    for first, last, start, end in sorted(spans):
        if merged_spans and first <= merged_spans[-1][1] + 1:
            first, prev_last, start, prev_end = merged_spans.pop()
            last, end = max(last, prev_last), max(end, prev_end)
        merged_spans.append((first, last, start, end))
    return (
        n_words,
        sum(last - first + 1 for first, last, *_ in merged_spans),
        sorted(set(item_ids)),
        merged_spans,
    )


def _merge_scan_passes(
    first_pass: DataFrame, other_passes: list[DataFrame]
) -> DataFrame:
    """Merge the matches from the other passes into the rows of the first pass."""

    def merge_overlaps(
        doc_id: int | None, n_words: int, item_ids: list[str], spans: list[dict]
    ) -> Iterator[tuple]:
        yield doc_id, *_summarize_overlaps(
            n_words, item_ids, (tuple(span.values()) for span in spans)
        )

    grouped_hits = (
        reduce(DataFrame.unionByName, map(stage, other_passes))
        .filter("n_hit > 0")
        .groupBy("row_key")
    )
    extra_hits = grouped_hits.agg(
        *named_columns(
            more_items="flatten(collect_set(item_ids))",
            more_spans="flatten(collect_set(spans))",
        )
    )
    combined_df = join_lookup(first_pass, extra_hits, ["row_key"], "left").selectExpr(
        "doc_id",
        "n_words",
        "item_ids || ifnull(more_items, array()) AS a",
        "spans || ifnull(more_spans, array()) AS b",
    )
    return transform_rows(
        combined_df, merge_overlaps, f"doc_id BIGINT, {_OVERLAP_SCHEMA}"
    )
