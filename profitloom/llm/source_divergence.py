"""Vocabulary divergence between sources of the same language.

The divergence is a chi-square sum over all terms, in integer arithmetic. A term's contribution depends only on its
counts in the two sources, so there is no need to iterate over the terms for every source pair. It is enough to know how
many terms have each pair of counts, which is computed by AND and popcount on one term bitset per count.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns, total
from profitloom.llm.rows import select_typed_columns
from profitloom.llm.tasks import iter_rows, transform_batches
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage

SCALE = 1_000_000_000

_GROUP_KEY = ("lang", "source")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
_MAX_COUNTER_KEYS = 500_000
# Each bitset covers one block of term ids. Each kernel call processes one strip of blocks for two tiles of sources.
_BLOCK_WORDS = 8
_STRIP_BLOCKS = 8
_TILE_SOURCES = 32


def audit_sources(
    docs: DataFrame, min_documents: int = 3, smoothing: int = 1, top_terms: int = 200
) -> DataFrame:
    """For each language and source, rank the other sources by divergence and rank the source's overused terms.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the V
    terms that occur in at least ``min_documents`` of its documents. For each source, and for the language as a whole,
    a term's smoothed frequency is ``p = 1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``, where N is the
    total count of vocabulary terms. Against a reference frequency q, the term contributes ``floor((p - q)^2 / q)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. When ``part`` is ``pair``, the item is
    another source and the value is the sum over the vocabulary. When it is ``term``, the item is one of the
    ``top_terms`` terms that are more frequent in the source than in its language overall.

    A null text, language or source is treated as an empty string, and sources without terms are still included. Texts
    are not truncated, and duplicate rows are each counted. Ties are broken by item. Other columns are ignored, and
    empty input returns no rows.
    """
    df = select_typed_columns(
        docs, lang="STRING", source="STRING", text="STRING"
    ).fillna("")
    terms = stage(_build_vocabulary(df, min_documents))
    group_stats = stage(_compute_group_stats(df, terms, smoothing))
    pairs = _rank_values(
        _compute_pairwise_divergences(
            build_count_bitmaps(_assign_term_ids(terms)), group_stats, smoothing
        ),
        "pair",
    )
    overused = _rank_values(
        _score_overused_terms(terms, group_stats, smoothing), "term"
    ).filter(f"rank <= {top_terms}")
    return pairs.union(overused)


def _build_vocabulary(df: DataFrame, min_documents: int) -> DataFrame:
    """Return the vocabulary terms with their per-source counts (``uses``), partition id and position within it."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for counters in _count_terms_by_group(iter_rows(batches)):
            for group, (term_counts, doc_counts) in counters.items():
                yield *group, list(term_counts), list(term_counts.values()), list(
                    doc_counts.values()
                )

    schema = "lang STRING, source STRING, term ARRAY<STRING>, count ARRAY<BIGINT>, documents ARRAY<BIGINT>"
    partial_counts = transform_batches(df, count_terms, schema).selectExpr(
        *_GROUP_KEY, "inline(arrays_zip(term, count, documents))"
    )
    sums = named_columns(count="sum(count)", documents="sum(documents)")
    return (
        partial_counts.repartition("lang", "term")
        .groupBy(*_GROUP_KEY, "term")
        .agg(*sums)
        .groupBy("lang", "term")
        .agg(*named_columns(uses="collect_list(struct(source, count))"), *sums)
        .filter(f"documents >= {min_documents}")
        .sortWithinPartitions("lang")
        .selectExpr("lang", "term", "count AS lang_count", "uses")
        .select(
            "*",
            *named_columns(
                slice="spark_partition_id()", serial="monotonically_increasing_id()"
            ),
        )
    )


def _assign_term_ids(terms: DataFrame) -> DataFrame:
    """Add a contiguous ``term_id`` per language to the staged vocabulary, so that the bitsets are densely packed."""
    partition_stats = terms.groupBy("lang", "slice").agg(
        *named_columns(size="count(*)", first="min(serial)")
    )
    id_offset = named_columns(
        shift="sum(size) OVER (PARTITION BY lang ORDER BY slice) - size - first"
    )
    return terms.join(
        partition_stats.select("*", *id_offset), ["lang", "slice"]
    ).select("*", *named_columns(term_id="serial + shift"))


def _count_terms_by_group(
    rows: Iterator[tuple[str, str, str]],
) -> Iterator[dict[tuple[str, str], tuple[Counter, Counter]]]:
    """Yield term and document counts per group, with matching key order. Flushes periodically to bound task memory."""
    counters = defaultdict(lambda: (Counter(), Counter()))
    num_keys = 0
    for lang, source, text in rows:
        terms = text.encode().translate(_NORMALIZATION_TABLE).split()
        term_counts, doc_counts = counters[lang, source]
        num_keys += 1 - len(term_counts)
        term_counts.update(terms)
        doc_counts.update(dict.fromkeys(terms).keys())
        num_keys += len(term_counts)
        if num_keys >= _MAX_COUNTER_KEYS:
            yield counters
            counters.clear()
            num_keys = 0
    yield counters


def _explode_source_counts(terms: DataFrame) -> DataFrame:
    return terms.selectExpr("lang", "term", "lang_count", "inline(uses)")


def _compute_group_stats(df: DataFrame, terms: DataFrame, smoothing: int) -> DataFrame:
    """Return each language and source with its ``source_no`` and the source and language frequency denominators."""
    token_counts = (
        _explode_source_counts(terms)
        .groupBy(*_GROUP_KEY)
        .agg(*named_columns(tokens="sum(count)"))
    )
    lang_window = "OVER (PARTITION BY lang)"
    return (
        df.select(*_GROUP_KEY)
        .distinct()
        .join(token_counts, list(_GROUP_KEY), "left")
        .join(
            terms.groupBy("lang").agg(*named_columns(terms="count(*)")), "lang", "left"
        )
        .fillna(0)
        .select(
            *_GROUP_KEY,
            *named_columns(
                source_no="row_number() OVER (PARTITION BY lang ORDER BY source) - 1",
                sources=f"count(*) {lang_window}",
                divisor=f"tokens + {smoothing} * terms",
                lang_divisor=f"sum(tokens) {lang_window} + {smoothing} * terms",
            ),
        )
    )


def _smoothed_share(count: str, divisor: str, smoothing: int) -> str:
    """Return SQL for a term's smoothed frequency.

    Uses DECIMAL only when the product would overflow a long, which requires billions of occurrences.
    """
    smoothed = f"({count} + {smoothing})"
    decimal_expr = f"CAST({smoothed} AS DECIMAL(20)) * {SCALE} DIV {divisor}"
    return f"1 + IF({smoothed} < {2**63 // SCALE}, {smoothed} * {SCALE}L DIV {divisor}, {decimal_expr})"


def _score_overused_terms(
    terms: DataFrame, group_stats: DataFrame, smoothing: int
) -> DataFrame:
    frequencies = named_columns(
        p=_smoothed_share("count", "divisor", smoothing),
        q=_smoothed_share("lang_count", "lang_divisor", smoothing),
    )
    overused = (
        join_lookup(_explode_source_counts(terms), group_stats, _GROUP_KEY)
        .select(*_GROUP_KEY, "term", *frequencies)
        .filter("p > q")
    )
    return overused.select(
        *_GROUP_KEY, *named_columns(item="term", value="(p - q) * (p - q) DIV q")
    )


def build_count_bitmaps(terms: DataFrame) -> DataFrame:
    """Build a bitmap (``bits``) of the matching terms for each language, source, ``count`` and ``block`` of term ids.

    Rows with a null source and count 0 have a bit set for every term in their block.
    """
    bit_offset = f"term_id % {64 * _BLOCK_WORDS}"
    word_exprs = (
        f"bit_or(IF({bit_offset} DIV 64 = {n}, shiftleft(1L, int(term_id % 64)), 0))"
        for n in range(_BLOCK_WORDS)
    )
    explode_with_sentinel = (
        "inline(array_append(uses, named_struct('source', string(NULL), 'count', 0L)))"
    )
    term_counts = terms.selectExpr(
        "lang",
        "term_id",
        f"term_id DIV {64 * _BLOCK_WORDS} AS block",
        explode_with_sentinel,
    )
    return term_counts.groupBy(*_GROUP_KEY, "count", "block").agg(
        *named_columns(bits=f"array({', '.join(word_exprs)})")
    )


def _compute_pairwise_divergences(
    bitmaps: DataFrame, group_stats: DataFrame, smoothing: int
) -> DataFrame:
    """Compute the divergence of every source pair. Each group is limited to one strip of terms and two source tiles."""
    bitmaps = stage(bitmaps)
    zero_count_bitmaps = join_lookup(
        bitmaps.filter("source IS NULL").drop("source"), group_stats, ["lang"]
    )
    source_bitmaps = (
        join_lookup(bitmaps, group_stats, _GROUP_KEY)
        .unionByName(zero_count_bitmaps)
        .filter("sources > 1")
    )
    tile = f"source_no DIV {_TILE_SOURCES}"
    tiled = source_bitmaps.selectExpr(
        "*", f"explode(sequence(0, (sources - 1) DIV {_TILE_SOURCES})) AS partner"
    ).select(
        "lang",
        "block",
        "source_no",
        "count",
        "bits",
        *named_columns(
            share=_smoothed_share("count", "divisor", smoothing),
            strip=f"block DIV {_STRIP_BLOCKS}",
            low_tile=f"least({tile}, partner)",
            high_tile=f"greatest({tile}, partner)",
            is_low=f"{tile} <= partner",
            is_high=f"{tile} >= partner",
        ),
    )
    partial_sums = tiled.groupBy("lang", "strip", "low_tile", "high_tile").applyInArrow(
        _compute_strip_divergences,
        "lang STRING, source_no BIGINT, other_no BIGINT, value BIGINT",
    )
    # A language with an empty vocabulary has no bitmaps, but its source pairs must still appear in the output.
    empty_vocab_pairs = group_stats.filter("divisor = 0").selectExpr(
        "lang", "source_no", "explode(sequence(0, sources - 1))", "0L"
    )
    sums = (
        partial_sums.union(empty_vocab_pairs)
        .groupBy("lang", "source_no", "other_no")
        .agg(*named_columns(value=total("value")))
    )
    sources = group_stats.select(*_GROUP_KEY, "source_no")
    other_sources = sources.toDF("lang", "item", "other_no")
    return (
        sums.filter("source_no != other_no")
        .join(sources, ["lang", "source_no"])
        .join(other_sources, ["lang", "other_no"])
    )


def _compute_strip_divergences(levels: pa.Table) -> pa.Table:
    """Compute one strip's partial divergences between the sources of a low and a high tile, in both directions."""
    levels = levels.sort_by(
        [(column, "ascending") for column in ("block", "source_no", "count")]
    )
    block, count, frequency, is_low, is_high = (
        levels[column].to_numpy()
        for column in ("block", "count", "share", "is_low", "is_high")
    )
    source_ids, source_idx = np.unique(
        levels["source_no"].to_numpy().astype(np.int64), return_inverse=True
    )
    bits = (
        levels["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.uint64)
        .reshape(len(levels), -1)
    )
    # Each source's first bitmap (count 0) has all terms set. XOR with its other bitmaps leaves the terms it never uses.
    starts = np.flatnonzero(count == 0)
    bits[starts] = np.bitwise_xor.reduceat(bits, starts)

    sums = np.zeros((len(source_ids), len(source_ids)), np.int64)
    compared = np.zeros(sums.shape, bool)
    for start, end in pairwise([*starts, len(levels)]):
        later_rows = np.arange(end, np.searchsorted(block, block[start], "right"))
        other_rows = later_rows[is_high[later_rows] & is_low[start]]
        overlaps = _count_bitset_intersections(bits[start:end], bits[other_rows])
        left_idx, right_idx = np.nonzero(overlaps)
        num_terms = overlaps[left_idx, right_idx]
        p = frequency[start + left_idx]
        q = frequency[other_rows[right_idx]]
        other_idx = source_idx[other_rows[right_idx]]
        np.add.at(sums[source_idx[start]], other_idx, num_terms * ((p - q) ** 2 // q))
        np.add.at(
            sums[:, source_idx[start]], other_idx, num_terms * ((p - q) ** 2 // p)
        )
        compared[source_idx[start], other_idx] = True
    first, second = np.nonzero(compared | compared.T)
    langs = pa.repeat(levels["lang"][0], len(first))
    return pa.table(
        dict(
            lang=langs,
            source_no=source_ids[first],
            other_no=source_ids[second],
            value=sums[first, second],
        )
    )


def _count_bitset_intersections(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the intersection size of every pair of left and right bitsets."""
    counts = np.zeros((len(left), len(right)), np.uint16)
    for left_word, right_word in zip(left.T, np.ascontiguousarray(right.T)):
        counts += np.bitwise_count(left_word[:, None] & right_word)
    return counts


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    return df.select(
        *_GROUP_KEY,
        *named_columns(part=f"'{part}'"),
        "item",
        "value",
        *named_columns(rank=rank),
    )
