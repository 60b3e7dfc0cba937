"""Near-duplicate clustering with Order MinHash buckets, verified by banded alignment.

Short texts have too few shingles for a reliable sketch, so they are also bucketed by ``compute_segment_keys``.
Two similar texts that share a bucket always end up in the same cluster, regardless of bucket size:

1. Rows with identical words are collapsed into one node, so exact duplicates add no further work.
2. A bucket's pivot is the member with the largest total bucket size across all hash tables. Each node is aligned with
   the pivot it collides with most often, which resolves a group of near duplicates of any size with one alignment per
   member.
3. In a bucket that still spans several clusters, every cross-cluster pair is either aligned or pruned by a bound with
   no false negatives. Large buckets are split into blocks, and each pair of blocks forms a *tile* of bounded size.

Texts that only share a passage are pruned individually. Texts with the same content, such as reordered paragraphs, are
pruned pairwise. Both that work and the number of tiles are quadratic in the bucket size.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from profitloom.functions.sql import evaluate_once, named_columns
from profitloom.llm.components import find_forest_roots, merge_components, with_roots
from profitloom.llm.crowds import find_spanning_edges
from profitloom.llm.order_minhash import (
    DIGIT_BITS,
    DIGITS,
    TOLERANCE,
    OrderMinHash,
    split_words,
    hash_words,
)
from profitloom.llm.rows import FIRST_ROW_SQL, filter_by_verdicts, select_texts
from profitloom.llm.short_texts import compute_segment_keys
from profitloom.llm.tasks import iter_rows, transform_batches, transform_rows
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage
from profitloom.sources.sieve import Sieve

BLOCK_WORDS_CONF = "spark.profitloom.blockWords"

_TILE_KEY = ("bucket", "low", "high")


def mark_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster documents into the connected components of the near-duplicate graph.

    Two texts are near duplicates if their word-level edit similarity is at least ``method.similarity``. Reordered
    paragraphs do not qualify. Every edge is verified. Recall is exact for texts whose edit budget is at most three (by
    default, those under 20 words); see ``OrderMinHash`` for the recall on longer texts.

    Returns one row per input row: ``row_key``, ``doc_id``, ``class_id`` (the smallest id in the cluster),
    ``class_size`` and ``kept``.

    Null, empty and blank texts form one cluster. A text too short to allow any edit matches only identical words, and
    very long texts are sketched and aligned without truncation. Null ids sort last. Duplicate rows each count towards
    the cluster size and get the same result. Ties on the smallest id are broken by the smallest ``row_key``.
    Other columns are ignored, and empty input returns no rows.
    """
    rows = select_texts(docs)
    sketches = stage(_compute_sketches(rows, method))
    distinct_sketches = sketches.groupBy("fingerprint").agg(
        *named_columns(
            first_row=FIRST_ROW_SQL,
            copies="count(*)",
            size="any_value(size)",
            keys="any_value(keys)",
        )
    )
    nodes = stage(
        distinct_sketches.select(
            "*", *named_columns(node="monotonically_increasing_id()")
        )
    )
    clustered_nodes = with_roots(
        nodes.drop("keys"), _find_cluster_roots(rows, nodes, method)
    )
    clusters = clustered_nodes.groupBy("root").agg(
        *named_columns(keeper="min(first_row)", class_size="sum(copies)")
    )
    assignments = join_lookup(clustered_nodes, clusters, ["root"]).select(
        "fingerprint", "keeper", "class_size"
    )
    return join_lookup(sketches.drop("keys"), assignments, ["fingerprint"]).select(
        "row_key",
        "doc_id",
        *named_columns(
            class_id="keeper.doc_id",
            class_size="class_size",
            kept="row_key = keeper.row_key",
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one unchanged row per ``mark_near_duplicates`` cluster, even if that row is itself duplicated."""
    return filter_by_verdicts(
        docs, mark_near_duplicates(docs, method).filter("class_size > 1")
    )


def _compute_sketches(rows: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_row(row_key: bytes, doc_id: int | None, text: str) -> Iterator[tuple]:
        words = split_words(text)
        hashes = hash_words(words)
        keys = np.concatenate(
            [method.keys(hashes), compute_segment_keys(hashes, method.similarity)]
        )
        yield row_key, doc_id, xxhash.xxh3_128_digest(b" ".join(words)), len(
            words
        ), keys

    schema = "row_key BINARY, doc_id BIGINT, fingerprint BINARY, size INT, keys ARRAY<BIGINT>"
    return transform_rows(rows, sketch_row, schema)


def _find_cluster_roots(
    rows: DataFrame, nodes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Map every non-root ``node`` to the ``root`` of its cluster."""
    table_bucket_sql = (
        f"shiftrightunsigned(key, {DIGITS * DIGIT_BITS}) * {method.tables} + table_no"
    )
    # Segment keys follow the hash table keys. They match regardless of position, and their buckets sort last.
    bucket_sql = f"IF(table_no < {method.tables}, {table_bucket_sql}, shiftrightunsigned(key, 2) | {1 << 62})"
    postings = nodes.selectExpr("node", "posexplode(keys) AS (table_no, key)").select(
        "node", *named_columns(bucket=bucket_sql)
    )
    shared_buckets = stage(
        postings.groupBy("bucket")
        .agg(*named_columns(bucket_size="count(*)"))
        .filter("bucket_size > 1")
    )
    members = stage(
        join_lookup(
            Sieve(shared_buckets, ["bucket"]).sift(postings), shared_buckets, ["bucket"]
        )
    )
    collision_counts = members.groupBy("node").agg(
        *named_columns(company="sum(bucket_size)")
    )
    candidates = stage(
        collision_counts.join(nodes.select("node", "size", "first_row.row_key"), "node")
    )
    members = members.join(
        candidates.select(
            "node", "company", "size", *named_columns(lot="xxhash64(row_key)")
        ),
        "node",
    )

    roots = find_forest_roots(
        _verified(_build_pivot_pairs(members), rows, candidates, method)
    )
    tiles = _assign_tiles(
        stage(with_roots(members.select("node", "lot", "size", "bucket"), roots))
    )
    table_buckets_sql = f"transform(slice(keys, 1, {method.tables}), (key, table_no) -> {table_bucket_sql})"
    node_buckets = nodes.select(
        "node", "first_row.row_key", *named_columns(buckets=table_buckets_sql)
    )
    return merge_components(
        roots, stage(_find_tile_edges(stage(tiles), rows, node_buckets, method))
    )


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with its most frequent pivot. A pivot ranks above its members, so the pairs form a forest."""
    pivots = members.groupBy("bucket").agg(
        *named_columns(chosen="max(struct(company, lot, node))")
    )
    collisions = join_lookup(
        members.select("node", "bucket"), pivots, ["bucket"]
    ).filter("node != chosen.node")
    pair_counts = collisions.groupBy("node", "chosen").count()
    return pair_counts.groupBy("node").agg(
        *named_columns(other="max(struct(count, chosen)).chosen.node")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member of a multi-cluster bucket to every tile that contains its ``block``.

    Buckets with identical members are deduplicated. The largest cluster in an oversized bucket gets dedicated blocks,
    which are not compared with each other, so the cost is linear for a large cluster with a few outliers.
    """
    block_words = int(members.sparkSession.conf.get(BLOCK_WORDS_CONF, str(1 << 19)))
    cluster_stats = members.groupBy("bucket", "root").agg(
        *named_columns(words="sum(size + 1)", lots="bit_xor(lot)")
    )
    bucket_aggs = named_columns(
        classes="count(*)",
        words="sum(words)",
        lots="bit_xor(lots)",
        largest="max(struct(words, root))",
    )
    mixed_buckets = (
        cluster_stats.groupBy("bucket").agg(*bucket_aggs).filter("classes > 1")
    )
    distinct_buckets = mixed_buckets.groupBy("lots", "words", "largest").agg(
        *named_columns(bucket="min(bucket)")
    )
    block_cols = named_columns(
        largest_root="largest.root",
        mixed_blocks=f"ceil((words - largest.words) / {block_words})",
        own_blocks=f"IF(words > {block_words}, ceil(largest.words / {block_words}), 0)",
    )
    in_own_block = "own_blocks > 0 AND root = largest_root"
    return (
        join_lookup(members, distinct_buckets.select("bucket", *block_cols), ["bucket"])
        .select(
            "*",
            *named_columns(
                block=f"IF({in_own_block}, mixed_blocks + pmod(lot, own_blocks), pmod(lot, mixed_blocks))"
            ),
        )
        .select(
            "*",
            *named_columns(
                met=f"explode(sequence(0, mixed_blocks + IF({in_own_block}, 0, own_blocks) - 1))"
            ),
        )
        .select(
            "bucket",
            *named_columns(low="least(block, met)", high="greatest(block, met)"),
            "block",
            "node",
            "root",
        )
    )


def _find_tile_edges(
    tiles: DataFrame, rows: DataFrame, nodes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find enough verified edges to connect all clusters that have similar texts in the same tile.

    Each task holds one tile in memory at a time. A pair is skipped if its nodes also share a lower bucket id in
    ``buckets``, which has one entry per hash table.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (bucket, low, high), tile in groupby(
            iter_rows(batches), itemgetter(0, 1, 2)
        ):
            blocks, members, roots, buckets, words = zip(
                *(row[len(_TILE_KEY) :] for row in tile)
            )
            hashes = [np.frombuffer(text, np.uint32) for text in words]
            lower_buckets = np.where(
                np.array(buckets) < bucket, buckets, ~np.arange(len(members))[:, None]
            )
            for left, right in find_spanning_edges(
                hashes, roots, members if low == high else blocks, method, lower_buckets
            ):
                yield members[left], members[right]

    tile_nodes = stage(nodes.join(tiles.select("node").distinct(), "node"))
    tile_words = join_lookup(tiles, _words(rows, tile_nodes), ["node"]).select(
        *_TILE_KEY, "block", "node", "root", "buckets", "words"
    )
    return transform_batches(
        tile_words.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY),
        find_edges,
        "node BIGINT, other BIGINT",
    )


def _verified(
    pairs: DataFrame, rows: DataFrame, candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the pairs that pass alignment. Words are fetched only for pairs that pass the length filter."""

    def verify_pair(
        node: int, other: int, node_words: bytes, other_words: bytes
    ) -> Iterator[tuple]:
        if method.are_similar(
            np.frombuffer(node_words, np.uint32), np.frombuffer(other_words, np.uint32)
        ):
            yield node, other

    sizes = candidates.select("node", "row_key", "size")
    pair_sizes = join_lookup(
        join_lookup(pairs, sizes, ["node"]),
        sizes.toDF("other", "other_key", "other_size"),
        ["other"],
    )
    length_filter = f"least(size, other_size) + {TOLERANCE} >= {method.similarity}D * greatest(size, other_size)"
    pairs = stage(
        pair_sizes.filter(length_filter).select("node", "other", "row_key", "other_key")
    )
    words = stage(
        _words(
            rows,
            pairs.select(*named_columns(row_key="explode(array(row_key, other_key))")),
        )
    )
    pair_words = join_lookup(
        join_lookup(pairs, words, ["row_key"]),
        words.toDF("other_key", "other_words"),
        ["other_key"],
    )
    return transform_rows(
        pair_words.select("node", "other", "words", "other_words"),
        verify_pair,
        "node BIGINT, other BIGINT",
    )


def _words(rows: DataFrame, row_keys: DataFrame) -> DataFrame:
    def hash_row(row_key: bytes, text: str) -> Iterator[tuple]:
        yield row_key, hash_words(split_words(text)).tobytes()

    prefiltered = Sieve(row_keys, ["row_key"]).sift(
        rows.select(evaluate_once(row_key="row_key"), "text")
    )
    words = transform_rows(
        prefiltered, hash_row, "row_key BINARY, words BINARY"
    ).dropDuplicates(["row_key"])
    return words.join(row_keys.distinct(), "row_key")
