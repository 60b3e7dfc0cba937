"""Bloom filters that are built across the cluster and then broadcast.

A filter has no false negatives and is only an optimization, so its size can be capped: an undersized filter just
passes more false positives to the exact step that follows it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.llm.tasks import iter_rows, split_batches, transform_batches

FILTER_BYTES_CONF = "spark.profitloom.bloomFilterBytes"

_SEGMENT_BITS = 1 << 20
_BITS_PER_KEY = 16
_PROBE_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)

BatchHasher = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of 64-bit hashes with a false positive rate of about 0.5%. Without ``bits``, all hashes match."""

    segments: int
    probes: int
    bits: Broadcast | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        hasher: BatchHasher,
        expected_keys: int,
        seen_twice: bool = False,
    ) -> "BloomFilter":
        """Build a filter of the hashes that occur in ``df`` at least once or, with ``seen_twice``, at least twice.

        Each task builds partial seen-once and seen-twice filters and emits their set bits per segment. After the
        merge, a bit is seen twice if any partial filter saw it twice, or if two partial filters saw it once.
        """
        spark = df.sparkSession
        max_bits = 8 * int(spark.conf.get(FILTER_BYTES_CONF, str(128 << 20)))
        num_keys = max(expected_keys, 1)
        num_bits = min(num_keys * _BITS_PER_KEY, max_bits)
        bloom = cls(
            math.ceil(num_bits / _SEGMENT_BITS),
            min(round(num_bits / num_keys * math.log(2)), len(_PROBE_MULTIPLIERS)),
        )
        if not bloom.probes:
            return bloom

        def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in split_batches(batches):
                yield from bloom._set_bits(hasher(batch))

        def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for segment, partials in groupby(
                iter_rows(batches), key=lambda row: row[0]
            ):
                once, twice = np.zeros((2, _SEGMENT_BITS), bool)
                for _, partial_once, partial_twice in partials:
                    offsets = np.frombuffer(partial_once, np.uint32)
                    twice[offsets[once[offsets]]] = twice[
                        np.frombuffer(partial_twice, np.uint32)
                    ] = True
                    once[offsets] = True
                yield segment, np.packbits(
                    twice if seen_twice else once, bitorder="little"
                ).tobytes()

        partials_df = transform_batches(
            df, build_partials, "segment INT, once BINARY, twice BINARY"
        )
        sorted_df = partials_df.repartition("segment").sortWithinPartitions("segment")
        bits = np.zeros((bloom.segments, _SEGMENT_BITS // 8), np.uint8)
        for segment, merged in transform_batches(
            sorted_df, merge_partials, "segment INT, bits BINARY"
        ).collect():
            bits[segment] = np.frombuffer(merged, np.uint8)
        return replace(bloom, bits=spark.sparkContext.broadcast(bits.ravel()))

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false only for hashes that are definitely not in the filter."""
        if self.bits is None:
            return np.ones(len(hashes), bool)
        positions = self._places(hashes)
        return (self.bits.value[positions >> 3] >> (positions & 7) & 1).all(axis=0)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        mixed = _PROBE_MULTIPLIERS[: self.probes, None] * hashes.view(np.uint64)
        return (mixed >> 20).astype(np.int64) % (self.segments * _SEGMENT_BITS)

    def _set_bits(self, hashes: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        positions, counts = np.unique(self._places(hashes), return_counts=True)
        segments, starts = np.unique(positions // _SEGMENT_BITS, return_index=True)
        segment_offsets = np.split(
            (positions % _SEGMENT_BITS).astype(np.uint32), starts[1:]
        )
        for segment, offsets, is_repeated in zip(
            segments.tolist(), segment_offsets, np.split(counts > 1, starts[1:])
        ):
            yield segment, offsets.tobytes(), offsets[is_repeated].tobytes()


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Apply this before a join to avoid shuffling unmatched texts. ``keys_df`` should already be staged.
    """

    def get_key_hashes(batch: pa.RecordBatch) -> np.ndarray:
        return batch["key_hash"].to_numpy()

    bloom = BloomFilter.of(
        keys_df.select(F.xxhash64(key).alias("key_hash")),
        get_key_hashes,
        keys_df.count(),
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.drop_columns(["key_hash"]).filter(
                bloom.might_contain(get_key_hashes(batch))
            )

    return df.withColumn("key_hash", F.xxhash64(key)).mapInArrow(
        filter_batches, df.schema
    )
