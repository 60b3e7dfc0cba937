"""Track quote state and bracket nesting depth across one chunk of a CSV or JSON file."""

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CSV_FIELD = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_CSV_RECORD = re.compile(rb"%s(?:,%s)*+(?=[\r\n])" % (_CSV_FIELD, _CSV_FIELD))
_CSV_FIELDS = re.compile(rb"(?:%s[,\r\n])*+" % _CSV_FIELD)
# Match the JSON key "rows", allowing a Unicode escape for any letter, and capture the first character of its value.
_ROWS_KEY_PATTERN = re.compile(
    rb'"(?:r|\\u0072)(?:o|\\u006[fF])(?:w|\\u0077)(?:s|\\u0073)"\s*+:\s*+(?=(\S))'
)
_DEPTH_DELTA_BY_BYTE = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_CHUNK_SCAN_SCHEMA = "STRUCT<ends_quoted BOOLEAN, breaks MAP<BIGINT, INT>, rise INT, lowest INT, rows MAP<BIGINT, BOOLEAN>>"


class ChunkScan(NamedTuple):
    """Result of scanning a chunk. Bracket nesting depths are relative to the start of the chunk.

    Attributes:
        ends_quoted: Whether the chunk ends inside quotes.
        breaks: For each depth already open at the start, the byte offset of its first item separator.
        rise: The depth at the end of the chunk.
        lowest: The minimum depth reached.
        rows: For each depth with a ``rows`` key, whether the last such key holds an array that is still open.
    """

    ends_quoted: bool
    breaks: dict[int, int]
    rise: int = 0
    lowest: int = 0
    rows: dict[int, bool] | None = None


def scan_chunk(source_format: Column, chunk: Column) -> Column:
    """Scan a chunk for both possible initial states: ``outside`` quotes and ``inside`` quotes."""
    schema = StructType.fromDDL(
        f"outside {_CHUNK_SCAN_SCHEMA}, inside {_CHUNK_SCAN_SCHEMA}"
    )
    arrow_type = to_arrow_type(schema)
    scanners = {"csv": _scan_csv_chunk, "json": _scan_json_chunk}

    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for formats, chunks in batches:
            scan_inputs = (
                (scanners[fmt.as_py()], data.as_py())
                for fmt, data in zip(formats, chunks)
            )
            yield pa.array(
                [(scan(data, False), scan(data, True)) for scan, data in scan_inputs],
                arrow_type,
            )

    return F.arrow_udf(scan_batches, schema)(source_format, chunk.cast("binary"))


def _scan_csv_chunk(chunk: bytes, starts_quoted: bool) -> ChunkScan:
    data = b'"' * starts_quoted + chunk
    first_record = _CSV_RECORD.match(data)
    return ChunkScan(
        not _CSV_FIELDS.fullmatch(data),
        {0: first_record.end() - starts_quoted} if first_record else {},
    )


def _scan_json_chunk(chunk: bytes, starts_quoted: bool) -> ChunkScan:
    data = np.frombuffer(re.sub(rb"(?s)\\.", b"__", chunk), np.uint8)
    is_quoted = np.logical_xor.accumulate(data == ord('"')) ^ starts_quoted
    depth = np.cumsum(_DEPTH_DELTA_BY_BYTE[data] * ~is_quoted, dtype=np.int32)
    prefix_min_depth = np.minimum.accumulate(np.minimum(depth, 0))
    suffix_min_depth = np.minimum.accumulate(depth[::-1])[::-1]
    comma_offsets = np.flatnonzero(
        (data == ord(",")) & ~is_quoted & (depth == prefix_min_depth)
    )[::-1]
    rows_open_by_depth = {
        int(depth[match.start()]): match[1] == b"["
        and bool(suffix_min_depth[match.end()] > depth[match.start()])
        for match in _ROWS_KEY_PATTERN.finditer(chunk)
        if is_quoted[match.start()] and data[match.start()] == ord('"')
    }
    separator_offsets = dict(zip(depth[comma_offsets].tolist(), comma_offsets.tolist()))
    return ChunkScan(
        bool(is_quoted[-1]),
        separator_offsets,
        int(depth[-1]),
        int(prefix_min_depth[-1]),
        rows_open_by_depth,
    )
