"""Regroup the chunks of large files into *blocks* of complete records, each parseable as a file of the same format.

Whether a newline or comma is a record delimiter depends on all preceding quotes and brackets. To avoid reading a whole
file in one task:

1. Each chunk is scanned independently, once assuming it starts outside quotes and once assuming it starts inside.
2. A prefix scan over the small per-chunk summaries resolves the actual quote state and bracket depth.
3. The text before each chunk's first record delimiter is appended to the previous block, and the rest starts a new one.

A block is therefore about the size of one chunk, or of one record if that is larger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.formats import first_csv_record, starts_with_json_object
from profitloom.functions.passages import scan_chunk
from profitloom.functions.sql import named_columns, only_if, explode_rows
from profitloom.layout import PACKAGE_FILE_KEY
from profitloom.skew import join_lookup
from profitloom.sources.chunks import FILE_FORMAT_EXPR
from profitloom.sources.scratch import stage

FILE_WINDOW = f"PARTITION BY {', '.join(PACKAGE_FILE_KEY)}"

_OVER_PRECEDING_CHUNKS = f"OVER ({FILE_WINDOW} ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_IS_JSON = f"{FILE_FORMAT_EXPR} = 'json'"
# Prefixes and suffixes that wrap the records of a CSV file, a JSON array and a JSON object, indexed by record depth.
_OPENINGS = """array('', '[', '{"rows":[')"""
_CLOSINGS = "array('', ']', ']}')"


def build_record_blocks(chunks: DataFrame) -> DataFrame:
    """Regroup staged chunks into one row per block, with its ``content`` and a 0-based ``block`` index per file.

    A JSON file is valid if and only if all its blocks are valid and, when it has several, each has at least one record.
    """
    blocks = stage(
        _regroup_chunks(chunks, _find_split_points(_resolve_chunk_states(chunks))),
        wide=True,
    )
    first_lines = blocks.filter(f"NOT {_IS_JSON}").select(
        *PACKAGE_FILE_KEY, "block", *named_columns(line=first_csv_record("content"))
    )
    headers = (
        first_lines.filter("line != ''")
        .groupBy(*PACKAGE_FILE_KEY)
        .agg(*named_columns(header="min(struct(block, line))"))
    )
    content_with_header = named_columns(
        content=r"IF(block > header.block, concat(header.line, '\n', content), content)"
    )
    return join_lookup(blocks, headers, PACKAGE_FILE_KEY, "left").select(
        *PACKAGE_FILE_KEY, "block", *content_with_header
    )


def _resolve_chunk_states(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's scan result (``passage``), its starting bracket ``depth`` and its file's ``record_depth``.

    A chunk either preserves the quote state, toggles it, or resets it to a fixed value. Its starting state is therefore
    the end state of the last resetting chunk, inverted once for each toggling chunk since.
    """
    record_depth = f"CASE WHEN NOT {_IS_JSON} THEN 0 WHEN {starts_with_json_object('content')} THEN 2 ELSE 1 END"
    scan_results = scan_chunk(F.expr(FILE_FORMAT_EXPR), chunks.content).alias("ways")
    reset_state = only_if(
        "outside.ends_quoted = inside.ends_quoted", "int(outside.ends_quoted) + flips"
    )
    starts_quoted = f"(ifnull(last({reset_state}, true) {_OVER_PRECEDING_CHUNKS}, 0) + flips) % 2 = 1"
    return (
        chunks.select(
            *PACKAGE_FILE_KEY,
            "chunk",
            scan_results,
            *named_columns(depth_if_first=record_depth),
        )
        .select("*", "ways.*")
        .select(
            "*",
            *named_columns(
                flips=f"count_if(outside.ends_quoted AND NOT inside.ends_quoted) {_OVER_PRECEDING_CHUNKS}"
            ),
        )
        .select("*", *named_columns(passage=f"IF({starts_quoted}, inside, outside)"))
        .select(
            *PACKAGE_FILE_KEY,
            "chunk",
            "passage",
            *named_columns(
                depth=f"ifnull(sum(passage.rise) {_OVER_PRECEDING_CHUNKS}, 0)",
                record_depth=f"min_by(depth_if_first, chunk) OVER ({FILE_WINDOW})",
            ),
        )
    )


def _find_split_points(chunk_states: DataFrame) -> DataFrame:
    """Find each chunk's split byte offset (``cut``), if any, and count the splits before it and in its whole file.

    In a JSON object, only the array under the last ``rows`` key contains records.
    """
    opens_rows = "passage.rows[1 - depth]"
    in_rows = f"last(coalesce({opens_rows}, IF(depth + passage.lowest < 2, false, NULL)), true) {_OVER_PRECEDING_CHUNKS}"
    last_rows_key_chunk = (
        f"max({only_if(f'{opens_rows} IS NOT NULL', 'chunk')}) OVER ({FILE_WINDOW})"
    )
    split_offset = only_if(
        f"record_depth < 2 OR ({in_rows} AND chunk > {last_rows_key_chunk})",
        "passage.breaks[record_depth - depth]",
    )
    split_counts = named_columns(
        cuts_before=f"count(cut) {_OVER_PRECEDING_CHUNKS}",
        cuts=f"count(cut) OVER ({FILE_WINDOW})",
    )
    return chunk_states.select(
        *PACKAGE_FILE_KEY, "chunk", "record_depth", *named_columns(cut=split_offset)
    ).select("*", *split_counts)


def _regroup_chunks(chunks: DataFrame, split_points: DataFrame) -> DataFrame:
    fragments = explode_rows(
        {
            "block": "cuts_before",
            "text": "ifnull(string(substr(binary(content), 1, cut)), content)",
        },
        {
            "block": "cuts_before + 1",
            "text": "string(substr(binary(content), cut + 2))",
        },
    )
    prefix = f"{_OPENINGS}[IF(block > 0, record_depth, 0)]"
    suffix = f"{_CLOSINGS}[IF(block < cuts, record_depth, 0)]"
    block_text = "array_join(sort_array(collect_list(struct(chunk, text))).text, '')"
    return (
        chunks.join(split_points, [*PACKAGE_FILE_KEY, "chunk"])
        .select(*PACKAGE_FILE_KEY, "chunk", "record_depth", "cuts", fragments)
        .filter("text IS NOT NULL")
        .groupBy(*PACKAGE_FILE_KEY, "block", "record_depth", "cuts")
        .agg(*named_columns(content=f"concat({prefix}, {block_text}, {suffix})"))
        .select(*PACKAGE_FILE_KEY, "block", "content")
    )
