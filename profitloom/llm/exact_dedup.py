"""Exact deduplication by a 128-bit content hash, verified byte by byte. Uses only built-in DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitloom.functions.sql import named_columns
from profitloom.llm.rows import FIRST_ROW_SQL, filter_by_verdicts, select_texts
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage

# Matches any run of ASCII whitespace except a single space, which is by far the most common and needs no replacement.
_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]++|(?<!\x20))"


def _md5(text: Column) -> Column:
    return F.unhex(F.md5(text))


def mark_exact_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = _md5
) -> DataFrame:
    """Group the documents whose texts are equal after collapsing each run of ASCII whitespace to a single space.

    Hashes are counted first. Only rows with a duplicate hash are then grouped by their full text, so hash collisions
    never merge different texts. Groups of any size are partially aggregated before the shuffle and joined back with a
    skew-safe join.

    Returns one row per input row: ``row_key``, ``doc_id``, ``keep_id`` (the smallest id in the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalized text).

    A null text is treated as empty, and texts of any length are compared in full. Null ids sort last. Identical rows
    each count towards ``group_size`` and share the same ``kept`` value. Ties between different rows with the smallest
    id are broken by the smallest ``row_key``. Other columns are ignored, and empty input returns no rows.
    """
    df = select_texts(docs).withColumn(
        "text", F.regexp_replace("text", _WHITESPACE_PATTERN, " ")
    )
    df = df.withColumn("hash", F.coalesce(content_hash(F.col("text")), F.lit(b"")))
    hashed_df = stage(
        df.select(
            "row_key", "doc_id", "hash", *named_columns(sha256="unhex(sha2(text, 256))")
        )
    )
    duplicate_hashes = stage(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )

    unique_df = join_lookup(hashed_df, duplicate_hashes, ["hash"], "left_anti").select(
        "row_key",
        "doc_id",
        *named_columns(
            keep_id="doc_id",
            group_size="1L",
            kept="true",
            text_sha256="lower(hex(sha256))",
        ),
    )
    candidates_df = stage(join_lookup(df, duplicate_hashes, ["hash"], "left_semi"))
    groups_df = candidates_df.groupBy("hash", "text").agg(
        *named_columns(keeper=FIRST_ROW_SQL, group_size="count(*)")
    )
    marked_df = join_lookup(candidates_df, groups_df, ["hash", "text"]).select(
        "row_key",
        "doc_id",
        "group_size",
        *named_columns(
            keep_id="keeper.doc_id",
            kept="row_key = keeper.row_key",
            text_sha256="sha2(text, 256)",
        ),
    )
    return unique_df.unionByName(marked_df)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one unchanged row per ``mark_exact_duplicates`` group, even if the kept row is itself repeated."""
    return filter_by_verdicts(
        docs, mark_exact_duplicates(docs).filter("group_size > 1")
    )
