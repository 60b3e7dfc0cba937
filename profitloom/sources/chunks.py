"""Split large package files into consecutive chunks of roughly equal size that can be processed in parallel.

CSV chunks end at a line break and JSON chunks at a comma, even inside a quoted value. A boundary therefore never
splits a character, an escape sequence or a doubled quote, and can be found without parsing the preceding text.
"""

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.sql import sql_literal_list, map_literals
from profitloom.layout import PACKAGE_FILE_KEY
from profitloom.package_format import FILE_TO_COMPONENT, LIST_FIELDS, TABLE_FIELDS

CHUNK_SETTING = "spark.profitloom.chunkSize"
CHUNK_DELIMITERS = {"csv": "\r\n", "json": ","}
FILE_FORMAT_EXPR = "substring_index(file_name, '.', -1)"

_RECORD_FILES = [
    file
    for file, component in FILE_TO_COMPONENT.items()
    if component in TABLE_FIELDS | LIST_FIELDS
]


def get_chunk_size(spark: SparkSession) -> int:
    """Return the target chunk size, which is roughly how much of a file is parsed at once."""
    return int(spark.conf.get(CHUNK_SETTING, str(512 << 10)))


def needs_chunking(spark: SparkSession, size_expr: str) -> str:
    """Return a SQL predicate matching record files whose size in bytes, ``size_expr``, exceeds the chunk size."""
    return f"(file_name IN ({sql_literal_list(_RECORD_FILES)}) AND ifnull({size_expr}, 0) > {get_chunk_size(spark)})"


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Split large record files into one row per chunk. ``chunk`` is the chunk index, or null for unsplit files."""
    is_large = needs_chunking(files.sparkSession, "octet_length(content)")
    chunk_size = get_chunk_size(files.sparkSession)
    patterns = {
        file_format: f"(?s).{{1,{chunk_size}}}+[^{delimiters}]*+.?"
        for file_format, delimiters in CHUNK_DELIMITERS.items()
    }
    chunks_expr = (
        f"regexp_extract_all(content, {map_literals(FILE_FORMAT_EXPR, patterns)}, 0)"
    )
    unsplit_files = files.filter(f"NOT {is_large}").selectExpr(
        *PACKAGE_FILE_KEY, "int(NULL) AS chunk", "content"
    )
    return unsplit_files.union(
        files.filter(is_large).selectExpr(
            *PACKAGE_FILE_KEY, f"posexplode({chunks_expr})"
        )
    )
