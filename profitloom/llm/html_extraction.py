"""Extract the main text of web pages by diffing each page against the one with the closest URL on the same host."""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.sql import named_columns
from profitloom.llm.alignment import longest_common_subsequence
from profitloom.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    PROSE,
    Page,
    extract_visible_lines,
)
from profitloom.llm.rows import select_typed_columns
from profitloom.llm.tasks import iter_rows, transform_batches, transform_rows
from profitloom.llm.words import hash_keys
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage

_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)([^#]*)"
_URL_KEY = ("host", "path")


def extract_main_text(
    pages: DataFrame, num_neighbours: int = 3, use_markup: bool = True
) -> DataFrame:
    """Extract each page's main text by removing the template lines it shares with a neighbouring page.

    Pages are sorted by path and query within each host. Each is paired with the non-duplicate neighbour that has the
    longest common URL prefix. Their text lines are aligned by longest common subsequence, and a shared line is removed
    unless the other neighbours indicate that it is not part of the template.

    Diffing cannot detect boilerplate that varies between pages, such as adverts and comments, so remaining lines are
    also removed if the markup clearly identifies them as boilerplate.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        num_neighbours: Number of neighbours to compare against on each side.
        use_markup: Whether to apply the markup-based heuristics.

    Returns one row per input row: ``page_id``, ``url``, ``text`` (blocks joined by ``\\n``), ``paired_path`` (null if
    unpaired), ``n_shared`` (lines removed as template) and ``n_marked`` (additional lines removed based on markup).

    Null or empty HTML yields empty text, and long pages are never truncated. A page is unpaired if its URL is null, has
    no host or is the only URL on its host. Pages with the same URL, including duplicate rows, are not paired with each
    other. Ties between neighbours go to the preceding one. ``page_id`` is passed through and may be null. Other columns
    are ignored, and empty input returns no rows.
    """
    pages_df = select_typed_columns(
        pages, page_id="BIGINT", url="STRING", html="STRING"
    ).withColumns(
        {
            "host": F.lower(F.regexp_extract("url", _URL_PATTERN, 1)),
            "path": F.regexp_extract("url", _URL_PATTERN, 2),
        }
    )

    def remove_boilerplate(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        decompressor = zstandard.ZstdDecompressor()
        for (
            page_id,
            url,
            path,
            neighbours,
            compressed_lines,
            flags,
            *container_fields,
        ) in iter_rows(batches):
            lines = (
                decompressor.decompress(compressed_lines).decode().split("\n")
                if flags
                else []
            )
            page = (
                Page(lines, flags, *container_fields)
                if use_markup
                else Page.without_markup(lines)
            )
            paired_path, template_indices = _detect_template(
                page, path, neighbours or []
            )
            content_indices = page.without_furniture(
                [i for i in range(len(lines)) if i not in template_indices]
            )
            text = "\n".join(lines[i] for i in content_indices)
            yield page_id, url, text, paired_path, len(template_indices), len(
                lines
            ) - len(template_indices) - len(content_indices)

    paired_df = join_lookup(
        _compress_page_lines(pages_df),
        _find_neighbours(
            _build_page_fingerprints(pages_df.filter("host != ''")), num_neighbours
        ),
        _URL_KEY,
        "left",
    )
    return transform_batches(
        paired_df.select("page_id", "url", "path", "neighbours", *Page._fields),
        remove_boilerplate,
        "page_id BIGINT, url STRING, text STRING, paired_path STRING, n_shared BIGINT, n_marked BIGINT",
    )


def _hash_lines(lines: list[str]) -> np.ndarray:
    return hash_keys([line.encode() for line in lines]).astype(np.uint32)


def _build_page_fingerprints(pages: DataFrame) -> DataFrame:
    """Return one row per host and path, with the line hashes of one page at that URL as its fingerprint."""

    def compute_fingerprint(host: str, path: str, html: str | None) -> Iterator[tuple]:
        if lines := extract_visible_lines(html or "").lines:
            yield host, path, _hash_lines(lines).tobytes()

    fingerprints_df = transform_rows(
        pages.select(*_URL_KEY, "html"),
        compute_fingerprint,
        "host STRING, path STRING, outline BINARY",
    )
    return fingerprints_df.groupBy(*_URL_KEY).agg(
        *named_columns(outline="min(outline)")
    )


def _find_neighbours(fingerprints_df: DataFrame, num_neighbours: int) -> DataFrame:
    """Return the path and fingerprint of each URL's ``neighbours``: preceding ones (nearest first), then following.

    Large hosts are range-partitioned by path, and each partition shares its boundary pages with adjacent partitions.
    """
    partitioned_df = fingerprints_df.repartitionByRange(*_URL_KEY)
    staged_df = stage(
        partitioned_df.select(
            *_URL_KEY,
            *named_columns(page="struct(path, outline)", part="spark_partition_id()"),
        )
    )
    partition_window = "PARTITION BY host, part ORDER BY path"
    host_window = "PARTITION BY host ORDER BY part"
    preceding_frame = f"ROWS BETWEEN {num_neighbours} PRECEDING AND 1 PRECEDING"
    following_frame = f"ROWS BETWEEN 1 FOLLOWING AND {num_neighbours} FOLLOWING"
    neighbours_sql = f"collect_list(page) OVER ({partition_window} {{}})"
    local_df = staged_df.select(
        "*",
        *named_columns(
            before=neighbours_sql.format(preceding_frame),
            after=neighbours_sql.format(following_frame),
        ),
    )
    boundary_sql = (
        f"sort_array(collect_list(page) FILTER (WHERE size({{}}) < {num_neighbours}))"
    )
    boundaries_df = local_df.groupBy("host", "part").agg(
        *named_columns(
            lowest=boundary_sql.format("before"), highest=boundary_sql.format("after")
        )
    )
    cross_partition_cols = named_columns(
        below=f"flatten(collect_list(highest) OVER ({host_window} {preceding_frame}))",
        above=f"flatten(collect_list(lowest) OVER ({host_window} {following_frame}))",
    )
    neighbour_cols = named_columns(
        neighbours=f"slice(reverse(below || before), 1, {num_neighbours}) || slice(after || above, 1, {num_neighbours})"
    )
    return local_df.join(
        boundaries_df.select("host", "part", *cross_partition_cols), ["host", "part"]
    ).select(*_URL_KEY, *neighbour_cols)


def _compress_page_lines(pages: DataFrame) -> DataFrame:
    """Parse each page into ``Page`` fields, compressing the lines to reduce the size of their single shuffle."""

    def parse_and_compress(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor(level=1)
        for *key, html in iter_rows(batches):
            lines, *markup = extract_visible_lines(html or "")
            yield *key, compressor.compress("\n".join(lines).encode()), *markup

    schema = """page_id BIGINT, url STRING, host STRING, path STRING, lines BINARY, marks BINARY, boxes ARRAY<INT>,
        outer_boxes ARRAY<INT>"""
    return transform_batches(
        pages.select("page_id", "url", *_URL_KEY, "html"), parse_and_compress, schema
    )


def _detect_template(
    page: Page, path: str | None, neighbours: list[dict]
) -> tuple[str | None, set[int]]:
    """Return the path of the paired page and the indices of the template lines shared with it.

    A neighbour that contains every line is skipped as a duplicate. A line shared with the paired page must also appear
    in at least half of the other neighbours that share any lines, preferring those in the same directory. Otherwise
    the two pages are assumed to just quote the same text.
    """
    fingerprint = _hash_lines(page.lines)
    shared_by_path = {}
    for neighbour in sorted(
        neighbours, key=lambda other: -len(commonprefix([path, other["path"]]))
    ):
        shared_indices = longest_common_subsequence(
            fingerprint, np.frombuffer(neighbour["outline"], np.uint32)
        )
        if len(shared_indices) < len(fingerprint):
            shared_by_path[neighbour["path"]] = set(shared_indices)
    if not shared_by_path:
        return None, set()
    paired_path, *other_paths = shared_by_path
    directory = commonprefix([path, paired_path]).rpartition("/")[0] + "/"
    similar_paths = [other for other in other_paths if shared_by_path[other]]
    reference_sets = [
        shared_by_path[other]
        for other in [other for other in similar_paths if other.startswith(directory)]
        or similar_paths
    ]
    template_indices = {
        i
        for i in shared_by_path[paired_path]
        if 2 * sum(i in indices for indices in reference_sets) >= len(reference_sets)
    }
    return paired_path, template_indices - _find_quoted_paragraphs(
        page, list(shared_by_path.values())
    )


def _find_quoted_paragraphs(page: Page, shared_sets: list[set[int]]) -> set[int]:
    """Return the indices of ``article`` paragraphs that should not be treated as template even if shared.

    Articles can legitimately share sentences. A paragraph only counts as template if there are at least three
    neighbours, all of them contain it, and the paragraphs common to all make up less than half of the article.
    """
    paragraph_mask = ARTICLE | PROSE
    article_indices = {
        i
        for i, flags in enumerate(page.marks)
        if flags & (paragraph_mask | FURNITURE) == paragraph_mask
    }
    common_indices = (
        article_indices.intersection(*shared_sets) if len(shared_sets) >= 3 else set()
    )
    return (
        article_indices - common_indices
        if 2 * page.size_of(common_indices) < page.size_of(article_indices)
        else article_indices
    )
