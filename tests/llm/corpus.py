"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "de": "sch ung ein ver keit ö ß tz pf ach".split(),
    "el": "κα το με λο πα σι νε ρο δι μα".split(),
}

# The operators' internal and output column names, plus a case variant of an input column and a duplicate name.
CONFLICTING_COLUMNS = """row_key row rank hash key key_hash key_digest count node root group found verdict prediction spans blob
    path host lines score kept ids start TEXT row_key""".split()


def generate_text(seed: int, words: int = 100, lang: str = "en") -> str:
    """Generate random text from a language's syllables. Texts with different seeds rarely share a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"changed{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def near_duplicates_with_boilerplate(num_pairs: int) -> list[tuple]:
    """Return rows where IDs 2n and 2n + 1 are near duplicates that share no word 5-gram beyond the common boilerplate."""
    texts = [
        f"{generate_text(0, 70)} {generate_text(seed + 1, 30)}"
        for seed in range(num_pairs)
    ]
    near_duplicates = [
        replace_words(text, *range(70, 100, 4)).replace("changed", f"pair{n}-")
        for n, text in enumerate(texts)
    ]
    return list(
        enumerate(text for pair in zip(texts, near_duplicates) for text in pair)
    )


LONG_TEXT = "\n".join(generate_text(1000 + line, 50) for line in range(1200))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, generate_text(1)),
    (None, None),
    (4, generate_text(1)),
    (5, generate_text(2)),
    (5, generate_text(2)),
    (6, generate_text(3)),
    (6, generate_text(4)),
    (7, LONG_TEXT),
    (8, "x" * 200_000),
    (-9, "Ünï çödé 😀 \x00 İß end."),
]


def make_documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test for name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.map`",
    )


def collect_ids_and_texts(df: DataFrame) -> list[tuple]:
    """Collect the first two columns of a ``make_documents`` DataFrame, asserting that the extra columns are preserved."""
    rows = df.collect()
    assert df.columns[-len(CONFLICTING_COLUMNS) - 1 :] == [
        *CONFLICTING_COLUMNS,
        "a.map",
    ]
    assert all(row[-2:] == ("extra", {1: 2}) for row in rows)
    return sorted((tuple(row[:2]) for row in rows), key=repr)
