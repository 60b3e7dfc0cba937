"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from profitloom.llm import pii
from profitloom.llm.pii import find_entities, sanitize
from profitloom.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import collect_by_key, sort_rows, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.. -+_(é😀a0",
    "a@b.c",
    "1.2",
    ".3.4",
    "255",
    "256",
    "007",
    "4242",
    "42424242",
    "+1 555",
    "0100",
]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "card":
        luhn_doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            12 <= len(digits) <= 19
            and (sum(digits[::-2]) + sum(luhn_doubled[d] for d in digits[-2::-2])) % 10
            == 0
        )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def test_entities_match_reference_patterns():
    rng = random.Random(0)
    kinds_seen = set()
    for _ in range(20_000):
        text = "".join(rng.choices(FRAGMENTS, k=10))
        expected = [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(kind, match[0])
        ]
        assert [entity[:3] for entity in find_entities(text)] == sorted(
            expected, key=lambda span: span[1]
        )
        kinds_seen.update(span[0] for span in expected)
    assert kinds_seen == REFERENCE_PATTERNS.keys()


def test_long_character_runs_are_scanned_in_linear_time():
    run_length = 300_000
    assert (
        find_entities(
            f"@ {'a' * run_length} {'1' * run_length} {'1 ' * run_length}+1{' ' * run_length}x {'9' * run_length}.1.1.1"
        )
        == []
    )


def test_quasi_identifiers_are_generalised_or_removed(spark):
    rows = [
        (doc_id, f"write to {generate_text(doc_id, 10)} in Zurich")
        for doc_id in range(100, 300)
    ]
    rows += [
        (1, "write to Quillon at q@mail.example in Zurbaran"),
        (2, "Zurbaran: Q@mail.example is Quillon"),
        (3, "😀 10.0.0.1 is the lonely router"),
        (4, "😀 10.0.0.1 is the lonely router"),
        (5, "Quillon has no address here"),
    ]
    result = collect_by_key(sanitize(make_documents(spark, rows)), "doc_id")
    # Even "at" is masked, because in this corpus it only occurs alongside the email address.
    assert result[1]["text"] == "write to [removed] [removed] [email] in zur*"
    assert result[2]["text"] == "zur*: [email] is [removed]"
    spans = [(span["kind"], span["start"], span["end"]) for span in result[2]["spans"]]
    assert spans == [("term", 0, 8), ("email", 10, 24), ("term", 28, 35)]
    assert result[3]["spans"] == [
        {"kind": "term", "start": 0, "end": 1, "replacement": "[removed]"},
        {"kind": "ip", "start": 2, "end": 10, "replacement": "[ip]"},
        {"kind": "term", "start": 11, "end": 13, "replacement": "[removed]"},
        {"kind": "term", "start": 14, "end": 17, "replacement": "[removed]"},
        {"kind": "term", "start": 18, "end": 24, "replacement": "[removed]"},
        {"kind": "term", "start": 25, "end": 31, "replacement": "[removed]"},
    ]
    assert all(result[doc_id]["text"] == text for doc_id, text in rows if doc_id >= 5)


@pytest.mark.parametrize("copies", [1, 1000])
def test_masks_name_that_occurs_in_one_distinct_text(spark, copies):
    rows = [
        (doc_id, f"write to {generate_text(doc_id, 10)} at home")
        for doc_id in range(100, 300)
    ]
    rows += [(1, "write to Quillon at q@mail.example")] * copies
    result = sanitize(make_documents(spark, rows)).filter("doc_id = 1")
    assert collect_rows(result, "text") == [("write to [removed] at [email]",)] * copies


def test_masks_name_regardless_of_distance_from_address(spark):
    filler = generate_text(0, 60)
    rows = [(doc_id, f"by {filler}") for doc_id in range(100, 300)]
    rows += [(doc_id, f"by Quillon {filler} q@mail.example") for doc_id in (1, 2)]
    rows += [(3, "by Zurbaran z@mail.example"), (4, "z@mail.example Zurbaran")]
    rows += [(5, f"z@mail.example {filler} Zurbaran")]
    result = collect_by_key(sanitize(make_documents(spark, rows)), "doc_id")
    assert result[1]["text"] == result[2]["text"] == f"by [removed] {filler} [email]"
    assert result[5]["text"] == f"[email] {filler} [removed]"


def assert_masking_matches_reference(
    spark, contents: list[tuple[list[str], list[str]]]
) -> None:
    """Check masked terms against brute-force co-occurrence counts, given one (words, addresses) pair per document."""

    @cache
    def disclosure_risk(word: str, address: str) -> float:
        prior = sum(address in addresses for _, addresses in contents) / len(contents)
        cooccurrences = [
            address in addresses for words, addresses in contents if word in words
        ]
        return math.log(
            (sum(cooccurrences) + prior) / (len(cooccurrences) + 1) / prior
        ) / -math.log(prior)

    rows = [
        (doc_id, ", ".join(words + addresses))
        for doc_id, (words, addresses) in enumerate(contents)
    ]
    result = collect_by_key(sanitize(make_documents(spark, rows)), "doc_id")
    assert any(
        span["kind"] == "term" for row in result.values() for span in row["spans"]
    )
    for (doc_id, text), (words, addresses) in zip(rows, contents):
        masked = [
            text[span["start"] : span["end"]]
            for span in result[doc_id]["spans"]
            if span["kind"] == "term"
        ]
        assert masked == [
            word
            for word in words
            if any(disclosure_risk(word, address) >= 0.8 for address in addresses)
        ]


def test_masked_terms_match_reference(spark):
    rng = random.Random(0)
    addresses = [
        [],
        [],
        ["10.0.0.1"],
        *([f"10.0.{n}.1", f"10.0.{n}.2"] for n in range(1, 40)),
    ]
    contents = [
        (generate_text(seed, 40).split(), sum(rng.sample(addresses, seed % 3), []))
        for seed in range(120)
    ]
    assert_masking_matches_reference(spark, contents + contents[:12] * 3)


def test_masking_matches_reference_for_overlapping_directories_and_small_pages(spark):
    rng = random.Random(1)

    def make_page(size: int) -> tuple[list[str], list[str]]:
        entry_ids = rng.sample(range(40), size)
        return [f"name{n}x" for n in entry_ids if rng.random() < 0.8], [
            f"10.0.{n}.1" for n in entry_ids
        ]

    pages = [make_page(size) for size in (35, 33, 30, 12, 9, *[3] * 15, *[1] * 50)]
    without_address = [([f"name{rng.randrange(400)}x"], []) for _ in range(400)]
    assert_masking_matches_reference(spark, pages + pages[::7] + without_address)


@pytest.fixture
def staged(monkeypatch):
    """Capture the paths and contents of the files staged by the PII operator."""
    files, tables = [], []

    def spy_stage(df):
        staged_df = stage(df)
        files.extend(
            Path(file.removeprefix("file:")) for file in staged_df.inputFiles()
        )
        tables.extend(map(pq.read_table, files[len(tables) :]))
        return staged_df

    monkeypatch.setattr(pii, "stage", spy_stage)
    return files, tables


def test_staged_data_scales_linearly_with_directory_and_has_no_plaintext_emails(
    spark, staged
):
    people = [f"name{n}x p{n}@mail.example" for n in range(500)]
    rows = [
        *enumerate(people),
        (500, ", ".join(people)),
        *((n, "names") for n in range(501, 1000)),
    ]
    files, tables = staged

    result = dict(collect_rows(sanitize(make_documents(spark, rows)), "doc_id", "text"))

    assert result[7] == "nam* [email]" and result[500] == ", ".join(
        ["nam* [email]"] * 500
    )
    assert sum(map(len, tables)) < 40 * len(people)
    assert not any("mail.example" in str(table.to_pylist()) for table in tables)
    assert not any(file.exists() for file in files)


def test_staged_data_scales_linearly_with_multiple_directory_versions(spark, staged):
    people = [f"name{n}x p{n}@mail.example" for n in range(500)]
    versions = [people, people[20:], people[:-50]]
    teams = [people[n : n + 4] for n in range(0, 500, 4)]
    pages = [*versions, *teams, *([person] for person in people)]
    rows = list(enumerate([*map(", ".join, pages), *["names"] * 500]))
    _, tables = staged

    result = dict(collect_rows(sanitize(make_documents(spark, rows)), "doc_id", "text"))

    assert all(
        result[doc_id] == ", ".join(["nam* [email]"] * len(page))
        for doc_id, page in enumerate(pages)
    )
    assert sum(map(len, tables)) < 20 * sum(map(len, pages))


def test_handles_edge_case_rows(spark):
    pii_rows = [
        (None, "+424242424242."),
        (20, "x " * 100_000 + "a@b.example"),
        *[(21, "call +1 555 010 0100")] * 2,
    ]
    masked_rows = [
        (None, "[phone]."),
        (20, "x " * 100_000 + "[email]"),
        *[(21, "[removed] [phone]")] * 2,
    ]
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS] + masked_rows
    assert collect_rows(
        sanitize(make_documents(spark, EDGE_CASE_ROWS + pii_rows)), "doc_id", "text"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert sanitize(make_documents(spark, [])).count() == 0
