"""Tests for secret scanning and the scan ledger. All keys, tokens and passwords are synthetic."""

import random
import re
from dataclasses import replace

import pytest

from profitloom.llm.secret_scan import GENERIC_RULES, ScanLedger, scan_history
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import sort_rows

HEX = "0123456789abcdef" * 2
HISTORY_SCHEMA = "file STRING, revision INT, text STRING"


@pytest.fixture
def ledger(spark, tmp_path) -> ScanLedger:
    return ScanLedger(spark, str(tmp_path / "ledger"))


def collect_findings(df) -> list[tuple]:
    return sort_rows(
        (*row.path, [tuple(span) for span in row.spans]) for row in df.collect()
    )


def test_spans_match_reference_patterns_on_random_texts(spark, ledger):
    reference_rules = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    fragments = [
        *":=\"' g😀",
        "Token=",
        "api_key: ",
        "APIKEY",
        "passwd",
        "ſecret=",
        "AKIA",
        "XYZ123",
    ]
    fragments += [HEX[:15], HEX[:16]]
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(3000)]

    def reference_spans(text: str) -> list[tuple]:
        matches = (
            (kind, match, min_length)
            for kind, (pattern, min_length) in reference_rules.items()
            for match in re.finditer(pattern, text)
        )
        return sorted(
            (
                (kind, *match.span())
                for kind, match, min_length in matches
                if len(match[1]) >= min_length
            ),
            key=lambda span: span[1],
        )

    assert collect_findings(scan_history(make_documents(spark, rows), ledger)) == [
        (doc_id, reference_spans(text)) for doc_id, text in rows
    ]
    assert {
        span[0] for _, text in rows for span in reference_spans(text)
    } == reference_rules.keys()


def test_detects_each_secret_type_and_handles_edge_case_rows(spark, ledger):
    cases = [
        (f'😀 API_Key" = "{HEX}"', [("assign", 2, 46), ("hex", 14, 46)]),
        (f"password: short, {HEX[1:]}, AKIA{'X' * 11}, paſſword=longenough", []),
        ("token=secret: longenough", []),
        (f"AKIA{'X' * 12}", [("access", 0, 16)]),
        ("db://me:madeup1@host", [("url_password", 2, 16)]),
        (
            "-----BEGIN PRIVATE KEY-----\nAAAA\n-----END PRIVATE KEY----- rest",
            [("private_key", 0, 58)],
        ),
        (f"ghp_{'Z' * 36} xoxb-{'Z' * 20}", [("github", 0, 40), ("slack", 41, 66)]),
        (f"eyJ{'Z' * 8}.eyJ{'Z' * 8}.{'Z' * 16}", [("jwt", 0, 40)]),
        ("eyJ" * 100_000 + f" {HEX}", [("hex", 300_001, 300_033)]),
    ]
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [
        (100 + n, spans) for n, (_, spans) in enumerate(cases)
    ] * 2
    rows = EDGE_CASE_ROWS + [(100 + n, text) for n, (text, _) in enumerate(cases)] * 2
    assert collect_findings(
        scan_history(make_documents(spark, rows), ledger)
    ) == sort_rows(expected)


def test_scans_only_new_blobs_and_rule_versions(spark, ledger):
    def scan(rows, rules):
        findings = collect_findings(
            scan_history(
                spark.createDataFrame(rows, HISTORY_SCHEMA),
                ledger,
                ("file", "revision"),
                rules,
            )
        )
        return (
            findings,
            ledger.scans().selectExpr("sum(size(rule_versions))").first()[0],
        )

    rows = [("a", 1, HEX), ("a", 2, "cleaned"), ("b", 1, HEX)]
    hex_spans = [("hex", 0, 32)]
    assert scan(rows, GENERIC_RULES) == (
        [("a", 1, hex_spans), ("a", 2, []), ("b", 1, hex_spans)],
        6,
    )
    assert scan(rows, GENERIC_RULES)[1] == 6
    assert scan([("c", 1, HEX), ("c", 2, "new")], GENERIC_RULES) == (
        [("c", 1, hex_spans), ("c", 2, [])],
        9,
    )

    stricter_rules = (*GENERIC_RULES[:2], replace(GENERIC_RULES[2], min_length=40))
    assert scan(rows, stricter_rules) == (
        [("a", 1, []), ("a", 2, []), ("b", 1, [])],
        11,
    )
    ledger.record(ledger.scans())
    assert scan(rows[:1], GENERIC_RULES) == ([("a", 1, hex_spans)], 22)


def test_empty_input_returns_no_rows(spark, ledger):
    assert scan_history(make_documents(spark, []), ledger).count() == 0
