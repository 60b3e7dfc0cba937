"""Tests for cell parsing, exact division, and CSV and JSON handling."""

import csv
import io
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

from profitloom.functions import arithmetic, cells, formats, periods, wording
from profitloom.functions.sql import sql_literal


def evaluate(spark, expression: str, rows: list, schema: str = "x STRING") -> list:
    values = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(values, schema)
        .selectExpr(expression)
        .collect()
    ]


def test_numbers_parse_as_decimals_rounded_to_six_places(spark):
    cases = {
        "-4.5": "-4.5",
        " +12\t\r\n": "12",
        "125E-3": "0.125",
        ".5": "0.5",
        "5.": "5",
        "-0": "0",
        "0e99": "0",
        "1e-999999999": "0",
        "0.0000005": "0",
        "0.0000015": "0.000002",
        "0.00000051": "0.000001",
        "999999999999.999999": "999999999999.999999",
    }
    assert evaluate(spark, cells.number("x"), list(cases)) == [
        Decimal(value) for value in cases.values()
    ]


def test_invalid_numbers_parse_as_null_or_zero(spark):
    texts = [
        None,
        "",
        "1 2",
        "5\f",
        *"n/a NaN Infinity 1,200.50 $5 (3.20) 1e12 1e999 ١٢ 5d .".split(),
    ]
    assert evaluate(spark, cells.number("x"), texts) == [None] * len(texts)
    assert evaluate(spark, cells.number_or_zero("x"), texts) == [0] * len(texts)


def test_period_is_parsed_from_first_month_range(spark):
    cases = {
        "04/01/2025 - 04/30/2025": date(2025, 4, 1),
        "Month 02/99/2024\t-00/00/0000 or 05/01/2025 - 05/31/2025": date(2024, 2, 1),
        "13/01/2025 - 13/31/2025, 06/01/2025-06/30/2025": date(2025, 6, 1),
        "4/1/25 - 4/30/25": None,
        "04/01/2025": None,
        None: None,
    }
    assert evaluate(
        spark,
        periods.month_range_to_period(periods.first_month_range("x")),
        list(cases),
    ) == list(cases.values())


def test_quotients_match_exact_fractions(spark):
    rng = Random(5)
    divisors = [
        Decimal(text)
        for text in ("0.3", "0.9", "8", "-16", "3200", "0.000001", "1234567.891")
    ]
    pairs = [
        (Decimal(rng.randint(-(10**7), 10**7)) / 1000, rng.choice(divisors))
        for _ in range(3000)
    ]
    exact_quotients = [
        Fraction(numerator) / Fraction(denominator) for numerator, denominator in pairs
    ]

    def evaluate_on_pairs(expression: str) -> list:
        return evaluate(spark, expression, pairs, "a DECIMAL(28, 6), b DECIMAL(28, 6)")

    assert (
        sum((quotient * 10**4).denominator == 2 for quotient in exact_quotients) > 100
    ), "the pairs must hold exact halves"
    assert evaluate_on_pairs(arithmetic.safe_ratio("a", "b")) == [
        float(quotient) for quotient in exact_quotients
    ]
    assert evaluate_on_pairs(
        arithmetic.round_to_cents(arithmetic.percent("a", "b"))
    ) == [float(round(100 * q, 2)) for q in exact_quotients]
    assert evaluate_on_pairs(arithmetic.decimal_ratio("a", "b", 6)) == [
        round(quotient, 6) for quotient in exact_quotients
    ]


def test_safe_ratio_is_null_for_zero_divisor_and_never_negative_zero(spark):
    ratios = evaluate(
        spark,
        arithmetic.safe_ratio("a", "b"),
        [(1, 0), (1, None), (0, -5)],
        "a INT, b INT",
    )
    assert list(map(repr, ratios)) == ["None", "None", "0.0"]


def test_csv_round_trips_and_matches_stdlib_reader(spark):
    rng = Random(7)
    rows = [
        tuple("".join(rng.choices('",\r\n\\ a#桜', k=rng.randint(1, 6))) for _ in "ab")
        for _ in range(500)
    ]
    line_expr = formats.format_csv_line(
        [formats.escape_csv_field("a"), formats.escape_csv_field("b")]
    )
    csv_texts = evaluate(
        spark, f"concat('b,a\\r\\n', {line_expr})", rows, "a STRING, b STRING"
    )

    assert [
        tuple(list(csv.reader(io.StringIO(text, newline="")))[1]) for text in csv_texts
    ] == rows
    assert [
        tuple(*records)
        for records in evaluate(
            spark, formats.parse_csv_records("x", ["b", "a"]), csv_texts
        )
    ] == rows


def test_strict_json_parsing_rejects_malformed_input_and_schema_mismatches(spark):
    # Every input except the first is intentionally invalid.
    texts = [
        '[{"a": "1"}]',
        '{"a": "1"}',
        '[{"a": "1"}',
        '[{"a": "1"}] x',
        "[{'a': '1'}]",
        "[1]",
        "",
        "null",
        "[]}",
    ]
    parsed = evaluate(
        spark, formats.parse_json_strict("x", "ARRAY<STRUCT<a STRING>>") + ".a", texts
    )
    assert parsed == [["1"]] + [None] * (len(texts) - 1)


def test_only_tokens_outside_json_strings_are_rewritten(spark):
    text = r'{"NaN \" 1": [1.10, -2e3, NaN, -Infinity, "3", true]}'
    rewritten = evaluate(
        spark,
        formats.quote_json_numbers(formats.replace_non_finite_numbers("x")),
        [text],
    )
    assert rewritten == [r'{"NaN \" 1": ["1.10", "-2e3", null, null, "3", true]}']


def test_render_template_formats_numbers_and_handles_nulls(spark):
    template = "It's {a:money}, {b:+money} or {b:pct} of {c:count}."
    rendered = evaluate(
        spark,
        wording.render_template(template),
        [(-1234.5, 2.0, None)],
        "a DOUBLE, b DOUBLE, c INT",
    )
    assert rendered == ["It's -$1,234.50, +$2.00 or 2.00% of n/a."]


def test_sql_literal_preserves_quotes_and_backslashes(spark):
    assert evaluate(spark, sql_literal("it's \\n"), ["unused"]) == ["it's \\n"]
