"""Tests that chunked and whole-file reads produce the same records, positions and validation results."""

import json
from random import Random

import pytest

from profitloom.operators import schema_drift
from profitloom.operators.package_checks import find_malformed_components
from profitloom.operators.package_reader import FULL_RECORD, read_components
from profitloom.operators.record_blocks import build_record_blocks
from profitloom.queries.catalog import QUERIES
from profitloom.skew import LARGE_GROUP_SETTING
from profitloom.sources.chunks import CHUNK_SETTING, split_into_chunks
from profitloom.sources.scratch import stage
from profitloom.sources.tables import SCHEMAS
from tests.plain_loader import Package, expected_rows
from tests.portfolio import APRIL
from tests.support import assert_same_rows, collect_rows, settings

CSV = "sku_metrics_current.csv"
JSON = "sku_metrics_current.json"
# Synthetic values that could be mistaken for the surrounding CSV or JSON syntax.
TRICKY_STRINGS = [
    "a,b",
    '"',
    '","',
    "\\",
    '\\"',
    "},{",
    "],[",
    '"rows":[',
    "line\r\nbreak",
    "桜😀",
]
TRICKY_STRINGS += [[1, [2, 3]], {"rows": [1, 2]}]


def stage_package_files(spark, files: list[tuple[str, str]]):
    rows = [(shop_id, APRIL, name, text) for shop_id, (name, text) in enumerate(files)]
    return stage(spark.createDataFrame(rows, SCHEMAS["package_files"]))


def generate_fuzzed_texts() -> list[tuple[str, str]]:
    """Generate random CSV with stray quotes and JSON of varied structure.

    About half of the JSON documents are intentionally corrupted at one position.
    """
    rng = Random(5)

    def generate_json_array() -> str:
        rows = [
            {
                "sku": n,
                "name": rng.choice(TRICKY_STRINGS),
                "x": rng.choice(TRICKY_STRINGS),
            }
            for n in range(rng.randrange(9))
        ]
        return json.dumps(
            rows, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    csv_tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "ab", "桜", "\n" * 9]
    headers = ("\n" * rng.choice([0, 40]) + "sku,name\n" for _ in range(150))
    files = [
        (CSV, header + "".join(rng.choices(csv_tokens, k=60))) for header in headers
    ]
    for _ in range(400):
        keys = rng.choices(
            ['"rows"', '"rows"', '"r\\u006fws"', '"other"', '"\\"rows"'],
            k=rng.randrange(4),
        )
        values = (
            rng.choice(
                [
                    generate_json_array(),
                    generate_json_array(),
                    generate_json_array(),
                    '{"a":1,"rows":[{},{}],"b":2}',
                ]
            )
            for _ in keys
        )
        text = (
            "{" + ",".join(map(" : ".join, zip(keys, values))) + "}"
            if keys
            else generate_json_array()
        )
        if rng.random() < 0.5:
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + rng.choice(["", *',"[]{}\\ '])
                + text[offset + rng.choice([0, 1, len(text)]) :]
            )
        files.append((JSON, text))
    row = '{"sku": "a long enough name"}'
    edge_cases = [
        f"[{row},]",
        f"[{row},,{row}]",
        f"[{row},{row}," + " " * 50 + "]",
        f"[{row},{row}]" * 2,
    ]
    return (
        files
        + [(JSON, text) for text in edge_cases]
        + [(JSON, "[" + " " * 50 + "]"), (CSV, "\n" * 50)]
    )


def parse_files(files_df) -> list[tuple]:
    return collect_rows(
        read_components(files_df, ["sku", FULL_RECORD]),
        "shop_id",
        "position",
        "entries",
        f"record.{FULL_RECORD}",
    )


def test_block_size_is_bounded_for_every_format(spark):
    rows = [
        {"sku": f"S{n}", "name": TRICKY_STRINGS[n % len(TRICKY_STRINGS)]}
        for n in range(2000)
    ]
    multiline_csv = "sku,name\n" + "".join(
        f'S{n},"one\n""two"",\nthree"\n' for n in range(2000)
    )
    files = [
        (CSV, multiline_csv),
        (JSON, json.dumps(rows)),
        (JSON, json.dumps({"n": [1, 2], "rows": rows}, indent=2)),
    ]
    with settings(spark, {CHUNK_SETTING: 500}):
        blocks = collect_rows(
            build_record_blocks(
                stage(split_into_chunks(stage_package_files(spark, files)))
            ),
            "shop_id",
            "block",
            "content",
        )

    assert max(len(content) for *_, content in blocks) < 1200
    for shop_id, (name, text) in enumerate(files):
        parsed_blocks = (
            Package({name: content}).parts["sku_metrics_current"]
            for block_shop_id, _, content in blocks
            if block_shop_id == shop_id
        )
        assert [record for block in parsed_blocks for record in block] == Package(
            {name: text}
        ).parts["sku_metrics_current"]


def test_json_takes_precedence_over_csv_regardless_of_chunking(spark):
    short_files = {CSV: "sku\ncsv", JSON: '[{"sku":"json"}]'}
    long_files = {CSV: "sku" + "\ncsv" * 30, JSON: json.dumps([{"sku": "json"}] * 30)}
    packages = [
        short_files | {CSV: long_files[CSV]},
        short_files | {JSON: long_files[JSON]},
        long_files | {JSON: long_files[JSON][:-1]},
    ]
    rows = [
        (shop_id, APRIL, *file)
        for shop_id, package in enumerate(packages)
        for file in package.items()
    ]
    with settings(spark, {CHUNK_SETTING: 40}):
        components_df = stage(
            read_components(
                spark.createDataFrame(rows, SCHEMAS["package_files"]), ["sku"]
            )
        )

    counts_df = (
        components_df.filter("position > 0").groupBy("shop_id", "record.sku").count()
    )
    assert collect_rows(counts_df) == [(0, "json", 1), (1, "json", 30)]
    assert collect_rows(find_malformed_components(components_df)) == [(2, APRIL, JSON)]


@pytest.mark.parametrize(
    "name",
    ["package_schema_drift", "top_profit_and_loss_makers", "package_loader_flags"],
)
def test_chunked_queries_match_reference_loader(spark, awkward_dir, name):
    with settings(
        spark,
        {
            CHUNK_SETTING: 150,
            LARGE_GROUP_SETTING: 4,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert_same_rows(
            collect_rows(QUERIES[name](spark, awkward_dir)),
            expected_rows(name, awkward_dir),
        )


def test_duplicate_keys_are_detected_without_broadcasting_records(spark, capsys):
    files_df = stage_package_files(
        spark, [(CSV, "sku,profit\nCAP,1\nMUG,2\nCAP,3\nCAP,4\n")]
    )
    drift_df = schema_drift.detect_schema_drift(
        stage(read_components(files_df, schema_drift.FIELDS))
    )
    assert [
        (row.records, row.first_position)
        for row in drift_df.collect()
        if row.finding == "repeated_key"
    ] == [(2, 3)]
    drift_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
