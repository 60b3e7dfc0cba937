"""Incremental secret scanning of versioned texts. Each distinct blob is scanned only once per rule version."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.sql import named_columns, sql_literal_list
from profitloom.llm.bloom import bloom_prefilter
from profitloom.llm.rows import select_typed_columns
from profitloom.llm.tasks import transform_rows
from profitloom.skew import join_lookup
from profitloom.sources import hadoop
from profitloom.sources.scratch import stage

_SCAN_SCHEMA = """blob BINARY, rule_versions ARRAY<STRING>,
    findings ARRAY<STRUCT<rule_version: STRING, kind: STRING, start: BIGINT, end: BIGINT>>"""


@dataclass(frozen=True)
class Rule:
    """A regex rule for one kind of secret.

    Reports the leftmost, non-overlapping matches whose ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A hash of all the rule's fields, so that any change triggers a rescan."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each finding, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{6,}+@"),
)


class ScanLedger:
    """Tracks which rule versions have scanned each blob, and the offsets of the findings. Secrets are never stored.

    Backed by an append-only Parquet directory. A single row records both a scan and its findings, so a job that fails
    midway leaves no inconsistent state, and duplicate scan records are harmless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def scans(self) -> DataFrame:
        """Return the recorded scans: ``blob``, ``rule_versions`` and ``findings``."""
        if not hadoop.exists(self.spark, self.folder):
            return self.spark.createDataFrame([], _SCAN_SCHEMA).limit(0)
        return self.spark.read.schema(_SCAN_SCHEMA).parquet(self.folder)

    def record(self, scans: DataFrame) -> None:
        """Append scan results to the ledger."""
        scans.write.mode("append").parquet(self.folder)


def scan_history(
    versions: DataFrame,
    ledger: ScanLedger,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = GENERIC_RULES + FORMAT_RULES,
) -> DataFrame:
    """Find secrets in every version of every text, skipping scans already recorded in the ledger.

    Each version is content-addressed by its SHA-256 hash, ``blob``. The (blob, rule version) pairs missing from the
    ledger are scanned once and recorded. The findings are then joined back to every path that references the blob.

    Args:
        versions: Rows with ``text`` and the path columns.
        ledger: The scan ledger to read from and append to.
        path_columns: The columns that locate a version, such as repository, file name and revision.
        rules: The rules to apply. Findings from other rules, or from other versions of these rules, are excluded.

    Returns one row per input row: ``path`` (a struct of the path columns), ``blob`` (hexadecimal) and ``spans`` of
    ``kind``, ``start`` and ``end`` (code points, end exclusive), sorted by start and then by rule order.

    Null text is treated as the empty blob, which has no spans, and long texts are not truncated. Paths are passed
    through, so they may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    types = dict(reversed(versions.dtypes))
    df = select_typed_columns(
        versions, **{name: types[name] for name in path_columns} | {"text": "STRING"}
    )
    path_expr = f"struct({', '.join(f'`{name}`' for name in path_columns)})"
    df = df.select(*named_columns(path=path_expr, text="ifnull(text, '')"))
    df = df.select("*", *named_columns(blob="ifnull(unhex(sha2(text, 256)), X'')"))
    blob_paths = stage(df.select("path", "blob"))
    rule_versions_expr = f"CAST(array({sql_literal_list(rule.version for rule in rules)}) AS ARRAY<STRING>)"

    unscanned = stage(
        _find_unscanned_blobs(blob_paths, ledger.scans(), rule_versions_expr)
    )
    if not unscanned.isEmpty():
        blobs = bloom_prefilter(
            df.select("blob", "text"), unscanned, "blob"
        ).dropDuplicates(["blob"])
        ledger.record(_scan_blobs(blobs.join(unscanned, "blob"), rules))

    findings = ledger.scans().selectExpr("blob", "inline(findings)")
    ranked = findings.select(
        "*", *named_columns(rank=f"array_position({rule_versions_expr}, rule_version)")
    ).filter("rank > 0")
    findings_by_blob = ranked.groupBy("blob").agg(
        *named_columns(
            found="sort_array(collect_set(struct(start, rank, kind, `end`)))"
        )
    )
    spans_expr = "transform(found, it -> struct(it.kind AS kind, it.start AS start, it.`end` AS `end`))"
    return join_lookup(blob_paths, findings_by_blob, ["blob"], "left").select(
        "path",
        *named_columns(blob="lower(hex(blob))", spans=f"ifnull({spans_expr}, array())"),
    )


def _find_unscanned_blobs(
    blob_paths: DataFrame, scans: DataFrame, rule_versions_expr: str
) -> DataFrame:
    """Return each blob not yet scanned by all current rules, with the missing rule versions."""
    scanned_versions = scans.groupBy("blob").agg(
        *named_columns(seen="flatten(collect_set(rule_versions))")
    )
    blobs = blob_paths.select("blob").distinct().join(scanned_versions, "blob", "left")
    missing = blobs.select(
        "blob",
        *named_columns(
            rule_versions=f"array_except({rule_versions_expr}, ifnull(seen, array()))"
        ),
    )
    return missing.filter("size(rule_versions) > 0")


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_blob(blob: bytes, text: str, rule_versions: list[str]) -> Iterator[tuple]:
        pending_rules = [
            (version, rules_by_version[version]) for version in rule_versions
        ]
        yield blob, rule_versions, [
            (version, rule.kind, *span)
            for version, rule in pending_rules
            for span in rule.spans(text)
        ]

    return transform_rows(
        blobs.select("blob", "text", "rule_versions"), scan_blob, _SCAN_SCHEMA
    )
