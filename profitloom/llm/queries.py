"""Queries that run each corpus operator on a full table with production settings and return an auditable result."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from profitloom.functions.sql import named_columns, sql_literal, sql_literal_list
from profitloom.llm.decontamination import find_overlaps
from profitloom.llm.exact_dedup import mark_exact_duplicates
from profitloom.llm.html_extraction import extract_main_text
from profitloom.llm.language_id import fit_language_model, identify_languages
from profitloom.llm.line_dedup import drop_repeated_lines
from profitloom.llm.near_dedup import mark_near_duplicates
from profitloom.llm.packing import pack_documents
from profitloom.llm.pii import ENTITY_KINDS, sanitize
from profitloom.llm.quality import fit_quality_model, score_quality
from profitloom.llm.rows import select_typed_columns
from profitloom.llm.secret_scan import GENERIC_RULES, ScanLedger, scan_history
from profitloom.llm.source_divergence import audit_sources
from profitloom.llm.toxicity import fit_toxicity_model, score_toxicity
from profitloom.sources.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 1
TOXIC_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5

# Holdout split (a quarter of the documents) for evaluating the language and toxicity models.
_IS_HOLDOUT_QUARTER = "(crc32(string(doc_id)) % 4 <=> 2)"
# Holdout split (a third of the documents) for evaluating the quality model.
_IS_HOLDOUT_THIRD = "(crc32(string(doc_id)) % 3 <=> 1)"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        table(spark, data_dir, "documents"), tokenizer_file(), END_OF_DOCUMENT_ID
    )
    checksum_col = named_columns(ids_crc32="crc32(ids)")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        *checksum_col,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return mark_near_duplicates(table(spark, data_dir, "documents")).drop("row_key")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and the number of boilerplate lines removed."""
    extracted = extract_main_text(table(spark, data_dir, "pages"))
    length_col = named_columns(n_chars="bigint(length(text))")
    return extracted.select(
        "page_id", "url", "text", *length_col, "paired_path", "n_shared", "n_marked"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of PII and disclosing terms in each document."""
    return sanitize(table(spark, data_dir, "documents")).select(
        "doc_id", *_span_report_columns(ENTITY_KINDS)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return mark_exact_duplicates(table(spark, data_dir, "documents")).drop("row_key")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the newest copy, and return each document's line counts and remaining-text digest."""
    cleaned = drop_repeated_lines(
        table(spark, data_dir, "documents"), newest_first=True
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", *named_columns(kept_sha256="sha2(text, 256)")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    docs = select_typed_columns(
        table(spark, data_dir, "documents"),
        doc_id="BIGINT",
        text="STRING",
        lang="STRING",
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {_IS_HOLDOUT_QUARTER}"))
    )
    return predictions.select(
        "doc_id",
        *named_columns(held_out=_IS_HOLDOUT_QUARTER, lang_pred="lang"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = table(spark, data_dir, "documents")
    labels = select_typed_columns(
        table(spark, data_dir, "labels"), doc_id="BIGINT", toxic="INT"
    )
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(f"NOT {_IS_HOLDOUT_QUARTER}"))
    )
    return scored.select(
        "doc_id",
        *named_columns(
            held_out=_IS_HOLDOUT_QUARTER,
            score="score",
            predicted=f"int(score >= {TOXIC_THRESHOLD}D)",
        ),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, using a fresh scan ledger."""
    findings = scan_history(
        table(spark, data_dir, "documents"),
        ScanLedger(spark, new_scratch_path(spark, "secret-ledger")),
    )
    return findings.select(
        "path.doc_id", *_span_report_columns([rule.kind for rule in GENERIC_RULES])
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matched item ids."""
    overlaps = find_overlaps(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_cols = named_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        *item_cols,
        *named_columns(contaminated="n_hit > 0"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per language, each source's divergence from every other source and its overrepresented terms."""
    return audit_sources(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model trained without the holdout labels."""
    docs = table(spark, data_dir, "documents")
    labels = select_typed_columns(
        table(spark, data_dir, "labels"), doc_id="BIGINT", quality="INT"
    )
    scored = score_quality(
        docs, fit_quality_model(docs, labels.filter(f"NOT {_IS_HOLDOUT_THIRD}"))
    )
    prediction_cols = named_columns(
        held_out=_IS_HOLDOUT_THIRD,
        score="score",
        predicted=f"int(score >= {QUALITY_THRESHOLD}D)",
    )
    return scored.select("doc_id", *prediction_cols)


def _span_report_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the span count of each base kind, a digest of those spans, and all spans as a string."""

    def serialize_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, it -> concat_ws(':', it.kind, it.start, it.`end`)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, it -> it.kind = {sql_literal(kind)})))"
        for kind in base_kinds
    }
    base_spans_sql = f"filter(spans, it -> it.kind IN ({sql_literal_list(base_kinds)}))"
    return named_columns(
        **count_exprs,
        base_sha256=f"sha2({serialize_spans(base_spans_sql)}, 256)",
        spans=serialize_spans("spans"),
    )
