"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last are filters that return the retained rows unchanged, with
all their columns. Null ids, languages and sources therefore pass through, extra columns may have any name, and empty
input gives empty output. Texts are never truncated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from profitloom.llm.decontamination import drop_contaminated
from profitloom.llm.exact_dedup import drop_exact_duplicates
from profitloom.llm.language_id import fit_language_model, filter_by_language_score
from profitloom.llm.near_dedup import drop_near_duplicates
from profitloom.llm.packing import pack_documents
from profitloom.llm.queries import END_OF_DOCUMENT_ID, table, tokenizer_file
from profitloom.sources.scratch import stage_and_clean_up


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages.

    Texts with no letters, including null and empty ones, are dropped. Duplicate rows get the same result. Ties between
    languages are broken by name, and the score must be strictly greater than its threshold.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null, empty and duplicate clean texts are kept.

    Rows are evaluated independently, with no tie-breaking: every row containing a contaminated passage is dropped.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the chunks into 2048-token sequences. Null text yields only the end-of-document id.

    Chunks of equal length are ordered deterministically, by document first, and placed using first-fit.
    """
    return pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_and_clean_up(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
