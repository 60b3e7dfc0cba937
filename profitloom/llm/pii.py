"""Mask PII and the terms that could re-identify it.

Masking an address is of little use if a rare name next to it occurs nowhere else. Following Sánchez and Batet
("C-sanitized: a privacy model for document redaction and sanitization", 2016), disclosure risk is the pointwise mutual
information of a term and an entity, normalised by the entity's information content and estimated from the corpus.
Entities and terms are counted by hash, so none is written to shared storage in plaintext.
"""

from collections.abc import Collection, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns
from profitloom.llm.bloom import BloomFilter
from profitloom.llm.rows import HASH_KEY_SQL, select_texts
from profitloom.llm.tasks import iter_rows, transform_batches, transform_rows
from profitloom.llm.words import (
    WORD_PATTERN,
    hash_keys,
    replace_spans,
    iter_partial_counts,
    tokenize,
)
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage, stage_and_clean_up
from profitloom.sources.sieve import Sieve

# The lookbehinds only skip match attempts that cannot succeed, avoiding quadratic time on long runs of characters.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
ENTITY_KINDS = tuple(_PATTERNS)

# Matches every text that contains an entity, so non-matching texts can be passed through without leaving the JVM.
_ENTITY_PREFILTER = "contains(text, '@') OR text RLIKE '[0-9][ ().0-9-]{6}'"
_SPANS_SCHEMA = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, replacement: STRING>>"
)
_STEM_LENGTH = 3
# A text is in an entity's home set if its weight is within this factor of the entity's highest-weight text. The value
# does not affect results.
_HOME_RANGE = 16


class Entity(NamedTuple):
    """A PII match: its kind, its span in code points, and its normalised value."""

    kind: str
    start: int
    end: int
    value: str


def find_entities(text: str) -> list[Entity]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers, sorted by start and kind."""
    entities = (
        Entity(kind, *match.span(), value)
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if (value := _normalize_entity(kind, match[0]))
    )
    return sorted(entities, key=lambda entity: entity.start)


def sanitize(
    docs: DataFrame, max_disclosure: float = 0.8, smoothing: float = 1.0
) -> DataFrame:
    """Mask every entity found by ``find_entities`` and every term that discloses an entity in the same document.

    A term and an entity co-occur if a document contains both, at any distance. Each occurrence of a disclosing term is
    generalised to its prefix (``zur*``), or removed if the prefix also discloses the entity. Documents without an
    entity are unchanged.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        max_disclosure: Fraction of an entity's information content at or above which a term is masked. A term that
            occurs only with the entity approaches 1 as co-occurrences grow, and equals 1 without smoothing.
        smoothing: Pseudo-count that guards against chance co-occurrence. Each term is treated as occurring in this
            many extra documents, which contain the entity at the corpus base rate. With the defaults, a single
            co-occurrence can reach the threshold in a corpus of about 30 documents or more.

    Returns one row per input row: ``doc_id``, the sanitised ``text``, and ``spans`` of ``kind``, ``start``, ``end``
    (code points in the original, end exclusive) and ``replacement``, sorted by start and kind. Terms have kind
    ``term``.

    A null or empty text yields empty text and no spans, and very long texts are not truncated. Entities of different
    kinds may overlap, and all are listed. Duplicate rows each count as a document and get the same result. ``doc_id``
    is passed through and may be null. Other columns are ignored, and empty input returns no rows.
    """
    rows = select_texts(docs)
    candidates = rows.filter(_ENTITY_PREFILTER).select(
        "doc_id", "text", *named_columns(text_key=HASH_KEY_SQL.format("text"))
    )
    disclosing_terms = stage_and_clean_up(
        docs.sparkSession,
        lambda: _find_disclosing_terms(
            rows, stage(_get_texts_with_entities(candidates)), max_disclosure, smoothing
        ),
    )
    docs_to_mask = join_lookup(
        candidates, disclosing_terms, ["text_key"], "left"
    ).select("doc_id", "text", "terms")
    clean_docs = rows.filter(f"NOT ({_ENTITY_PREFILTER})").select(
        "doc_id", "text", *named_columns(spans=f"CAST(array() AS {_SPANS_SCHEMA})")
    )
    return transform_rows(
        docs_to_mask,
        _mask_document,
        f"doc_id BIGINT, text STRING, spans {_SPANS_SCHEMA}",
    ).unionByName(clean_docs)


def _normalize_entity(kind: str, match: str) -> str | None:
    """Return the canonical form of the match, or None if it fails validation."""
    if kind == "email":
        return match.lower()
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
        return (
            ".".join(octets)
            if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
            else None
        )
    digits = "".join(filter(str.isdigit, match))
    if kind == "card":
        return digits if 12 <= len(digits) <= 19 and _passes_luhn(digits) else None
    return f"+{digits}" if 9 <= len(digits) <= 15 else None


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _stem(term: bytes) -> bytes:
    prefix = term[:_STEM_LENGTH]
    return (
        prefix if prefix.isascii() else term.decode()[:_STEM_LENGTH].encode()
    ) + b"*"


def _with_stems(terms: set[bytes]) -> set[bytes]:
    return terms.union(map(_stem, terms))


def _hash_keys(values: Collection[bytes]) -> np.ndarray:
    return hash_keys(values).view(np.int64)


def _find_terms_outside_entities(
    text: str, entities: list[Entity]
) -> list[tuple[int, int, bytes]]:
    """Return ``(start, end, term)`` for every word that is not fully covered by entities."""
    covered = bytearray(len(text))
    for entity in entities:
        covered[entity.start : entity.end] = b"\1" * (entity.end - entity.start)
    words = (
        (*match.span(), term)
        for match, term in zip(WORD_PATTERN.finditer(text), tokenize(text))
    )
    return [word for word in words if covered.find(0, word[0], word[1]) >= 0]


def _get_texts_with_entities(rows: DataFrame) -> DataFrame:
    """Return one row per distinct text with an entity: its ``entities``, ``terms`` (with stems) and ``copies``."""

    def extract_hashes(text_key: bytes, text: str) -> Iterator[tuple]:
        if values := {entity.value.encode() for entity in find_entities(text)}:
            yield text_key, sorted(_hash_keys(values).tolist()), sorted(
                _hash_keys(_with_stems(set(tokenize(text)))).tolist()
            )

    schema = "text_key BINARY, entities ARRAY<BIGINT>, terms ARRAY<BIGINT>"
    extracted = transform_rows(rows.select("text_key", "text"), extract_hashes, schema)
    return extracted.groupBy("text_key", "entities", "terms").agg(
        *named_columns(copies="count(*)")
    )


def _build_entity_mentions(holders: DataFrame) -> DataFrame:
    """Return one row per ``text_key`` and ``entity``, with the entity's document frequency and ``home``.

    A text's weight is its entity count times its term count. An entity's home set is its highest-weight texts, such as
    all versions of a contact directory; ``home`` is a digest of that set and ``is_home`` flags its members. Entities
    that occur in exactly the same texts have the same disclosing terms, so only one representative is kept.
    """
    weight_col = named_columns(weight="bigint(size(entities)) * size(terms)")
    mentions = holders.select(
        "text_key", "copies", *weight_col, *named_columns(entity="explode(entities)")
    )
    digest_sql = (
        "struct(bit_xor(xxhash64(0, text_key)), bit_xor(xxhash64(1, text_key)))"
    )
    entity_stats = mentions.groupBy("entity").agg(
        *named_columns(
            with_entity="sum(copies)", texts=digest_sql, heaviest="max(weight)"
        )
    )
    representatives = entity_stats.groupBy("texts", "with_entity", "heaviest").agg(
        *named_columns(entity="min(entity)")
    )
    is_home_col = named_columns(is_home=f"weight * {_HOME_RANGE} >= heaviest")
    flagged = stage(
        join_lookup(mentions, representatives, ["entity"]).select(
            "text_key", "entity", "with_entity", *is_home_col
        )
    )
    return join_lookup(
        flagged,
        flagged.filter("is_home")
        .groupBy("entity")
        .agg(*named_columns(home=digest_sql)),
        ["entity"],
    )


def _find_disclosing_terms(
    rows: DataFrame, holders: DataFrame, max_disclosure: float, smoothing: float
) -> DataFrame:
    """Find, for each ``text_key``, the ``terms`` and stems that disclose one of its entities.

    All counts are document frequencies. Entities are never joined with the terms of their home set, since a contact
    directory would produce the cross product of its addresses and words. Those terms are instead counted once per home
    set. A pair that also co-occurs outside the home set adds the home count through a lookup; all other pairs are
    scored on the home count alone.
    """
    base_rate = f"(with_entity / {rows.count()})"

    def build_disclosure_filter(joint_count: str) -> str:
        conditional_prob = (
            f"({joint_count} + {smoothing}D * {base_rate}) / (with_term + {smoothing}D)"
        )
        return f"1 - try_divide(ln({conditional_prob}), ln({base_rate})) >= {max_disclosure}D - 1e-12"

    # The joint count is at most the smaller document frequency, so prune pairs that miss the threshold at that bound.
    may_disclose = build_disclosure_filter("least(with_entity, with_term)")
    mentions = stage(_build_entity_mentions(holders))
    entity_freqs_sql = ", ".join(
        f"{freq}L"
        for (freq,) in sorted(mentions.select("with_entity").distinct().collect())
    )
    terms = holders.select("text_key", "copies", *named_columns(term="explode(terms)"))
    doc_freqs = _compute_document_frequencies(
        rows, stage(terms.select("term").distinct())
    )
    doc_freqs = stage(
        doc_freqs.filter(
            f"exists(CAST(array({entity_freqs_sql}) AS ARRAY<BIGINT>), with_entity -> {may_disclose})"
        )
    )
    candidate_terms = stage(
        join_lookup(Sieve(doc_freqs, ["term"]).sift(terms), doc_freqs, ["term"])
    )

    home_term_keys = ["home", "with_entity", "term", "with_term"]
    home_texts = (
        mentions.filter("is_home").select("text_key", "home", "with_entity").distinct()
    )
    home_terms = stage(
        join_lookup(candidate_terms, home_texts, ["text_key"]).filter(may_disclose)
    )
    home_counts = home_terms.groupBy(*home_term_keys).agg(
        *named_columns(at_home="sum(copies)")
    )

    non_home_pairs = stage(
        join_lookup(
            candidate_terms, mentions.filter("NOT is_home"), ["text_key"]
        ).filter(may_disclose)
    )
    non_home_counts = non_home_pairs.groupBy("entity", *home_term_keys).agg(
        *named_columns(away="sum(copies)")
    )
    disclosing_pairs = stage(
        join_lookup(non_home_counts, home_counts, home_term_keys, "left").filter(
            build_disclosure_filter("away + ifnull(at_home, 0)")
        )
    )
    disclosing_home_terms = (
        home_counts.filter(build_disclosure_filter("at_home"))
        .select(*home_term_keys)
        .union(
            disclosing_pairs.filter("at_home IS NOT NULL")
            .select(*home_term_keys)
            .distinct()
        )
    )
    disclosing_terms = (
        join_lookup(non_home_pairs, disclosing_pairs, ["entity", "term"], "left_semi")
        .select("text_key", "term")
        .union(
            join_lookup(
                home_terms, disclosing_home_terms, home_term_keys, "left_semi"
            ).select("text_key", "term")
        )
    )
    return disclosing_terms.groupBy("text_key").agg(
        *named_columns(terms="collect_set(term)")
    )


def _compute_document_frequencies(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the corpus-wide document frequency of each given term and stem."""
    term_filter = BloomFilter.of(
        terms, lambda batch: batch["term"].to_numpy(), terms.count()
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for partial_counts in iter_partial_counts(
            _with_stems(set(tokenize(text))) for (text,) in iter_rows(batches)
        ):
            keys = _hash_keys(partial_counts)
            yield from compress(
                zip(keys.tolist(), partial_counts.values()),
                term_filter.might_contain(keys),
            )

    counts = transform_batches(
        rows.select("text"), count_terms, "term BIGINT, documents BIGINT"
    )
    return counts.groupBy("term").agg(*named_columns(with_term="sum(documents)"))


def _mask_document(
    doc_id: int | None, text: str, disclosing: list[int] | None
) -> Iterator[tuple]:
    entities = find_entities(text)
    spans = [
        (entity.kind, entity.start, entity.end, f"[{entity.kind}]")
        for entity in entities
    ]
    if disclosing:
        terms = _with_stems(set(tokenize(text)))
        disclosing_terms = set(compress(terms, np.isin(_hash_keys(terms), disclosing)))
        for start, end, term in _find_terms_outside_entities(text, entities):
            if term in disclosing_terms:
                use_stem = (
                    end - start > _STEM_LENGTH and _stem(term) not in disclosing_terms
                )
                spans.append(
                    (
                        "term",
                        start,
                        end,
                        _stem(term).decode() if use_stem else "[removed]",
                    )
                )
    spans.sort(key=lambda span: span[1])
    yield doc_id, replace_spans(text, (span[1:] for span in spans)), spans
