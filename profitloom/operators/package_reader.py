"""Parse analysis package files.

The input has ``shop_id``, ``period``, ``file_name`` and ``content``, with one row per file or, if a ``chunk`` column is
present, one row per chunk of a large file. In both cases large files are parsed in parallel, one block at a time.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from profitloom.functions.cells import is_number, number
from profitloom.functions.formats import (
    parse_csv_records,
    parse_json_strict,
    to_json_string,
    append_json_fields,
    quote_json_numbers,
    require_non_null_elements,
    starts_with_json_object,
    replace_non_finite_numbers,
)
from profitloom.functions.sql import (
    evaluate_once,
    let,
    named_columns,
    only_if,
    sql_literal,
    sql_literal_list,
    record,
    map_literals,
)
from profitloom.layout import LENSES, PACKAGE_FILE_KEY, RUN_KEY
from profitloom.operators.record_blocks import FILE_WINDOW, build_record_blocks
from profitloom.package_format import (
    COMPONENT_FILES,
    FILE_TO_COMPONENT,
    KNOWN_WARNING_CODES,
    LIST_FIELDS,
    TABLE_FIELDS,
    TEXT_FIELDS,
)
from profitloom.skew import join_lookup
from profitloom.sources.chunks import FILE_FORMAT_EXPR, split_into_chunks
from profitloom.sources.scratch import stage

FULL_RECORD = "whole"
"""Derived field holding the full record as a JSON object, including fields the package format does not define."""
FIELD_NAMES = "field_names"
"""Derived field listing all of a record's field names."""
NON_NUMERIC_FIELDS = "non_numbers"
"""Derived field listing the numeric fields in which a record has a non-numeric value."""

IS_FILE_ROW = "position = 0"

# Maps each entry kind to the components that contain it.
_COMPONENTS_BY_KIND = {
    "record": tuple(TABLE_FIELDS),
    "flag": ("anomaly_flags",),
    "warning": ("data_quality_warnings",),
}
_FILE_COLUMNS = (*PACKAGE_FILE_KEY, "component", "source_format")
_COMPONENT_EXPR = map_literals("file_name", FILE_TO_COMPONENT)
_JSON_SCALAR_PATTERN = r"^(?:[-0-9]|(?:true|false)\z)"
_NUMERIC_PATTERN = r"^-?[0-9][0-9.eE+-]*+\z"
_QUOTE_BEFORE_BRACKET_PATTERN = r'"(?=[{\[])'
_NUMERIC_FIELDS = sorted(
    {field for fields in TABLE_FIELDS.values() for field in fields} - TEXT_FIELDS
)
_FLAG_FIELDS = ("sku", "kind", "severity", "reason", "evidence")
_TOTALS_SCHEMA = (
    "STRUCT<gross STRING, profit STRING, units STRING, profit_margin_pct STRING>"
)
_LENS_BLOCK_SCHEMA = f"STRUCT<gross_pct STRING, profit_pct STRING, margin_pts STRING, baseline {_TOTALS_SCHEMA}>"
_BRIDGE_SCHEMA = "ARRAY<STRUCT<line STRING, delta STRING>>"


def _build_array_schema(fields: Sequence[str]) -> str:
    return f"ARRAY<STRUCT<{', '.join(f'{name} STRING' for name in fields)}>>"


def _parse_json_object(content: str) -> str:
    """Return SQL that parses a JSON object into a map of strings, or null if the content is not an object."""
    return parse_json_strict(
        quote_json_numbers(replace_non_finite_numbers(content)), "MAP<STRING, STRING>"
    )


def _parse_json_rows(json_expr: str, schema: str) -> str:
    as_object = parse_json_strict(json_expr, f"STRUCT<rows {schema}>")
    as_array = parse_json_strict(json_expr, schema)
    return f"IF({starts_with_json_object('content')}, {as_object}.rows, {as_array})"


def _full_record_expr(members: str) -> str:
    """Return SQL that serializes a record to JSON.

    Nested values and known text fields are preserved, known numeric fields are cast to numbers, and the type of any
    other field is inferred from its value.
    """
    is_inferred_scalar = f"m.key NOT IN ({sql_literal_list(sorted(TEXT_FIELDS))}) AND m.value RLIKE {sql_literal(_JSON_SCALAR_PATTERN)}"
    value = f"""CASE
        WHEN m.nested THEN m.value
        WHEN m.key IN ({sql_literal_list(_NUMERIC_FIELDS)}) THEN string(double({number("m.value")}))
        WHEN {is_inferred_scalar} AND {parse_json_strict("m.value", "STRING")} IS NOT NULL THEN m.value
    END"""
    member = f"concat({to_json_string('m.key')}, ':', coalesce({value}, {to_json_string('m.value')}))"
    return f"concat('{{', array_join(transform({members}, m -> {member}), ','), '}}')"


def _parse_json_members() -> str:
    """Return SQL for the members of each JSON table record: ``key``, string ``value`` and a ``nested`` JSON flag.

    When parsed as strings, an array is indistinguishable from a string containing one, and numbers lose their original
    formatting. A second parse resolves both by quoting numbers and prefixing strings that start with a bracket.
    """
    json_expr = replace_non_finite_numbers("content")
    schema = "ARRAY<MAP<STRING, STRING>>"
    marked_json = f"""regexp_replace({quote_json_numbers(json_expr)}, {sql_literal(_QUOTE_BEFORE_BRACKET_PATTERN)}, '"_')"""
    value = f"IF(probe RLIKE {sql_literal(_NUMERIC_PATTERN)}, probe, m.value)"
    member = record(key="m.key", value=value, nested="left(probe, 1) IN ('{', '[')")
    members = (
        f"zip_with(map_entries(plain), map_values(probes), (m, probe) -> {member})"
    )
    return f"zip_with({_parse_json_rows(json_expr, schema)}, {_parse_json_rows(marked_json, schema)}, (plain, probes) -> {members})"


def _parse_table_records(requested_fields: Sequence[str]) -> str:
    numeric_refs = {name: f"r.{name}" for name in _NUMERIC_FIELDS}
    non_numeric_checks = (
        only_if(f"{ref} IS NOT NULL AND NOT {is_number(ref)}", sql_literal(name))
        for name, ref in numeric_refs.items()
    )
    derived_exprs = {
        FULL_RECORD: _full_record_expr("r.members"),
        FIELD_NAMES: "r.members.key",
        NON_NUMERIC_FIELDS: f"array_compact(array({', '.join(non_numeric_checks)}))",
    }
    fields = [field for field in requested_fields if field not in derived_exprs]
    typed_exprs = {
        field: (
            f"r.{field}" if field in TEXT_FIELDS else f"double({number(f'r.{field}')})"
        )
        for field in fields
    }
    typed_exprs |= {
        field: derived_exprs[field]
        for field in requested_fields
        if field in derived_exprs
    }
    if NON_NUMERIC_FIELDS in requested_fields:
        fields = sorted({*fields, *_NUMERIC_FIELDS})
    json_records = require_non_null_elements(
        _parse_json_rows(
            quote_json_numbers(replace_non_finite_numbers("content")),
            _build_array_schema(fields),
        )
    )
    if (
        include_members := FULL_RECORD in requested_fields
        or FIELD_NAMES in requested_fields
    ):
        record_with_members = record(
            **{field: f"known.{field}" for field in fields}, members="members"
        )
        json_records = f"zip_with({json_records}, {_parse_json_members()}, (known, members) -> {record_with_members})"
    raw_records = f"IF(source_format = 'csv', {parse_csv_records('content', fields, include_members)}, {json_records})"
    return f"transform({raw_records}, r -> {record(**typed_exprs)})"


def _parse_annotated_entries(fields: Sequence[str], **annotations: str) -> str:
    """Return SQL that parses a JSON array into entries with ``fields``, ``raw`` text, annotations and the full record.

    Each annotation is a SQL expression that can reference ``entry`` and ``raw``.
    """
    json_expr = replace_non_finite_numbers("content")
    entry = record(
        "raw",
        **{field: f"entry.{field}" for field in fields},
        **{name: f"notes.{name}" for name in annotations},
        **{FULL_RECORD: append_json_fields("raw", "notes")},
    )
    entries = require_non_null_elements(
        parse_json_strict(json_expr, _build_array_schema(fields))
    )
    raw_texts = parse_json_strict(json_expr, "ARRAY<STRING>")
    return f"zip_with({entries}, {raw_texts}, (entry, raw) -> {let('notes', record(**annotations), entry)})"


def _parse_flags() -> str:
    evidence_kind = """CASE
        WHEN from_json(raw, 'evidence MAP<STRING, STRING>').evidence IS NOT NULL THEN 'structured'
        WHEN schema_of_variant(from_json(raw, 'evidence VARIANT').evidence) = 'STRING' THEN 'text'
        ELSE 'none'
    END"""
    return _parse_annotated_entries(_FLAG_FIELDS, evidence_kind=evidence_kind)


def _parse_warnings() -> str:
    is_known = f"ifnull(entry.code IN ({sql_literal_list(KNOWN_WARNING_CODES)}), false)"
    hint = map_literals("entry.code", KNOWN_WARNING_CODES)
    return _parse_annotated_entries(
        LIST_FIELDS["data_quality_warnings"], known=is_known, phrasing_hint=hint
    )


def read_components(
    files: DataFrame, table_fields: Sequence[str], only: Collection[str] | None = None
) -> DataFrame:
    """Parse package files into one row per file and one row per entry, optionally for ``only`` some components.

    An entry is a ``record``, ``flag`` or ``warning`` with a 1-based ``position`` in its file. The file-level row has
    position 0, the ``content`` and ``fields`` of a non-list component, and ``entries``, which is the component's size
    and is null if and only if it is malformed. A table's JSON file takes precedence over its CSV file even when
    malformed. Unrecognized files produce one row with a null ``component``, so their package still appears.
    """
    parsers = {
        "record": _parse_table_records(table_fields),
        "flag": _parse_flags(),
        "warning": _parse_warnings(),
    }
    if only is not None:
        file_names = [
            file_name
            for file_name, component in FILE_TO_COMPONENT.items()
            if component in only
        ]
        files = files.filter(f"file_name IN ({sql_literal_list(file_names)})")
        parsers = {
            kind: parser
            for kind, parser in parsers.items()
            if set(_COMPONENTS_BY_KIND[kind]) & set(only)
        }
    if "chunk" not in files.columns:
        files = split_into_chunks(files)
    unchunked_files = files.filter("chunk IS NULL")
    chunks = files.filter("chunk IS NOT NULL")
    if chunks.isEmpty():
        return _parse_contents(_deduplicate_component_files(unchunked_files), parsers)
    chunks = stage(chunks, wide=True)
    deduplicated_files = stage(
        _deduplicate_component_files(unchunked_files.union(chunks.filter("chunk = 0"))),
        wide=True,
    )
    blocks = build_record_blocks(
        join_lookup(
            chunks,
            deduplicated_files.filter("chunk = 0").select(*PACKAGE_FILE_KEY),
            PACKAGE_FILE_KEY,
            "left_semi",
        )
    )
    large_file_rows = _merge_parsed_blocks(
        stage(_parse_contents(blocks, parsers, "block"))
    )
    return _parse_contents(
        deduplicated_files.filter("chunk IS NULL"), parsers
    ).unionByName(large_file_rows, allowMissingColumns=True)


def _deduplicate_component_files(files: DataFrame) -> DataFrame:
    json_first_window = (
        f"PARTITION BY {', '.join(RUN_KEY)}, component ORDER BY file_name DESC"
    )
    component_columns = named_columns(
        component=_COMPONENT_EXPR, content=only_if("component IS NOT NULL", "content")
    )
    return (
        files.select(*PACKAGE_FILE_KEY, "chunk", *component_columns)
        .select(
            *PACKAGE_FILE_KEY,
            "chunk",
            "content",
            *named_columns(choice=f"row_number() OVER ({json_first_window})"),
        )
        .filter("choice = 1")
    )


def _parse_contents(
    contents: DataFrame, parsers: Mapping[str, str], *passthrough_columns: str
) -> DataFrame:
    """Parse each row's content as a complete file. ``parsers`` maps each entry kind to its parsing expression."""
    parsed = contents.select(
        "*", *named_columns(component=_COMPONENT_EXPR, source_format=FILE_FORMAT_EXPR)
    ).select(
        *_FILE_COLUMNS,
        *passthrough_columns,
        *named_columns(
            **{
                kind: only_if(_has_entry_kind_expr(kind), parser)
                for kind, parser in parsers.items()
            },
            fields=only_if(
                "component IN ('run_metadata', 'channel_metrics')",
                _parse_json_object("content"),
            ),
            content=only_if(
                f"component NOT IN ({sql_literal_list(TABLE_FIELDS | LIST_FIELDS)})",
                "content",
            ),
        ),
    )
    sizes = ", ".join(
        f"array_size({array_expr})" for array_expr in (*parsers, "map_keys(fields)")
    )
    text_length = only_if("component = 'report_context'", "length(content)")
    entry_arrays = ", ".join(f"ifnull({kind}, array())" for kind in parsers)
    return (
        parsed.select(
            "*", *named_columns(size=f"bigint(coalesce({sizes}, {text_length}))")
        )
        .selectExpr(
            "*",
            f"posexplode_outer(array_prepend(arrays_zip({entry_arrays}), NULL)) AS (place, entry)",
        )
        .select(
            *_FILE_COLUMNS,
            *passthrough_columns,
            "fields",
            "content",
            *named_columns(
                position="bigint(place)", entries=only_if("place = 0", "size")
            ),
            *named_columns(
                **{kind: f"entry.`{index}`" for index, kind in enumerate(parsers)}
            ),
        )
    )


def _merge_parsed_blocks(blocks: DataFrame) -> DataFrame:
    """Merge staged, parsed blocks into files with consecutive positions. One malformed block invalidates its file."""
    is_valid = f"entries > 0 OR (entries = 0 AND (source_format = 'csv' OR count(*) OVER ({FILE_WINDOW}) = 1))"
    sizes = blocks.filter(IS_FILE_ROW).select(
        "*", *named_columns(size=only_if(is_valid, "entries"))
    )
    counts = sizes.select(
        *_FILE_COLUMNS,
        "block",
        "position",
        *named_columns(
            before=f"sum(size) OVER ({FILE_WINDOW} ORDER BY block) - size",
            entries=only_if(
                f"bool_and(size IS NOT NULL) OVER ({FILE_WINDOW})",
                f"sum(size) OVER ({FILE_WINDOW})",
            ),
        ),
    )
    offsets = counts.filter("entries IS NOT NULL").select(
        *PACKAGE_FILE_KEY, "block", "before"
    )
    entries = blocks.filter(f"NOT {IS_FILE_ROW}").join(
        offsets, [*PACKAGE_FILE_KEY, "block"]
    )
    renumbered = entries.withColumn("position", entries.position + entries.before)
    return renumbered.unionByName(
        counts.filter("block = 0"), allowMissingColumns=True
    ).drop("block", "before")


def _has_entry_kind_expr(kind: str) -> str:
    return f"component IN ({sql_literal_list(_COMPONENTS_BY_KIND[kind])})"


def select_entries(components: DataFrame, kind: str) -> DataFrame:
    """Select the ``record``, ``flag`` or ``warning`` entries of parsed components and flatten their fields."""
    entries = components.filter(f"{_has_entry_kind_expr(kind)} AND NOT {IS_FILE_ROW}")
    return entries.select(
        *RUN_KEY, "component", "source_format", "position", f"{kind}.*"
    )


def read_tables(
    files: DataFrame, tables: Collection[str], fields: Sequence[str]
) -> DataFrame:
    """Read the records of the given table components, parsing only their files and the requested fields."""
    return select_entries(read_components(files, fields, only=tables), "record")


def read_list(files: DataFrame, kind: str) -> DataFrame:
    """Read the annotated ``flag`` or ``warning`` entries, parsing only their files."""
    return select_entries(
        read_components(files, ["sku"], only=_COMPONENTS_BY_KIND[kind]), kind
    )


def channel_metrics(files: DataFrame) -> DataFrame:
    """Every unbroken ``channel_metrics.json`` as blocks of texts: ``current``, and a change and a bridge per lens."""
    schemas = (
        {"current": _TOTALS_SCHEMA}
        | dict.fromkeys(LENSES, _LENS_BLOCK_SCHEMA)
        | {f"bridge_{lens}": _BRIDGE_SCHEMA for lens in LENSES}
    )
    parse_exprs = {
        name: f"from_json(blocks['{name}'], {sql_literal(schema)})"
        for name, schema in schemas.items()
    }
    return (
        files.filter(f"file_name = '{COMPONENT_FILES['channel_metrics']}'")
        .select(*RUN_KEY, evaluate_once(blocks=_parse_json_object("content")))
        .filter("blocks IS NOT NULL")
        .select(*RUN_KEY, *named_columns(**parse_exprs))
    )
