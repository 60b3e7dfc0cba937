"""SQL expressions for parsing and serializing CSV and JSON files stored in a string column.

Spark's file readers assume one header per dataset and silently tolerate malformed input. Each package file has its
own header and may be truncated, and callers need to detect which files are.
"""

from collections.abc import Sequence

from profitloom.functions.sql import let, only_if, sql_literal, sql_literal_list, record

# RFC 4180. The quantifiers are possessive, so a field of any length is matched without recursion or backtracking.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_CSV_RECORD = rf"(?=[^\r\n]){_CSV_FIELD}(?:,{_CSV_FIELD})*+"
_ENCLOSING_QUOTES = rf'^"({_QUOTED_TEXT})"?'
_NEEDS_QUOTES = r'[",\r\n]'

# The _NEXT_* patterns resume at the end of the previous match and skip JSON strings, so they only match unquoted tokens.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_JSON_NUMBER = rf'\G((?:[^"0-9-]++|{_JSON_STRING})*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)'
_NEXT_NON_FINITE = rf'\G((?:[^"NI-]++|-(?!I)|{_JSON_STRING})*+)(?:NaN|-?Infinity)'
_OBJECT_OPENING = r"^\s*\{"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'damage')"
)


def parse_csv_records(
    text: str, fields: Sequence[str], include_members: bool = False
) -> str:
    """Parse CSV into an array of structs of strings, using the file's header. Empty cells and missing fields are null.

    With ``include_members``, each struct also has a ``members`` array listing every cell as ``key`` (its header),
    ``value`` and ``nested`` (always false).
    """
    indices = f"transform(array({sql_literal_list(fields)}), f -> size(header) - int(array_position(reverse(header), f)))"
    cell_template = "IF(places[{0}] < size(header) AND get(cells, places[{0}]) != '', get(cells, places[{0}]), NULL)"
    columns = {field: cell_template.format(index) for index, field in enumerate(fields)}
    if include_members:
        member = record(
            key="name",
            value="IF(get(cells, n) != '', get(cells, n), NULL)",
            nested="false",
        )
        columns["members"] = f"transform(header, (name, n) -> {member})"
    rows = f"transform(slice(lines, 2, size(lines)), line -> {let('cells', _split_csv_line('line'), record(**columns))})"
    with_header = let(
        "header", _split_csv_line("get(lines, 0)"), let("places", indices, rows)
    )
    return let(
        "lines",
        f"regexp_extract_all({text}, {sql_literal(_CSV_RECORD)}, 0)",
        with_header,
    )


def first_csv_record(text: str) -> str:
    """Extract the first CSV record verbatim, or an empty string if there is none."""
    return f"regexp_extract({text}, {sql_literal(_CSV_RECORD)}, 0)"


def _split_csv_line(line: str) -> str:
    unquoted = f"""replace(regexp_replace(raw, {sql_literal(_ENCLOSING_QUOTES)}, '$1'), '""', '"')"""
    raw_cells = (
        f"regexp_extract_all(concat(',', {line}), {sql_literal(f',({_CSV_FIELD})')}, 1)"
    )
    quote_aware_split = (
        f"""transform({raw_cells}, raw -> IF(startswith(raw, '"'), {unquoted}, raw))"""
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def escape_csv_field(text: str) -> str:
    """Escape a string as a CSV field, quoting it only when necessary."""
    return f"""IF({text} RLIKE {sql_literal(_NEEDS_QUOTES)}, concat('"', replace({text}, '"', '""'), '"'), {text})"""


def format_csv_line(cells: Sequence[str]) -> str:
    """Join cells into a CSV record, writing nulls as empty fields."""
    return f"array_join(array({', '.join(cells)}), ',', '')"


def starts_with_json_object(json: str) -> str:
    """Check whether the JSON text starts with an opening brace, ignoring leading whitespace."""
    return f"{json} RLIKE {sql_literal(_OBJECT_OPENING)}"


def replace_non_finite_numbers(text: str) -> str:
    """Replace the unquoted ``NaN`` and ``Infinity`` tokens that some JSON writers emit with null."""
    replaced = f"regexp_replace({text}, {sql_literal(_NEXT_NON_FINITE)}, '$1null')"
    return f"IF(contains({text}, 'NaN') OR contains({text}, 'Infinity'), {replaced}, {text})"


def quote_json_numbers(json: str) -> str:
    """Quote every JSON number to preserve its formatting. Spark would otherwise read ``1.10`` as the string ``1.1``."""
    return f"""regexp_replace({json}, {sql_literal(_NEXT_JSON_NUMBER)}, '$1"$2"')"""


def parse_json_strict(text: str, data_type: str) -> str:
    """Parse JSON as ``data_type``. Return null on truncated input, trailing content or a schema mismatch.

    ``from_json`` alone accepts an object where an array is expected and ignores anything after the first value. The
    text is therefore wrapped in an envelope object, which must parse to exactly its two expected keys. The keys are
    derived from a hash of the text, so the input cannot spoof them.
    """
    envelope = (
        """concat('{"envelope":{"', seal, '":', json, ',"end', seal, '":null}}')"""
    )
    schema = sql_literal(f"envelope MAP<STRING, {data_type}>, damage STRING")
    is_valid = "parsed.damage IS NULL AND map_keys(parsed.envelope) = array(seal, concat('end', seal))"
    value = only_if(is_valid, "map_values(parsed.envelope)[0]")
    unwrapped = let(
        "parsed", f"from_json({envelope}, {schema}, {_STRICT_JSON_OPTIONS})", value
    )
    return let("json", text, let("seal", "hex(xxhash64(json))", unwrapped))


def to_json_string(text: str) -> str:
    """Serialize a nullable string as a JSON value."""
    return f"btrim(to_json(array({text})), '[]')"


def append_json_fields(json_object: str, fields: str) -> str:
    """Append the fields of a struct to a compact JSON object."""
    fields_json = f"to_json({fields})"
    merged = f"concat(left({json_object}, length({json_object}) - 1), ',', substr({fields_json}, 2))"
    return f"IF({json_object} = '{{}}', {fields_json}, {merged})"


def require_non_null_elements(array: str) -> str:
    """Return the parsed JSON array, or null if any element is null."""
    return let(
        "entries",
        array,
        only_if("forall(entries, entry -> entry IS NOT NULL)", "entries"),
    )
