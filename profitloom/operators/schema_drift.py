"""Field-level schema drift detection for archived package records, against the package format."""

from pyspark.sql import DataFrame

from profitloom.functions.sql import (
    named_columns,
    only_if,
    sql_literal,
    sql_literal_list,
    record,
    case_when,
)
from profitloom.layout import RUN_KEY
from profitloom.operators.package_reader import (
    FIELD_NAMES,
    NON_NUMERIC_FIELDS,
    select_entries,
)
from profitloom.operators.rankings import TRENDS_TABLE
from profitloom.package_format import LIST_FIELDS, OPTIONAL_FIELDS, TABLE_FIELDS
from profitloom.skew import join_lookup

FIELDS = ("sku", "period_end", FIELD_NAMES, NON_NUMERIC_FIELDS)
"""The fields that must be read from the table components."""

_COMPONENT_KEY = (*RUN_KEY, "component")
_ALLOWED_FIELDS = TABLE_FIELDS | LIST_FIELDS
_REQUIRED_FIELDS = {
    name: [field for field in fields if field not in OPTIONAL_FIELDS]
    for name, fields in _ALLOWED_FIELDS.items()
}


def detect_schema_drift(components: DataFrame) -> DataFrame:
    """Return the ``records`` count and ``first_position`` per package, component, ``field`` and ``finding``.

    Findings are ``unknown`` (not in the format), ``absent`` (required but missing; a null value counts as present) and
    ``not_a_number``. A table's ``sku`` may also be a ``null_key`` or a ``repeated_key``. ``components`` must be staged.
    """
    records = select_entries(components, "record")
    schemas = records.selectExpr(
        *_COMPONENT_KEY,
        "position",
        FIELD_NAMES,
        NON_NUMERIC_FIELDS,
        "sku IS NULL AS lacks_key",
    )
    for kind in ("flag", "warning"):
        entries = select_entries(components, kind)
        schemas = schemas.union(
            entries.selectExpr(
                *_COMPONENT_KEY, "position", "json_object_keys(raw)", "array()", "false"
            )
        )
    findings = _find_field_drift(schemas).unionByName(_find_duplicate_keys(records))
    aggregates = named_columns(
        records="sum(records)", first_position="min(first_position)"
    )
    return findings.groupBy(*_COMPONENT_KEY, "field", "finding").agg(*aggregates)


def _find_field_drift(record_schemas: DataFrame) -> DataFrame:
    """Validate record schemas against the format. A file has few distinct schemas, so group first and check each once."""
    allowed, required = (
        case_when(
            "component",
            {
                name: f"array({sql_literal_list(fields)})"
                for name, fields in component_fields.items()
            },
        )
        for component_fields in (_ALLOWED_FIELDS, _REQUIRED_FIELDS)
    )
    checks = {
        "unknown": f"array_except({FIELD_NAMES}, {allowed})",
        "absent": f"array_except({required}, {FIELD_NAMES})",
        "not_a_number": f"array_intersect({NON_NUMERIC_FIELDS}, {required})",
        "null_key": "IF(lacks_key, array('sku'), array())",
    }
    findings = (
        f"transform({expr}, f -> {record(field='f', finding=sql_literal(name))})"
        for name, expr in checks.items()
    )
    schema_counts = record_schemas.groupBy(
        *_COMPONENT_KEY, FIELD_NAMES, NON_NUMERIC_FIELDS, "lacks_key"
    ).agg(*named_columns(records="count(*)", first_position="min(position)"))
    return schema_counts.selectExpr(
        *_COMPONENT_KEY,
        "records",
        "first_position",
        f"inline(concat({', '.join(findings)}))",
    )


def _find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return a finding for each record that duplicates an earlier key, without collecting a key's records into an array.

    Both sides of the join grow with the archive. Staged records compress so well that Spark would underestimate their
    size and broadcast millions of rows, so a hint forces a sort-merge join.
    """
    key = [*_COMPONENT_KEY, "sku", "month"]
    month = named_columns(month=f"IF(component = '{TRENDS_TABLE}', period_end, '')")
    keyed = records.select(*_COMPONENT_KEY, "sku", "position", *month).dropna()
    duplicate_keys = (
        keyed.groupBy(*key)
        .agg(*named_columns(first=only_if("count(*) > 1", "min(position)")))
        .dropna()
    )
    finding = named_columns(
        records="1L", first_position="position", field="'sku'", finding="'repeated_key'"
    )
    return (
        join_lookup(keyed, duplicate_keys.hint("merge"), key)
        .filter("position > first")
        .select(*_COMPONENT_KEY, *finding)
    )
