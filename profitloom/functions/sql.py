"""Helpers for building SQL strings and using them with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def evaluate_once(**expressions: str) -> Column:
    """Build named columns for ``select`` that are evaluated exactly once per row.

    Catalyst inlines a column's definition into every filter that references it, which repeats expensive parsing.
    It does not inline through a generator, so the expressions are wrapped in a single-row generator.
    """
    return F.expr(
        f"stack(1, {', '.join(expressions.values())}) AS ({', '.join(expressions)})"
    )


def explode_rows(*rows: Mapping[str, str]) -> Column:
    """Build a generator for ``select`` that expands each input row into the given rows of named expressions."""
    names = list(rows[0])
    values = ", ".join(row[name] for row in rows for name in names)
    return F.expr(f"stack({len(rows)}, {values}) AS ({', '.join(names)})")


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def sql_literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or a typed NULL for None."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(sql_literal(value) for value in values)


def record(*columns: str, **expressions: str) -> str:
    """Build a struct from existing columns followed by named expressions."""
    fields = {column: column for column in columns} | expressions
    return f"named_struct({', '.join(f'{sql_literal(name)}, {value}' for name, value in fields.items())})"


def case_when(value: str, branches: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that maps the string ``value`` to its SQL expression in ``branches``."""
    cases = " ".join(
        f"WHEN {sql_literal(key)} THEN {branch}" for key, branch in branches.items()
    )
    return f"CASE {value} {cases} ELSE {default} END"


def map_literals(
    value: str, mapping: Mapping[str, str | None], default: str = "NULL"
) -> str:
    """Build a CASE expression that maps the string ``value`` to its string literal in ``mapping``."""
    return case_when(
        value, {key: sql_literal(literal) for key, literal in mapping.items()}, default
    )


def only_if(condition: str, value: str) -> str:
    """Return ``value`` when the condition is true, otherwise null."""
    return f"CASE WHEN {condition} THEN {value} END"


def total(value: str, condition: str | None = None) -> str:
    """Sum ``value`` over the rows matching the optional condition, returning 0 instead of null if there are none."""
    return f"coalesce(sum({only_if(condition, value) if condition else value}), 0)"
