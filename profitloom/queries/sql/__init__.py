"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to compute expected results.

Each file is named after the result it computes and references the input tables by name. It can also select from any
other SQL file by name and call the macros in ``macros.sql``.
"""

import re
from functools import cache, partial
from graphlib import TopologicalSorter
from importlib import resources

_MACROS = "macros"


@cache
def _read_sql_files() -> dict[str, str]:
    entries = resources.files(__name__).iterdir()
    return {
        entry.name[:-4]: entry.read_text("utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def names() -> list[str]:
    """Return the sorted names of all SQL files, excluding the macros file."""
    return sorted(_read_sql_files().keys() - {_MACROS})


def render_sql(name: str) -> str:
    """Render the named file as a self-contained ``SELECT``, inlining its dependencies as CTEs and expanding macros."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql_files()[current]))
            & _read_sql_files().keys()
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_read_sql_files()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    for macro, parameters, body in re.findall(
        r"CREATE MACRO (\w+)\((.*?)\) AS\s+(.*?);",
        _read_sql_files()[_MACROS],
        re.DOTALL,
    ):
        sql = re.sub(
            rf"\b{macro}\(([^()]*)\)",
            partial(_expand_macro, parameters.split(", "), body),
            sql,
        )
    return sql


def _expand_macro(parameters: list[str], body: str, call: re.Match) -> str:
    arguments = dict(zip(parameters, call[1].split(", "), strict=True))
    return (
        "("
        + re.sub(
            rf"\b({'|'.join(parameters)})\b",
            lambda match: f"({arguments[match[1]]})",
            body,
        )
        + ")"
    )
