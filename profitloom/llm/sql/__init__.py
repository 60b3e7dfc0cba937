"""DuckDB SQL reference implementations of some corpus queries, which the tests use to verify results."""

from importlib import resources


def get_query_sql(name: str) -> str:
    """Return the ``SELECT`` statement for the named query. It references the input tables by their own names."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
