"""Test helpers for collecting and comparing query results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from fractions import Fraction

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from profitloom.queries import sql
from profitloom.sources.tables import SCHEMAS


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows as dictionaries indexed by the key columns, asserting that keys are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[column] for column in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(query_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL file in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(sql.render_sql(query_name))
        return [column[0] for column in result.description], result.fetchall()


def _is_inexact(value: object) -> bool:
    return isinstance(value, float | Decimal | Fraction)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, rounding the sort keys so floating-point error does not affect the order."""

    def sort_key(value: object) -> tuple:
        return (
            (0,)
            if value is None
            else (1, round(float(value), 7) if _is_inexact(value) else value)
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order. Doubles are compared with a tolerance, all other values exactly."""

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return (
                math.isclose(actual_value, expected_value, rel_tol=1e-12, abs_tol=1e-12)
                and repr(actual_value) != "-0.0"
            )
        return actual_value == expected_value

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
