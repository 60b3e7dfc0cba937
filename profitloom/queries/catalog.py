"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from profitloom.queries import (
    anomalies,
    archive,
    comparisons,
    estimates,
    history,
    jobs,
    landing,
    packages,
    quality,
    sheets,
    skus,
    streams,
)

_QUERY_MODULES = (
    jobs,
    landing,
    sheets,
    skus,
    comparisons,
    quality,
    anomalies,
    history,
    packages,
    archive,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
