"""Query registry for running any query by name without writing Python."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from millrace import plans
from millrace.errors import JobError
from millrace.sources.tables import write_table

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """The queries of every subject. Each takes the session and the folder that holds the source tables."""
    domains = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{domain}.queries")
        for domain in domains
    )
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }


def get_query(queries: dict[str, Query], name: str) -> Query:
    """Look up a query by name. Raises `JobError` listing the available queries if the name is unknown."""
    if name not in queries:
        raise JobError(f"there is no query {name}; choose from {', '.join(queries)}")
    return queries[name]


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a query on a directory of source tables. If `output` is given, write the full result there as Parquet."""
    result = get_query(get_all_queries(), name)(spark, data)
    return write_table(result, output) if output else result
