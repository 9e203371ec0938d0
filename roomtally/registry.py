"""Registry of chat room queries, discovered from the public functions of ``queries`` modules."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roomtally import jobs, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name. Each maps a session and a data directory to a DataFrame."""
    return {
        name: query
        for package in (jobs, plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".queries")
        for name, query in discover_queries(module.name).items()
    }


def discover_queries(module_name: str) -> dict[str, Query]:
    """Return the public functions defined in the given module, keyed by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if fn.__module__ == module_name and not name.startswith("_")
    }


def describe_query(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
