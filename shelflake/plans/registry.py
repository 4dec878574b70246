"""Registry of named queries."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from shelflake.plans import (
    curation,
    estimates,
    ingestion,
    listings,
    matching,
    prices,
    quality,
    raw_files,
    reports,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    raw_files,
    curation,
    reports,
    quality,
    listings,
    prices,
    estimates,
    matching,
    streams,
    steps,
)


def get_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: query
        for module in _MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_statements() -> dict[str, str]:
    """Return SQL statements keyed by query name, omitting queries without one."""
    constants = {
        name: value for module in _MODULES for name, value in vars(module).items()
    }
    statements = {name: constants.get(f"{name.upper()}_SQL") for name in get_queries()}
    return {name: sql for name, sql in statements.items() if sql}
