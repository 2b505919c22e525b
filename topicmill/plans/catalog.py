"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topicmill.plans import (
    consuming,
    content,
    delivery,
    groups,
    latency,
    monitoring,
    pods,
    producing,
    storage,
    topics,
)

_MODULES = (
    producing,
    consuming,
    topics,
    groups,
    content,
    delivery,
    latency,
    pods,
    storage,
    monitoring,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the reference DuckDB SQL for the named query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
