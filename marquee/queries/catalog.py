"""Registry of queries, keyed by name."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.queries import (
    deliveries,
    features,
    incremental,
    models,
    releases,
    reports,
    requests,
    stores,
    streams,
    talent,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    deliveries,
    releases,
    talent,
    features,
    incremental,
    stores,
    requests,
    models,
    reports,
    streams,
)
_SIGNATURE = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
    if function.__annotations__.items() >= _SIGNATURE.items()
}


def equivalent_sql(name: str) -> str | None:
    """Return the equivalent SQL for a query, or None if it has none."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
