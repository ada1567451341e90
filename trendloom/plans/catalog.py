"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendloom.plans import (
    audits,
    deliveries,
    evaluation,
    exploration,
    preparation,
    quotes,
    requests,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    deliveries,
    audits,
    preparation,
    exploration,
    training,
    evaluation,
    quotes,
    requests,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
