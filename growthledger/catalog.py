"""Registry of predefined growth queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "buyers.queries",
    "buyers.views",
    "coupons.queries",
    "coupons.views",
    "maintenance.queries",
    "models.queries",
    "plans.queries",
    "points.queries",
    "points.views",
    "streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in `_MODULES`, keyed by name."""
    queries = {}
    for path in _MODULES:
        module = import_module(f"growthledger.{path}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
