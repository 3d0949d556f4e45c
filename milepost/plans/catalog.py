"""Named query discovery: every public function defined in a subject-area package is a query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import (
    archives,
    estimates,
    geography,
    ingestion,
    monitoring,
    streams,
    traffic,
    warehouse,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    archives,
    warehouse,
    monitoring,
    traffic,
    weather,
    geography,
    streams,
    estimates,
)


def named_queries() -> dict[str, Query]:
    """Return the queries keyed by name, in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
