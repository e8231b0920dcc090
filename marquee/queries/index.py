"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.queries import (
    catalog,
    engagement,
    evaluation,
    features,
    models,
    monitoring,
    ratings,
    recommendations,
    requests,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    catalog,
    features,
    ratings,
    requests,
    models,
    recommendations,
    evaluation,
    monitoring,
    engagement,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
