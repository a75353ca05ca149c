"""Look up queries by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gravamen.queries import (
    intake,
    narratives,
    quality,
    reports,
    sampling,
    search,
    streams,
    topics,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    intake,
    sampling,
    search,
    warehouse,
    quality,
    reports,
    narratives,
    topics,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
