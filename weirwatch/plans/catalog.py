"""Discovery of predefined queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirwatch.plans import (
    datasets,
    logs,
    messages,
    readings,
    scoring,
    streams,
    training,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (datasets, readings, messages, training, scoring, streams, logs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def takes_workspace(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query accepts a `workspace` for persisting files between runs."""
    return "workspace" in inspect.signature(query).parameters
