"""Registry of built-in reports."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foreblock.queries import (
    backtests,
    blacklists,
    estimates,
    graph,
    live,
    logs,
    models,
)

Report = Callable[[SparkSession, str], DataFrame]


def get_reports() -> dict[str, Report]:
    """Return all public functions defined in the report modules, keyed by name."""
    return {
        name: function
        for module in (logs, blacklists, backtests, graph, models, live, estimates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
