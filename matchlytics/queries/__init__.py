"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory holds tables and feeds as ``<name>.parquet`` and is treated as read-only. Queries that run
a job do so on a copy in the shared scratch directory and return the output read back from there.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "roster",
    "matches",
    "feeds",
    "champions",
    "players",
    "models",
    "streams",
    "steps",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
