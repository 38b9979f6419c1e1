"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lockstep.queries import (
    deletions,
    exports,
    extraction,
    feeds,
    linking,
    reconciling,
    streams,
    syncing,
    upkeep,
)

_MODULES = (
    syncing,
    extraction,
    reconciling,
    deletions,
    upkeep,
    exports,
    linking,
    feeds,
    streams,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
