"""Registry of built-in queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from salesmart.queries import (
    analytics,
    answers,
    bronze,
    estimates,
    gold,
    quality,
    silver,
    streams,
    upkeep,
)

QUERY_MODULES = (
    bronze,
    silver,
    gold,
    upkeep,
    answers,
    analytics,
    quality,
    estimates,
    streams,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions keyed by name, in layer order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
