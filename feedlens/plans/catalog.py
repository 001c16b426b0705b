"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans import (
    archive,
    classifiers,
    cluster_steps,
    clustering,
    live,
    post_steps,
    regions,
    reviews,
    sentiment_steps,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    live,
    archive,
    trends,
    regions,
    clustering,
    reviews,
    classifiers,
    post_steps,
    cluster_steps,
    sentiment_steps,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
