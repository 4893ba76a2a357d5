"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimsift.queries import (
    cleaning,
    demographics,
    estimates,
    exploration,
    fraud,
    learned,
    quality,
    reports,
    samples,
    statistics,
    stored,
)

TOPICS = (
    reports,
    exploration,
    demographics,
    cleaning,
    statistics,
    samples,
    quality,
    fraud,
    estimates,
    stored,
    learned,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
