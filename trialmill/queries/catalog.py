"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trialmill.queries import (
    analysis,
    cleaning,
    collection,
    models,
    portfolio,
    reasons,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (
        collection,
        cleaning,
        warehouse,
        analysis,
        reasons,
        portfolio,
        models,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
