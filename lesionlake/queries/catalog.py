"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lesionlake.queries import (
    evaluation,
    exports,
    images,
    landing,
    metadata,
    models,
    runs,
    streams,
    training_set,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            metadata,
            landing,
            exports,
            training_set,
            images,
            models,
            evaluation,
            runs,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
