"""Entry points that run each job and report against a directory of input tables.

A query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a new
directory under spark.checkpoint.dir and return the written data, so they never modify their input.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from peerlake.queries import (
    analytics,
    changes,
    lake,
    ledger,
    quality,
    reviews,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (lake, warehouse, ledger, quality, changes, analytics, reviews)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
