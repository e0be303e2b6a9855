"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    attribution,
    behaviour,
    loading,
    models,
    monitoring,
    quality,
    sessions,
    staging,
    streams,
    summaries,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    validation,
    quality,
    staging,
    sessions,
    attribution,
    monitoring,
    behaviour,
    summaries,
    models,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
