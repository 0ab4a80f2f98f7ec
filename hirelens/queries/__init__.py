"""Predefined queries: each takes a SparkSession and an input directory and returns a DataFrame.

Queries bind the operators and jobs to the input tables and the parameters in ``defaults``. A query
that loads or publishes data writes to a new directory under ``spark.checkpoint.dir`` and reads its
result back from there; the input tables are never modified.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests compare the queries against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirelens.queries import (
    audits,
    crawls,
    dashboard,
    feed,
    loads,
    market,
    models,
    skills,
    streams,
)

_LOAD_MODULES = (
    crawls,
    loads,
    feed,
    streams,
)
_MODULES = (*_LOAD_MODULES, audits, dashboard, market, skills, models)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
