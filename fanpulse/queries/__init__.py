"""Predefined queries over a dataset directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

Datasets are never modified: queries that write or merge do a dry run on a copy in scratch space. Most queries
have a matching `<NAME>_SQL` constant with the equivalent DuckDB SQL, over views named after the dataset's
tables. The tests validate each query against this reference SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def sql_for(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or `None` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
