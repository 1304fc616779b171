"""Built-in queries: each takes a SparkSession and an extract directory, and returns a DataFrame.

Queries that write tables use a scratch warehouse; use ``starmart.plans`` to build a persistent one.
Where the result can be expressed in SQL, the query has a matching constant with an ``_SQL`` suffix.
It holds the equivalent DuckDB SQL over the same tables, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    audits,
    checks,
    columns,
    generated_star,
    loading,
    natural_star,
    predictions,
    refreshes,
    reports,
    reshaping,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    natural_star,
    generated_star,
    loading,
    refreshes,
    reshaping,
    columns,
    checks,
    audits,
    reports,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
