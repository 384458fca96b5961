"""Ready-to-run queries: functions that take a session and a data directory and return a DataFrame.

Queries that write tables use a new scratch directory; call the underlying job directly to persist
them elsewhere. Where a query can be expressed in SQL, ``<NAME>_SQL`` next to it holds an
unoptimized reference implementation in DuckDB's dialect. The tests check the query against it.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Discover all query functions in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return queries
