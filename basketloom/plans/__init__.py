"""Named queries over a directory of tables. Each query is a function that takes `(spark, sf_dir)`.

If a query can be expressed in plain SQL, the adjacent `NAME_SQL` constant holds a straightforward
reference implementation in DuckDB's dialect. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
