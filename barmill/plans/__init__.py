"""Predefined queries over a directory of Parquet tables (see ``sources.tables``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Queries with an exact result have a matching ``..._SQL`` constant: a DuckDB reference query written
for clarity rather than performance. The tests compare each query against its reference.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
