"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries write their files and reports to a new directory under `spark.checkpoint.dir`. Where a result
can be expressed in plain SQL, the sibling `_sql` module provides a DuckDB reference query, and the
tests compare the two.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions from all modules in this package, keyed by name."""
    modules = (
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
