"""Predefined pipelines over a directory of case, trial, device and data lake tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. It reads the tables
described in the ``tables`` module and never modifies them: all writes go to a new working
directory. The constant below each plan is the equivalent DuckDB SQL; tests compare their results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SUPPORT_MODULES = ("sql_fragments", "tables", "workbench")


def find_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans in this package, keyed by name."""
    module_names = [
        name
        for _, name, _ in pkgutil.iter_modules(__path__)
        if name not in _SUPPORT_MODULES
    ]
    modules = [importlib.import_module(f".{name}", __name__) for name in module_names]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and list(inspect.signature(func).parameters) == ["spark", "data_dir"]
    }
