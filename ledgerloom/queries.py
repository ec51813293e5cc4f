"""Discover all predefined queries by name.

A query takes a SparkSession and an input table directory and returns a DataFrame. Additional
arguments, such as the period, have defaults. Each package defines its own in a `queries` module.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "plans",
    "reports",
    "controls",
    "streaming",
    "network",
    "estimates",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        import_module(f"ledgerloom.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
