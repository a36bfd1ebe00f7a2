"""Registry of named queries, discovered from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("plans", "streaming", "quality", "analytics", "models")


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a SparkSession and an archive directory."""
    modules = (import_module(f"cartlake.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
