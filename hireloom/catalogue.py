"""Registry of the queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages that have a ``queries`` module, in pipeline order.
PACKAGES = (
    "extraction",
    "loading",
    "models",
    "plans",
    "marts",
    "quality",
    "history",
    "streaming",
    "matching",
    "learning",
)


def queries_of(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module."""
    module = import_module(f"hireloom.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in queries_of(package).items()
    }
