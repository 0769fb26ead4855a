"""Registry of the named queries in each ``queries`` module. A query takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "sources", "operators", "reports", "streaming", "learning")


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a subpackage's queries by name, in definition order."""
    module = import_module(f"shelfwright.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all subpackages by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
