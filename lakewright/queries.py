"""Discovery of runnable queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "payments",
    "landing",
    "stations",
    "changes",
    "customers",
    "sales",
    "patterns",
    "governance",
)
PACKAGES = (
    *(f"lakewright.plans.{subject}" for subject in SUBJECTS),
    "lakewright.streaming",
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_package_queries(package: str) -> dict[str, Query]:
    return get_public_functions(import_module(f"{package}.queries"))


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
