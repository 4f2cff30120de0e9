"""Discover the library's queries and look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from stockwright import plans, streaming

Query = Callable[..., DataFrame]


@cache
def all_queries() -> dict[str, Query]:
    """Return all public functions in the job packages that require only ``(spark, data_dir)``."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if _is_query(name, member):
                    queries[name] = member
    return queries


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _is_query(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    params = inspect.signature(member).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
