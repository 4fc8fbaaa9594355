"""Catalog of named queries that take a Spark session and data directory and return a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "plans",
    "quality",
    "analytics",
    "identity",
    "models",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find the public functions whose only required parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for name in PACKAGES:
        package = import_module(f"orderloom.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries |= dict(
                inspect.getmembers(import_module(module_info.name), _is_query)
            )
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    params = inspect.signature(member).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
