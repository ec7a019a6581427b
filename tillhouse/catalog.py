"""Signature-based discovery of queries that run directly on an export directory."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("analytics", "audits", "maintenance", "models", "plans", "sources")


def all_queries() -> dict[str, Query]:
    """Return every function in `_PACKAGES` that takes `(spark, source_dir)`, keyed by name."""
    queries = {}
    for package in (import_module(f"{__package__}.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "source_dir",
                ]:
                    queries[name] = func
    return queries
