"""Discovery of named queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from freightlens import queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name
