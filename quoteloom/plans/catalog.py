"""Discover the predefined queries and look them up by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from quoteloom import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Find every public function in this package that takes `spark` and `data_dir` and returns a DataFrame."""
    modules = (
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
