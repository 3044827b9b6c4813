"""Look up queries and their reference SQL by name."""

import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from decimal import Decimal
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from frostlane.sources.tables import Tables

Query = Callable[[SparkSession, str], DataFrame]

_SUBPACKAGE_NAMES = ("plans", "quality", "jobs", "streaming", "learning")
_PACKAGES = tuple(f"frostlane.{subpackage}" for subpackage in _SUBPACKAGE_NAMES)
_QUERY_PREFIX = "query_"


def discover_queries() -> dict[str, Query]:
    """Return the library's `query_<name>(spark, location)` functions, keyed by `<name>`."""
    modules = [
        import_module(f"{package}.{module_info.name}")
        for package in _PACKAGES
        for module_info in pkgutil.iter_modules(import_module(package).__path__)
    ]
    return {
        name.removeprefix(_QUERY_PREFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_QUERY_PREFIX)
    }


def discover_parameterized_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return query implementations that take only `Tables` and optional numbers or dates."""
    reports = {}
    for name, query in discover_queries().items():
        report = getattr(inspect.getmodule(query), name, query)
        first, *rest = inspect.signature(report).parameters.values()
        all_optional = all(
            isinstance(param.default, int | date | Decimal) for param in rest
        )
        if first.annotation is Tables and all_optional:
            reports[name] = report
    return reports


def load_reference_sql() -> dict[str, str]:
    """Load the equivalent DuckDB SQL over the landing tables, keyed by query name.

    The statements live in the `sql` directory next to each query's module, and the tests compare
    their results with Spark's. They favor clarity over speed and require a UTC connection. DuckDB
    divides decimals as doubles, so they truncate quotients to three places with `//`, then round.
    """
    sql_dirs = [resources.files(package) / "sql" for package in _PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
