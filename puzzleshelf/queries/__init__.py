"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To set the output
directory or other parameters, call the underlying plan, model or streaming job directly.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files(__name__) / "sql"


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load a query's independent DuckDB implementation, which reads views named after the tables."""
    return with_shared_definitions(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )


def with_shared_definitions(statement: str) -> str:
    shared_sql = (_SQL_FOLDER / "shared_definitions.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement})"
