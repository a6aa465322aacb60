"""Registry of snapshot queries and their reference SQL definitions, keyed by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "streaming",
    "quality",
    "reports",
    "audience",
    "discovery",
    "models",
)

_PACKAGE_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = (import_module(f"tunelake.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load each query's reference DuckDB SQL, which the tests compare the Spark job against.

    A definition may select from the shared CTEs in `operators/sql`, such as `plays`.
    """
    files = (
        file
        for package in PACKAGES
        for file in sorted(_PACKAGE_DIR.glob(f"{package}/sql/*.sql"))
    )
    return {file.stem: _with_shared_ctes(file.read_text("utf-8")) for file in files}


def _with_shared_ctes(sql: str) -> str:
    ctes = [
        f"{file.stem} AS (\n{_with_shared_ctes(file.read_text('utf-8'))})"
        for file in sorted(_PACKAGE_DIR.glob("operators/sql/*.sql"))
        if re.search(rf"(FROM|JOIN) {file.stem}\b", sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
