"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that run a job write to a scratch lakehouse in the shared working directory. If a query can be expressed in
SQL, a ``.sql`` file with the same name next to it holds the DuckDB equivalent, and the tests compare their results.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_INCLUDE_PATTERN = re.compile(r"@(\w+)@")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries keyed by name. A query is any public function defined in a subpackage."""
    packages = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    ]
    return {
        name: member
        for package in packages
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }


def load_expected_sql(name: str) -> str:
    """Load the SQL statement ``name``, recursively inlining each ``@other@`` reference as a subquery."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_expected_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
