"""Registry of built-in queries and their reference SQL.

Each package defines its queries in `queries.py` and DuckDB statements in `sql/`. The statements share no
code with the Spark jobs and are not optimised; the tests compare the results of the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

PACKAGES = (
    "ingestion",
    "universe",
    "scoring",
    "quality",
    "research",
    "analytics",
    "market",
    "backtest",
    "streaming",
    "plans",
)
USES_DIRECTIVE = "-- uses:"


@cache
def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a SparkSession and a landing directory."""
    return {
        name: member
        for module in (
            import_module(f"{__package__}.{package}.queries") for package in PACKAGES
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in (files(__package__) / package / "sql").iterdir()
    }


def resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Map each required table to its defining statement, in dependency order and ending with `name`.

    A statement declares its dependencies in `-- uses:` lines. A `table=statement` entry overrides that
    table's definition for all subsequent dependencies.
    """
    tables: dict[str, str] = {}

    def visit(table: str, statement: str) -> None:
        lines = (
            line.removeprefix(USES_DIRECTIVE)
            for line in statements()[statement].splitlines()
            if line.startswith(USES_DIRECTIVE)
        )
        for dependency, _, override in (
            entry.partition("=") for line in lines for entry in line.split()
        ):
            if dependency not in tables:
                visit(dependency, override or dependency)
        tables[table] = statement

    visit(name, name)
    return tables


def build_reference_sql(name: str) -> str:
    """Build a self-contained DuckDB query over the landing tables, with its dependencies as CTEs."""
    ctes = (
        f"{table} AS MATERIALIZED (\n{statements()[statement]})"
        for table, statement in resolve_sql_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
