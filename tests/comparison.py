"""Helpers for comparing Spark results with expected rows and reference SQL queries."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each table in a landing folder."""
    connection = duckdb.connect()
    for path in folder.glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence[Any]],
    expected: DataFrame | Iterable[Sequence[Any]],
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance.

    Dates and timestamps may be given as ISO strings.
    """
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n{mismatches[0][0]}\n{mismatches[0][1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {actual_rows[len(expected_rows):][:3] or expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(actual: DataFrame, folder: Path, sql: str) -> None:
    """Assert that the column names, types and rows match those of a DuckDB query over a landing folder."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert [(name, SQL_TYPES[dtype]) for name, dtype in actual.dtypes] == [
            (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, with every scan's columns and pushed filters in full."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sorted_rows(rows: DataFrame | Iterable[Sequence[Any]]) -> list[tuple[Any, ...]]:
    def sort_key(row: tuple[Any, ...]) -> tuple[list[str], list[str]]:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value:z.6f}" if isinstance(value, float) else "" for value in row
        ]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (
            tuple(str(value) if isinstance(value, date) else value for value in row)
            for row in rows
        ),
        key=sort_key,
    )


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
