"""Helpers for comparing results, ignoring row order and small floating-point differences."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from transitloom.plans.index import build_sql_statement
from transitloom.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return [
        tuple(row.values())
        for row in collect_rows(df.select(*columns).orderBy(*columns))
    ]


def run_sql_file(name: str, data_dir: str | Path) -> list[dict]:
    """Run the named SQL file in DuckDB against the tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(build_sql_statement(name)).to_arrow_table().to_pylist()


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_values = [str(value) for value in values if not isinstance(value, float)]
    return non_float_values, [value for value in values if isinstance(value, float)]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys()
        mismatches = [
            name for name in row if not _is_close(row[name], expected_row[name])
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\n  actual   {row}\n  expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
