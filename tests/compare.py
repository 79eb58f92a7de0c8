"""Helpers for order-independent result comparison with floating-point tolerance."""

import importlib.util
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from offerloom.jobs import JOBS


def _get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


# DuckDB reference query for each job that defines one.
REFERENCE_SQL = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual = (
        collect_rows(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    )
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] + expected[len(actual) :]
    )[:5]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, empty_ok: bool = False
) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert expected_rows or empty_ok, "the input gives nothing to compare"
    assert result.columns == expected_columns
    assert_same_rows(result, expected_rows)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    float_keys = [f"{value + 0.0:020.5f}" for value in row if isinstance(value, float)]
    return exact_keys, float_keys
