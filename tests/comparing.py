"""Helpers for comparing Spark results with reference SQL and with each other."""

import math
import re
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Spark and DuckDB type names treated as equivalent. DuckDB uses wider types for sums.
_TYPE_FAMILIES = {
    "whole": "(tiny|small|big|huge)?int(eger)?",
    "text": "string|varchar",
    "time": "timestamp(_ntz)?",
}


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the schema and rows."""
    with _connect_duckdb(data_dir).cursor() as cursor:
        result = cursor.execute(sql)
        return [
            (name, _get_type_family(dtype)) for name, dtype, *_ in result.description
        ], result.fetchall()


def _get_type_family(dtype: object) -> str:
    name = str(dtype).lower()
    return next(
        (
            family
            for family, pattern in _TYPE_FAMILIES.items()
            if re.fullmatch(pattern, name)
        ),
        name,
    )


def _sort_key(row: tuple) -> tuple:
    exact = ["float" if isinstance(value, float) else repr(value) for value in row]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for float summation order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches the column names, type families and rows of ``sql``."""
    expected_schema, expected_rows = run_sql(data_dir, sql)
    actual_schema = [(name, _get_type_family(dtype)) for name, dtype in result.dtypes]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(result, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
