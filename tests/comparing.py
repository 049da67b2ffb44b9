"""Helpers for order-independent result comparison and for querying a data directory with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from glob import glob
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tradewind.schemas import TABLE_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    for name, schema in TABLE_SCHEMAS.items():
        path = Path(data_dir, f"{name}.parquet")
        if files := [str(path)] if path.is_file() else glob(f"{path}/*.parquet"):
            connection.read_parquet(files).create_view(name)
        else:
            connection.register(name, to_arrow_schema(schema).empty_table())
    return connection


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as plain tuples in a deterministic order."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, tolerating float rounding differences caused by summation order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        expected_rows = expected.fetchall()
    assert_same_rows(actual_df, expected_rows)
    return len(expected_rows)


def _sort_key(row: tuple) -> list[tuple]:
    floats_last = sorted(enumerate(row), key=lambda cell: isinstance(cell[1], float))
    return [
        (position, value is not None, value if value is not None else 0)
        for position, value in floats_last
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted
