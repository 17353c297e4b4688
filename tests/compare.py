"""Helpers for comparing Spark results against DuckDB queries or explicit expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from wattshed.sources.dataset import TABLE_SCHEMAS, table_path

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BLOB": "binary",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC, with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect the rows in order as tuples, with timezone-aware UTC timestamps."""
    return list(zip(*[column.to_pylist() for column in result.toArrow().columns]))


def assert_rows(
    result: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, comparing floats with a tolerance and other values exactly."""
    actual, expected = rows_of(result), [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        # Compare timestamps as epoch microseconds: chunk bounds may exceed Python's datetime range.
        timestamp_cols = [name for name, dtype in result.dtypes if dtype == "timestamp"]
        select_exprs = [
            f'epoch_us("{n}")' if n in timestamp_cols else f'"{n}"'
            for n in result.columns
        ]
        actual_df = result.withColumns(
            {name: unix_micros(name) for name in timestamp_cols}
        )
        assert_rows(actual_df, expected.project(", ".join(select_exprs)).fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float columns first, so rounding error cannot reorder rows."""
    exact_keys = [
        (2,) if isinstance(v, float) else (0,) if v is None else (1, v) for v in row
    ]
    float_keys = [
        (1, 0) if math.isnan(v) else (0, round(v, 7))
        for v in row
        if isinstance(v, float)
    ]
    return exact_keys, float_keys
