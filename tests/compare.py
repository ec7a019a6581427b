"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    return _to_tuples(df.toArrow())


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_rows(df))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet export in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, with a tolerance for doubles."""
    relation = connect(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    actual_types = [(name, dtype.removesuffix("_ntz")) for name, dtype in df.dtypes]
    assert actual_types == list(zip(relation.columns, expected_types))
    assert_same_rows(collect_rows(df), _to_tuples(pa.table(relation)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=_row_sort_key)
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_row_sort_key
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, row, expected_row)
        ), f"got {row}, wanted {expected_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_to_python_value(scalar) for scalar in column]
                for column in table.columns
            )
        )
    )


def _to_python_value(scalar: pa.Scalar):
    try:
        value = scalar.as_py()
    except OverflowError:
        return (
            scalar.value
        )  # Compare timestamps outside Python's datetime range as microseconds.
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    return tuple(value) if isinstance(value, list) else value


def _row_sort_key(row: tuple) -> list[str]:
    return [
        repr(value) for value in sorted(row, key=lambda value: isinstance(value, float))
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
