"""Assertions that compare Spark results with DuckDB results for the same extract."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from campuslake.model import TABLES
from campuslake.sources.extract import BUNDLES

DATASETS = sorted({BUNDLES.get(name, name) for name in TABLES})

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each dataset in the extract."""
    connection = duckdb.connect()
    for name in DATASETS:
        path = Path(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(dtype).lower() for dtype in expected.types)
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and all other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _same_value(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-11)
    return found == expected
