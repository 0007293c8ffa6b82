"""Helpers for comparing Spark results against DuckDB and expected rows."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def sample_data_dir(scale_factor: str) -> str:
    """The folder of the sample tables at a scale such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result matches the DuckDB query's column names, types and rows, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(query)
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in result.dtypes
    ]
    assert actual_schema == [
        (name, str(dtype).replace(" ", ""))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows(result, expected.fetchall())


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, ignoring order. Doubles are compared with a tolerance."""
    actual_counts = Counter(map(tuple, result.collect()))
    expected_counts = Counter(map(tuple, expected))
    unexpected = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for row, other in zip(unexpected, missing):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"found {row}, expected {other}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
