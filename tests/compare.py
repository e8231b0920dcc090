"""Assertions that compare a DataFrame with a DuckDB query result or another DataFrame, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.sources.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _sort_key(value: object) -> str:
    return f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sorted_rows(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    return sorted(
        zip(*(table[name].to_pylist() for name in columns)),
        key=lambda row: [*map(_sort_key, row)],
    )


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns, types and rows, with a 1e-9 tolerance for floats."""
    assert {field.name: field.type.id for field in actual.schema} == {
        field.name: field.type.id for field in expected.schema
    }
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}\n  actual: {actual_row}\nexpected: {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame matches the DuckDB result of ``sql`` over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        assert_same_tables(actual.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows."""
    assert_same_tables(actual.toArrow(), expected.toArrow())
