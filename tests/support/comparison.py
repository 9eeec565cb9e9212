"""Helpers for comparing DataFrames with DuckDB query results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from namewatch.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _rows(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a relative tolerance."""
    assert _columns(actual) == _columns(expected)
    actual_rows, expected_rows = (
        sorted(_rows(table), key=_row_sort_key) for table in (actual, expected)
    )
    actual_counts = Counter(map(_row_sort_key, actual_rows))
    expected_counts = Counter(map(_row_sort_key, expected_rows))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}, missing: {missing[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        within_tolerance = (
            math.isclose(a, b, rel_tol=1e-9)
            for a, b in zip(left, right)
            if isinstance(a, float)
        )
        assert all(within_tolerance), f"{left} != {right}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _row_sort_key(row: tuple) -> str:
    return repr([float if isinstance(value, float) else value for value in row])
