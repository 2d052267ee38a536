"""Helpers for comparing a job's output with expected results from DuckDB or plain Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    cursor = connect(data_dir).execute(sql)
    assert result.columns == [column[0] for column in cursor.description]
    for (name, dtype), column in zip(result.dtypes, cursor.description):
        assert dtype.startswith("struct") or _DUCKDB_TYPES[dtype] == str(
            column[1]
        ), name
    assert_same_rows(result.collect(), cursor.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance for summation order."""
    actual, expected = (
        sorted(map(_flatten, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(expected)


def _flatten(value) -> tuple:
    if isinstance(value, dict):
        return _flatten(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(cell for item in value for cell in _flatten(item))
    return (value,)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(cell) if not isinstance(cell, float) else "" for cell in row]
    return non_float_key, [cell for cell in row if isinstance(cell, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted
