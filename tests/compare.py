"""Helpers for comparing job output with reference SQL or expected rows."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallywatch.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC."""
    table = df.select(*columns or ["*"]).toArrow()
    records = zip(
        *(map(_strip_timezone, column.to_pylist()) for column in table.columns)
    )
    return sorted(records, key=_sort_key)


def run_sql(warehouse_dir: str | Path, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the source tables in ``warehouse_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(warehouse_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table)
    return connection.sql(query)


def assert_matches_sql(df: DataFrame, warehouse_dir: str | Path, query: str) -> int:
    """Assert that ``df`` matches the query's columns, types and rows, and return the row count."""
    expected = run_sql(warehouse_dir, query)
    types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == [
        (n, _SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, types)
    ]
    actual = rows(df)
    assert_same_rows(actual, expected.fetchall())
    return len(actual)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list[tuple]:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
