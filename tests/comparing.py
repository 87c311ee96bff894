"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from liftframe.catalog import render_sql


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query_records(data_dir: str | Path, query: str) -> list[dict]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dicts."""
    relation = connect_duckdb(data_dir).sql(query)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's full formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns and rows as the named SQL query over ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(render_sql(query_name))
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    assert_same_rows(collect_rows(df), expected.fetchall())


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
