"""Helpers for building small test tables from Python rows."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftframe.sources.schemas import TableSpec

START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``, the start of the test data."""
    return START + timedelta(**offset)


def make_df(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, using the schema of a table spec or a DDL string."""
    struct_type = (
        schema.schema if isinstance(schema, TableSpec) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def add_parquet_file(
    data_dir: str | Path,
    table: TableSpec,
    rows: Iterable[Sequence],
    age: timedelta = timedelta(0),
) -> None:
    """Add a Parquet file to a table in ``data_dir``, backdating its mtime by ``age``."""
    path = Path(data_dir) / f"{table.name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.schema, rows), path)
    mtime = (datetime.now(timezone.utc) - age).timestamp()
    os.utime(path, (mtime, mtime))


def write_shop_tables(
    data_dir: str | Path, tables: Mapping[TableSpec, Iterable[Sequence]]
) -> str:
    """Write the tables to ``data_dir`` as Parquet and return its path."""
    for table, rows in tables.items():
        add_parquet_file(data_dir, table, rows)
    return str(data_dir)


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
