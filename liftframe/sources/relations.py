"""Optionally partitioned Parquet tables with a sidecar schema file.

Reading needs no schema inference job, and works for an empty table with no partitions.
The schema is written last, so a partially written table cannot be read by mistake.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftframe.sources.files import SharedPath

_SCHEMA_FILE = "_schema.json"


def write_relation(
    df: DataFrame,
    path: str,
    partition_cols: Mapping[str, Column],
    row_group_bytes: int | None = None,
) -> DataFrame:
    """Overwrite the table at ``path``, partitioned by the added columns, and read it back."""
    if partition_cols:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        df = df.withColumns(dict(partition_cols)).hint("rebalance", *partition_cols)
    writer = df.write.option("partitionOverwriteMode", "static")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(
        path, mode="overwrite", partitionBy=list(partition_cols), compression="zstd"
    )
    SharedPath(df.sparkSession, f"{path}/{_SCHEMA_FILE}").create_text(df.schema.json())
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_relation(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``, including its partition columns."""
    schema = json.loads(SharedPath(spark, f"{path}/{_SCHEMA_FILE}").read_text())
    return spark.read.schema(StructType.fromJson(schema)).parquet(path)
