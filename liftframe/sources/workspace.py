"""Scratch space on storage shared by all executors, and helpers for concurrent writes."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from liftframe.sources.files import SharedPath

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may go without; it is given a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return _local_temp_dir()


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """Log and return a unique path under the shared directory for a job's outputs."""
    output_dir = _unique_dir_path(spark, prefix)
    logger.info("Writing the %s outputs to %s", prefix, output_dir)
    return output_dir


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``<folder>/<name>`` with ``rows`` and read it back."""
    path = f"{folder}/{name}"
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Write rows to a scratch table that is deleted when the application exits, and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics so that Spark broadcasts the result only if it is small.
    """
    scratch_df, path = _write_scratch(rows, partition_col)
    path.delete_on_exit()
    return scratch_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up after the ``with`` block, for long-running jobs."""
    scratch_df, path = _write_scratch(rows)
    try:
        yield scratch_df
    finally:
        path.delete()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_all(
    outputs: Mapping[str, DataFrame],
    folder: str,
    write_fn: Callable[[DataFrame, str, str], DataFrame] = write_table,
) -> dict[str, DataFrame]:
    """Write the named outputs to ``folder`` concurrently and read each one back."""
    spark = next(iter(outputs.values())).sparkSession
    writes = [partial(write_fn, rows, folder, name) for name, rows in outputs.items()]
    return dict(zip(outputs, run_concurrently(spark, *writes)))


def _write_scratch(
    rows: DataFrame, partition_col: str | None = None
) -> tuple[DataFrame, SharedPath]:
    """Write rows to a new directory, which this run owns and can safely delete."""
    spark = rows.sparkSession
    path = _unique_dir_path(spark, "scratch")
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_col)
    return spark.read.schema(rows.schema).parquet(path), SharedPath(spark, path)


def _unique_dir_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="liftframe-")).as_uri()
