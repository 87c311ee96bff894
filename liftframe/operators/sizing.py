"""Shuffle partition sizing based on input size.

Spark sizes a task by the compressed bytes it will read. A task that runs several joins and
aggregations on one shuffle holds a hash table or sort buffer for each, which together use tens of
times that much memory. Size estimates only affect partitioning, never results.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from liftframe.sources.files import SharedPath

TASK_BYTES_CONFIG_KEY = "spark.liftframe.taskInputBytes"
DEFAULT_TASK_BYTES = 8 * 2**20

_SAMPLED_FILES_PER_DIR = 32


def estimate_partition_count(*sources: DataFrame) -> int | None:
    """Estimate a partition count from input file sizes, or return ``None`` if one per core suffices.

    The session's shuffle partition count is doubled until it is large enough, so consecutive
    operations usually get the same count and can reuse a shuffle.
    """
    spark = sources[0].sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_CONFIG_KEY, str(DEFAULT_TASK_BYTES)))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = _estimate_input_bytes(sources) / task_bytes
    if required_partitions <= min(
        num_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    while num_partitions < required_partitions:
        num_partitions *= 2
    return num_partitions


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by key, using a count from :func:`estimate_partition_count` or Spark's default."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def sized_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames that both grow with the input and have few rows per join key.

    Downstream aggregations whose grouping columns include the join key reuse the join's shuffle.
    If both sides are plain aggregates by that key and the session's partition count suffices, Spark
    keeps their existing shuffles and may still coalesce partitions up to its advisory size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if num_partitions := estimate_partition_count(left, right):
        left = repartition_by_key(left, keys, num_partitions)
        right = repartition_by_key(right, keys, num_partitions)
    return left.join(right, keys, how)


def max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum file split size, in bytes, for scans within :func:`sized_stages`."""
    task_bytes = int(spark.conf.get(TASK_BYTES_CONFIG_KEY, str(DEFAULT_TASK_BYTES)))
    return min(task_bytes, spark._jconf.filesMaxPartitionBytes())


@contextmanager
def sized_stages(*sources: DataFrame) -> Iterator[None]:
    """Tune scan and shuffle partitioning for queries built and run inside the ``with`` block.

    Aggregations then combine rows map-side during the scan, which handles hot keys without a
    sampling pass or a second scan. Tasks read whole row groups, so row groups in the input files
    should not exceed :func:`max_split_bytes`. The settings apply to the whole session until the
    block exits.
    """
    spark, overrides = sources[0].sparkSession, {}
    if num_partitions := estimate_partition_count(*sources):
        overrides = {
            "spark.sql.files.maxPartitionBytes": max_split_bytes(spark),
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            # Every stage is already sized, so operators do not need to repartition first.
            TASK_BYTES_CONFIG_KEY: sys.maxsize,
        }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _estimate_input_bytes(sources: Sequence[DataFrame]) -> float:
    """Return the total input file size, estimated by sampling in directories with many files."""
    spark = sources[0].sparkSession
    files_by_dir = defaultdict(list)
    uris = {uri for df in sources if not df.isStreaming for uri in df.inputFiles()}
    for uri in sorted(uris):
        files_by_dir[uri.rpartition("/")[0]].append(unquote(uri))

    def estimate_dir_bytes(files: list[str]) -> float:
        sampled_files = files[:: math.ceil(len(files) / _SAMPLED_FILES_PER_DIR)]
        return len(files) * fmean(
            SharedPath(spark, file).size() for file in sampled_files
        )

    return sum(map(estimate_dir_bytes, files_by_dir.values()))
