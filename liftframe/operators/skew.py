"""Skew-resistant joins that salt hot keys.

Spark only splits a skewed join automatically if both sides come directly from a shuffle. The lookup
tables here are aggregates already partitioned by the join key, so that optimization does not apply,
and all rows of a hot key, such as a monitoring account, would end up in one task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.operators.sizing import repartition_by_key, estimate_partition_count

logger = logging.getLogger(__name__)

HOT_KEY_ROWS_CONFIG_KEY = "spark.liftframe.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Keys are tracked by their hash modulo this range, which bounds the size of the hot key list.
HASH_RANGE = 2**20

_MAX_SALT_BUCKETS = 4**8
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SAMPLED_ROWS_PER_SALT_BUCKET = 20


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONFIG_KEY, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Key values that have too many rows for a single task.

    They only affect partitioning. Results are the same regardless of which keys are detected.
    """

    columns: tuple[str, ...]
    # Maps a salt bucket count (a power of four) to the hashes of the keys that use that count.
    hashes: Mapping[int, Sequence[int]]

    @classmethod
    def of(cls, df: DataFrame, *columns: str, at_most: float = math.inf) -> HotKeys:
        """Eagerly detect hot keys by sampling the key columns, which shuffles very little data.

        The scan is skipped if ``at_most``, a known upper bound on rows per key, is below the hot
        key threshold.
        """
        threshold = get_hot_key_threshold(df.sparkSession)
        if at_most < threshold:
            return cls.none(*columns)
        sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
        bucket_exponent = F.ceil(
            F.log(4.0, F.max("count") / _SAMPLED_ROWS_PER_SALT_BUCKET + 1)
        )
        hot_keys_df = (
            df.select(F.xxhash64(*columns).alias("hash"))
            .sample(fraction=sample_threshold / threshold, seed=0)
            .groupBy("hash")
            .count()
            .filter(F.col("count") >= sample_threshold)
            .groupBy(F.pmod("hash", F.lit(HASH_RANGE)))
            .agg(bucket_exponent)
        )
        hashes: dict[int, list[int]] = {}
        for key_hash, exponent in hot_keys_df.collect():
            hashes.setdefault(min(4**exponent, _MAX_SALT_BUCKETS), []).append(key_hash)
        for num_buckets, key_hashes in hashes.items():
            logger.info(
                "Splitting %d hot values of %s into %d slices",
                len(key_hashes),
                columns,
                num_buckets,
            )
        return cls(columns, hashes)

    @classmethod
    def none(cls, *columns: str) -> HotKeys:
        """Return an instance with no hot keys, for data known to have few rows per key."""
        return cls(columns, {})

    @property
    def is_hot(self) -> Column:
        """True for rows with a detected hot key, or with a key whose hash collides with one."""
        return self._slices > 1

    def reduce(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run a chain of aggregations whose grouping columns all include the key.

        Non-hot keys are shuffled once for the whole chain. Hot keys require a second scan and are
        shuffled for each aggregation, each time after a map-side combine.
        """
        non_hot_df = aggregate(
            repartition_by_key(
                df.filter(~self.is_hot), self.columns, estimate_partition_count(df)
            )
        )
        return (
            non_hot_df.unionByName(aggregate(df.filter(self.is_hot)))
            if self.hashes
            else non_hot_df
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows using :meth:`reduce`."""
        return self.reduce(df, lambda subset: subset.distinct())

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        distinct: bool = False,
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join to a lookup table with few rows per key.

        Rows of a hot key are salted by a hash of their content, which is deterministic across task
        retries, and the lookup rows for that key are replicated to every salt bucket. Duplicates
        get the same salt, so ``distinct`` can remove them using the join's own shuffle.
        """
        keys = list(self.columns)
        num_partitions = estimate_partition_count(df, lookup_df) if distinct else None
        if self.hashes:
            if distinct:
                # Salting by content cannot spread identical rows, so deduplicate hot keys first.
                df = df.filter(~self.is_hot).unionByName(
                    df.filter(self.is_hot).distinct()
                )
            df = df.withColumn("_slice", F.pmod(F.hash(*df.columns), self._slices))
            lookup_df = lookup_df.withColumn(
                "_slice", F.explode(F.sequence(F.lit(0), self._slices - 1))
            )
            keys.append("_slice")
        if distinct:
            df = repartition_by_key(df, keys, num_partitions).distinct()
        if num_partitions:
            lookup_df = repartition_by_key(lookup_df, keys, num_partitions)
        return df.join(lookup_df, keys, how).drop("_slice")

    @property
    def _slices(self) -> Column:
        """The salt bucket count for each row's key, built as SQL because hash lists can be long."""
        quoted_cols = ", ".join(f"`{name}`" for name in self.columns)
        cases = [
            f"WHEN pmod(xxhash64({quoted_cols}), {HASH_RANGE}) IN ({', '.join(map(str, key_hashes))}) THEN {num_buckets}"
            for num_buckets, key_hashes in self.hashes.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else F.lit(1)


def aggregate_by_key(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run aggregations whose grouping columns include a key whose cardinality grows with the data.

    By default, a map task holds every group in its file split, and a reduce task holds as many as
    fit in Spark's advisory partition size when compressed. To limit memory per task, large inputs
    are first repartitioned based on their size.
    """
    return (
        HotKeys.of(df, key).reduce(df, aggregate)
        if estimate_partition_count(df)
        else aggregate(df)
    )
