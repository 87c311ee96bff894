"""Salted joins that attach group-level aggregates to rows when the group keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns

_NUM_SALT_BUCKETS = 64


class SaltedGroups:
    """Rows grouped by keys, with each group split into salt buckets by a hash of ``salt_columns``.

    Aggregates are combined map-side and then replicated only to non-empty buckets, so a small
    group costs no more than it would unsalted. Both sides of the join come directly from a
    shuffle, which lets Spark split a bucket further if it is still too large.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._rows = rows.withColumn(
            "slice", F.pmod(F.hash(*salt_columns), F.lit(_NUM_SALT_BUCKETS))
        )

    def figures(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group, with ``slices`` as a bitmask of its non-empty buckets."""
        bucket_mask = F.bit_or(F.expr("shiftleft(1L, slice)"))
        return self._rows.groupBy(*self._keys).agg(
            *alias_columns(**aggregates, slices=bucket_mask)
        )

    def join(self, group_stats: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to ``group_stats``, which has the keys and ``slices`` of some groups."""
        all_buckets = F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1))
        used_buckets = F.filter(all_buckets, lambda bit: F.getbit("slices", bit) == 1)
        replicated = group_stats.withColumn("slice", F.explode(used_buckets))
        return self._rows.join(shuffled(replicated), [*self._keys, "slice"], how).drop(
            "slice"
        )


def shuffled(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for a DataFrame whose size grows with the input data.

    Otherwise Spark estimates its size from the compressed files, before any explode, and
    broadcasts far too much data.
    """
    return rows.hint("merge")
