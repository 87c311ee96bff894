"""Exact ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bins are log-scaled: each is about 3% wider than the previous one.
_BINS_PER_LOG_UNIT = 32


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Rank the distinct values within each group by cumulative weight.

    The histogram has one row per group and numeric, non-null ``value_col``, with its frequency in
    ``weight_col``. Adds ``below``, the total weight of the group's smaller values, and
    ``group_weight``.

    To avoid sorting a whole group in one task, values are split into narrow bins that are ranked
    independently. Only the bin totals are accumulated across the group.
    """
    bin_index = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT
    )
    # Wrap the group keys in a struct to make the join null-safe.
    binned = histogram.withColumn("_band", F.struct(*keys, bin_index.alias("band_no")))
    group_window = Window.partitionBy(*[f"_band.{key}" for key in keys])
    bin_offsets = (
        binned.groupBy("_band")
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            "_band",
            (
                F.sum(weight_col).over(group_window.orderBy("_band.band_no"))
                - F.col(weight_col)
            ).alias("below"),
            F.sum(weight_col).over(group_window).alias("group_weight"),
        )
    )
    offset_in_bin = F.sum(weight_col).over(
        Window.partitionBy("_band").orderBy(value_col)
    ) - F.col(weight_col)
    ranked = binned.join(bin_offsets, "_band").withColumn(
        "below", F.col("below") + offset_in_bin
    )
    return ranked.drop("_band")


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a :func:`with_ranks` group to the value at rank ``ceil(n * percent / 100)``."""
    return F.max(
        F.when(F.col("below") * 100 < F.col("group_weight") * percent, F.col(value_col))
    )
