"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import ARMS
from liftframe.functions.columns import ColumnOrName, to_column, total

BY_EXPERIMENT = ("experiment_id",)

_ROWS_PER_DETERMINISTIC_PARTITION = 50_000
_MAX_DETERMINISTIC_PARTITIONS = 20_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def repartition_across_cores(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by key for CPU-heavy work, which Spark would coalesce into few tasks by size."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_deterministically(
    rows: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Partition and sort ``row_count`` rows by a unique key so seeded sampling is reproducible."""
    num_partitions = min(
        1 + row_count // _ROWS_PER_DETERMINISTIC_PARTITION,
        _MAX_DETERMINISTIC_PARTITIONS,
    )
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)


def filter_to_arms(rows: DataFrame, arms: Sequence[str] = ARMS) -> DataFrame:
    """Keep the rows whose ``variant`` exactly matches one of ``arms``."""
    return rows.filter(F.col("variant").isin(*arms))


def agg_per_arm(
    name: str, agg_func: Callable[..., Column], *values: ColumnOrName
) -> list[Column]:
    """Return one aggregate per arm, aliased ``control_<name>`` and ``treatment_<name>``."""
    variant = F.col("variant")
    columns = [to_column(value) for value in values]
    return [
        agg_func(*[F.when(variant == arm, value) for value in columns]).alias(
            f"{arm}_{name}"
        )
        for arm in ARMS
    ]


def sum_by_arm(
    rows: DataFrame, by: Sequence[ColumnOrName], **values: ColumnOrName
) -> DataFrame:
    """Sum ``values`` per group, pivoted by arm. An arm with no rows sums to zero."""
    sums = [
        arm_sum
        for name, value in values.items()
        for arm_sum in agg_per_arm(name, total, value)
    ]
    return filter_to_arms(rows).groupBy(*by).agg(*sums)


def arm_column_names(*names: str) -> list[str]:
    """Return the ``control_`` and ``treatment_`` column names for each name."""
    return [f"{arm}_{name}" for name in names for arm in ARMS]


def min_across_arms(name: str = "users") -> Column:
    """Return the minimum of the control and treatment values."""
    return F.least(*arm_column_names(name))


def sum_across_arms(name: str = "users") -> Column:
    """Return the sum of the control and treatment values."""
    control, treatment = arm_column_names(name)
    return F.col(control) + F.col(treatment)


def arm_difference(name: str) -> Column:
    """Return the treatment value minus the control value."""
    control, treatment = arm_column_names(name)
    return F.col(treatment) - F.col(control)


def explode_dimensions(
    rows: DataFrame, id_columns: Sequence[str], **dimensions: ColumnOrName
) -> DataFrame:
    """Unpivot each row into one row per dimension, with its value in the string column ``segment``.

    Grouping by ``dimension`` and ``segment`` then computes all breakdowns in one pass.
    """
    string_columns = [
        to_column(value).cast("string").alias(name)
        for name, value in dimensions.items()
    ]
    return rows.select(*id_columns, *string_columns).unpivot(
        list(id_columns), list(dimensions), "dimension", "segment"
    )
