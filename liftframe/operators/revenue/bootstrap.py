"""Bootstrap confidence interval for the difference in revenue per user.

Resampling an arm's users with replacement is a multinomial draw over its distinct amounts, so the
cost scales with the number of distinct amounts rather than users. The amounts are split into blocks
that are resampled in separate tasks. Every task repeats the same seeded draw of per-block sample
sizes, so the blocks combine into exact resamples of the whole arm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions.columns import alias_columns
from liftframe.functions.estimates import TwoProportionComparison
from liftframe.functions.numerics import bootstrap_block
from liftframe.operators.frames import (
    BY_EXPERIMENT,
    arm_column_names,
    filter_to_arms,
    repartition_across_cores,
    min_across_arms,
    sum_by_arm,
)
from liftframe.operators.inference.decision import filter_comparable
from liftframe.operators.model.summaries import BY_VARIANT
from liftframe.sources.workspace import materialize

AMOUNTS_PER_BLOCK = 1_024

_BLOCK_KEY = [*BY_VARIANT, "block"]


def revenue_bootstrap(
    units: DataFrame,
    num_resamples: int = 2_000,
    min_users: int = 100,
    seed: int = 0,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute the difference in mean revenue with a bootstrap standard error and percentile CI.

    The standard error and interval are null when either arm has fewer than ``min_users`` users.
    Results are deterministic for the same data and seed, regardless of partitioning.
    """
    histogram = materialize(
        filter_to_arms(units)
        .groupBy(*BY_VARIANT, "revenue")
        .agg(F.count("*").alias("users"))
    )
    observed = filter_comparable(
        sum_by_arm(
            histogram,
            BY_EXPERIMENT,
            users="users",
            revenue=F.col("users") * F.col("revenue"),
        )
    ).withColumns(
        {name: F.col(name).cast("double") for name in arm_column_names("revenue")}
    )

    differences = _resampled_differences(histogram, num_resamples, seed)
    bootstrap_stats = differences.groupBy("experiment_id").agg(
        *alias_columns(
            std_error=F.stddev_samp("difference"),
            ci_low=F.percentile("difference", design.alpha / 2),
            ci_high=F.percentile("difference", 1 - design.alpha / 2),
        )
    )
    has_min_users = min_across_arms() >= min_users
    return observed.join(bootstrap_stats, "experiment_id").select(
        "experiment_id",
        *arm_column_names("users"),
        TwoProportionComparison("revenue").lift.alias("difference"),
        *[
            F.when(has_min_users, F.col(name)).alias(name)
            for name in bootstrap_stats.columns[1:]
        ],
    )


def _group_into_blocks(histogram: DataFrame) -> DataFrame:
    """Hash-partition each arm's distinct amounts into blocks, returning one row per block.

    Each row holds the block's amounts, their user counts, and the user total of every block in
    the arm.
    """
    block_counts = histogram.groupBy(*BY_VARIANT).agg(
        F.ceil(F.count("*") / AMOUNTS_PER_BLOCK).alias("blocks")
    )
    cents = (F.col("revenue") * 100).cast("double").alias("cents")
    bucketed = histogram.join(block_counts, list(BY_VARIANT)).select(
        *BY_VARIANT, cents, "users", F.pmod(F.xxhash64(cents), "blocks").alias("block")
    )
    by_block = repartition_across_cores(bucketed, *_BLOCK_KEY).groupBy(*_BLOCK_KEY)
    ordered_window = Window.partitionBy(*BY_VARIANT).orderBy("block")
    arm_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_metadata = by_block.agg(F.sum("users").alias("users")).select(
        *_BLOCK_KEY,
        *alias_columns(
            position=F.row_number().over(ordered_window) - 1,
            block_users=F.collect_list("users").over(arm_window),
        ),
    )
    block_data = by_block.agg(
        F.sort_array(F.collect_list(F.struct("cents", "users"))).alias("rows")
    )
    return block_data.join(block_metadata, _BLOCK_KEY).select(
        *block_metadata.columns, "rows.cents", "rows.users"
    )


def _resampled_differences(
    histogram: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Return the treatment mean minus the control mean per resample, in deterministic order."""
    blocks = _group_into_blocks(histogram).withColumn(
        "seed", F.xxhash64(*BY_VARIANT, F.lit(seed))
    )
    draws = blocks.groupBy(*_BLOCK_KEY).applyInPandas(
        lambda block: bootstrap_block(block, num_resamples),
        "experiment_id string, variant string, resample int, users long, cents double",
    )
    # Sums of whole cents are exact in any order, but the floating-point moments computed
    # downstream are order-dependent, so sort to keep them reproducible.
    return (
        sum_by_arm(draws, ["experiment_id", "resample"], users="users", cents="cents")
        .withColumn("difference", TwoProportionComparison("cents").lift / 100)
        .repartition("experiment_id")
        .sortWithinPartitions("experiment_id", "resample")
    )
