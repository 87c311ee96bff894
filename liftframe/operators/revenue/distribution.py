"""Rank-based revenue comparisons that are robust to outliers such as bulk orders.

They operate on a histogram of amounts. Most users spend nothing, so zero revenue would otherwise
be a hot key holding most of an experiment's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.design import ARMS, DEFAULT_DESIGN, Design
from liftframe.functions.columns import alias_columns, total
from liftframe.functions.distributions import two_sided_p_value
from liftframe.functions.estimates import confidence_interval, divide_or_zero
from liftframe.operators.frames import (
    BY_EXPERIMENT,
    arm_column_names,
    arm_difference,
    sum_across_arms,
    min_across_arms,
    sum_by_arm,
)
from liftframe.operators.inference.decision import filter_comparable
from liftframe.operators.ranks import percentile, with_ranks
from liftframe.operators.revenue.means import difference_standard_error
from liftframe.sources.workspace import materialize


def revenue_histogram(units: DataFrame) -> DataFrame:
    """Count ``users`` for each experiment and distinct revenue amount, in total and per arm."""
    counts = sum_by_arm(units, ["experiment_id", "revenue"], users=F.lit(1))
    total_users = sum_across_arms()
    return materialize(counts.withColumn("users", total_users))


def revenue_rank_test(units: DataFrame) -> DataFrame:
    """Run the Mann-Whitney U test on revenue, with the standard tie correction.

    ``superiority`` is the probability that a treatment user spends more than a control user, with
    ties counted as half.
    """
    ranked = with_ranks(revenue_histogram(units), BY_EXPERIMENT, "revenue", "users")
    # An amount's mid-rank minus the mean rank. Its sum of squares gives the tie-corrected
    # variance without the cubic terms, which lose precision when most users share one amount.
    centred_rank = F.col("below") + (F.col("users") - F.col("group_weight")) / 2
    rank_sums = ranked.groupBy("experiment_id").agg(
        *[F.sum(name).alias(name) for name in arm_column_names("users")],
        *alias_columns(
            users=F.sum("users"),
            excess=F.sum(F.col("treatment_users") * centred_rank),
            squares=F.sum(F.col("users") * centred_rank**2),
        ),
    )
    num_pairs = F.col("control_users").cast("double") * F.col("treatment_users")
    users = F.col("users")
    u_statistic = num_pairs / 2 + F.col("excess")
    u_stddev = F.sqrt(num_pairs * F.col("squares") / users / (users - 1))
    return (
        filter_comparable(rank_sums)
        .select(
            "experiment_id",
            *arm_column_names("users"),
            *alias_columns(
                u_statistic=u_statistic,
                superiority=u_statistic / num_pairs,
                z_score=divide_or_zero("excess", u_stddev),
            ),
        )
        .withColumn("p_value", two_sided_p_value("z_score"))
    )


def capped_revenue_lift(
    units: DataFrame, percent: int = 99, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Compare mean revenue per user, capped (winsorized) at an exact percentile of spenders."""
    histogram = revenue_histogram(units)
    revenue = F.col("revenue")
    caps = (
        with_ranks(histogram.filter(revenue > 0), BY_EXPERIMENT, "revenue", "users")
        .groupBy("experiment_id")
        .agg(percentile("revenue", percent).alias("revenue_cap"))
    )
    with_caps = histogram.join(caps, "experiment_id")
    capped_revenue = F.least(revenue, "revenue_cap")

    means, variances = [], []
    for arm in ARMS:
        users = F.col(f"{arm}_users")
        mean = F.try_divide(F.sum(users * capped_revenue).cast("double"), F.sum(users))
        sum_of_squares = F.sum(users * (capped_revenue - F.col(f"{arm}_mean")) ** 2)
        means.append(mean.alias(f"{arm}_mean"))
        variances.append(
            F.try_divide(sum_of_squares, F.sum(users) - 1).alias(f"{arm}_variance")
        )
    return (
        with_caps.join(with_caps.groupBy("experiment_id").agg(*means), "experiment_id")
        .groupBy("experiment_id", "revenue_cap", *arm_column_names("mean"))
        .agg(
            total(F.when(revenue > capped_revenue, F.col("users"))).alias(
                "capped_users"
            ),
            *[F.sum(name).alias(name) for name in arm_column_names("users")],
            *variances,
        )
        .filter(min_across_arms() >= 2)
        .select(
            "experiment_id",
            F.col("revenue_cap").cast("double"),
            "capped_users",
            *arm_column_names("mean"),
            arm_difference("mean").alias("difference"),
            *confidence_interval(
                arm_difference("mean"), difference_standard_error(), design
            ),
        )
    )
