"""Approximate distinct-user counts from HyperLogLog sketches, which merge without a rescan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftframe.functions.clock import to_utc_date
from liftframe.operators.model.summaries import BY_VARIANT
from liftframe.operators.timelines import filter_valid_events
from liftframe.sources.workspace import materialize

# 2^14 registers give a standard error of 0.8% in a sketch of at most 16 KB.
_HLL_PRECISION = 14


def user_hll_sketch() -> Column:
    """Aggregate user ids into an HLL sketch, hashing first because sketches skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION).alias("sketch")


def approx_active_users(
    members: DataFrame, events: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate each arm's active users per date and over the trailing ``window_days`` days."""
    daily_activity = (
        filter_valid_events(events)
        .groupBy("user_id", to_utc_date("event_at").alias("activity_date"))
        .agg(F.max("event_at").alias("event_at"))
    )
    trailing_window = (
        Window.partitionBy(*BY_VARIANT)
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        members.join(daily_activity, "user_id")
        .filter(F.col("event_at") >= F.col("assigned_at"))
        .groupBy(*BY_VARIANT, "activity_date")
        .agg(user_hll_sketch())
        .withColumns(
            {
                "daily_users": F.hll_sketch_estimate("sketch"),
                "weekly_users": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(trailing_window)
                ),
            }
        )
        .drop("sketch")
    )


def approx_experiment_overlap(assignments: DataFrame) -> DataFrame:
    """Estimate the audience sizes, union and intersection for each pair of experiments.

    Assignments are scanned once to build one sketch per experiment. The sketches are materialized
    so that an experiment has the same estimate in every row, then paired by a join on row number.
    """
    sketches = materialize(
        assignments.filter(F.isnotnull("user_id"))
        .groupBy("experiment_id")
        .agg(user_hll_sketch())
        .withColumn("users", F.hll_sketch_estimate("sketch"))
        .withColumn("number", F.row_number().over(Window.orderBy("experiment_id")))
    )
    sketches_a = sketches.toDF("experiment_a", "sketch_a", "users_a", "number")
    sketches_b = (
        sketches.toDF("experiment_b", "sketch_b", "users_b", "number")
        .filter(F.col("number") > 1)
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("number") - 1)))
    )
    sum_of_sizes = F.col("users_a") + F.col("users_b")
    union_estimate = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    clamped_union = F.least(
        F.greatest(union_estimate, "users_a", "users_b"), sum_of_sizes
    )
    return (
        sketches_a.join(sketches_b, "number")
        .select(
            "experiment_a",
            "experiment_b",
            "users_a",
            "users_b",
            clamped_union.alias("users_either"),
        )
        .withColumn("users_both", sum_of_sizes - F.col("users_either"))
    )
