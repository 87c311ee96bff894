"""Assign users to arms and resolve each user's arm from the assignment log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import ARMS, CONTROL, DEFAULT_DESIGN, TREATMENT, Design
from liftframe.functions.columns import is_true, alias_columns
from liftframe.operators.frames import agg_per_arm
from liftframe.operators.model.outcomes import get_user_profiles
from liftframe.operators.skew import aggregate_by_key

NUM_BUCKETS = 10_000


def assign_bucket(experiment_id: Column, user_id: Column) -> Column:
    """Return the first 32 bits of the MD5 of ``<experiment>:<user>``, modulo ``NUM_BUCKETS``."""
    digest = F.md5(F.concat(experiment_id, F.lit(":"), user_id))
    # The hex digest is ASCII, so slice it as binary to avoid Spark's per-character string scan.
    hex_prefix = F.substring(digest.cast("binary"), 1, 8).cast("string")
    return (F.conv(hex_prefix, 16, 10).cast("long") % NUM_BUCKETS).cast("int")


def assign_variant(bucket: Column, design: Design = DEFAULT_DESIGN) -> Column:
    """Map a bucket to an arm. Treatment gets the top buckets, so ramping it up keeps its users."""
    first_treatment_bucket = round(NUM_BUCKETS * (1 - design.treatment_share))
    return F.when(bucket < first_treatment_bucket, CONTROL).otherwise(TREATMENT)


def assign_variants(
    users: DataFrame, experiment_id: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Assign every user at signup time, deterministically from the experiment and user ids."""
    experiment_col = F.lit(experiment_id)
    return (
        get_user_profiles(users, "signup_at")
        .withColumn("bucket", assign_bucket(experiment_col, F.col("user_id")))
        .select(
            "user_id",
            *alias_columns(
                experiment_id=experiment_col,
                variant=assign_variant(F.col("bucket"), design),
                assigned_at="signup_at",
            ),
            "bucket",
        )
    )


def distinct_experiment_ids(df: DataFrame) -> DataFrame:
    """Return one row per distinct ``experiment_id``."""
    return df.select("experiment_id").distinct()


def is_valid_assignment() -> Column:
    """Return true for assignment rows with a user id, a timestamp and one of the two arms."""
    has_required_fields = (
        F.isnotnull("user_id") & F.isnotnull("assigned_at") & F.isnotnull("variant")
    )
    return has_required_fields & F.col("variant").isin(*ARMS)


def first_assignment_per_arm(assignments: DataFrame) -> DataFrame:
    """Return the earliest ``control_at`` and ``treatment_at`` per experiment and user."""
    min_timestamps = agg_per_arm("at", F.min, "assigned_at")
    return aggregate_by_key(
        assignments.filter(is_valid_assignment()),
        "user_id",
        lambda df: df.groupBy("experiment_id", "user_id").agg(*min_timestamps),
    )


def resolve_first_assignment(first_assignments: DataFrame) -> DataFrame:
    """Resolve :func:`first_assignment_per_arm` rows to the earlier arm; ties go to control."""
    first_assigned_at = F.least("control_at", "treatment_at")
    return first_assignments.select(
        "experiment_id",
        "user_id",
        *alias_columns(
            variant=F.when(
                is_true(F.col("control_at") == first_assigned_at), CONTROL
            ).otherwise(TREATMENT),
            assigned_at=first_assigned_at,
            in_both_arms=F.isnotnull("control_at") & F.isnotnull("treatment_at"),
        ),
    )


def members(assignments: DataFrame) -> DataFrame:
    """Return the arm and timestamp of the earliest valid assignment per experiment and user.

    Members are the population for every analysis measured from assignment time. Unlike units, they
    need not be known users or have any events.
    """
    return resolve_first_assignment(first_assignment_per_arm(assignments)).drop(
        "in_both_arms"
    )
