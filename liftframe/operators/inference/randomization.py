"""Randomization checks: sample ratio mismatch, covariate balance and A/A false positive rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions.clock import to_utc_date
from liftframe.functions.columns import alias_columns, total
from liftframe.functions.distributions import chi_square_p_value
from liftframe.functions.estimates import TwoProportionComparison, fraction_or_default
from liftframe.operators.frames import (
    arm_column_names,
    sum_across_arms,
    explode_dimensions,
    filter_to_arms,
    repartition_across_cores,
    agg_per_arm,
    min_across_arms,
    sum_by_arm,
)
from liftframe.operators.inference.decision import (
    COUNT_COLUMNS,
    add_conversion_test,
    add_sample_ratio_test,
)
from liftframe.operators.inference.segments import (
    BY_DIMENSION,
    BY_SEGMENT,
    segment_counts,
    with_overall_counts,
)
from liftframe.operators.model.assignment import assign_bucket, assign_variant
from liftframe.operators.model.outcomes import (
    USER_ATTRIBUTES,
    event_flags,
    join_assignments,
    get_user_profiles,
)


def planned_sample_ratio_test(
    counts: DataFrame, plans: DataFrame, defaults: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Add each experiment's planned treatment share (``expected_share``) and sample ratio test."""
    with_expected_share = counts.join(plans, "experiment_id", "left").select(
        *counts.columns,
        fraction_or_default("treatment_share", defaults.treatment_share).alias(
            "expected_share"
        ),
    )
    return add_sample_ratio_test(with_expected_share, defaults, F.col("expected_share"))


def sample_ratio_mismatch(
    users: DataFrame,
    assignments: DataFrame,
    plans: DataFrame,
    defaults: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Test the sample ratio overall, per device and per day, before any assignment is dropped."""
    with_profiles = join_assignments(
        filter_to_arms(assignments), get_user_profiles(users, "device"), "left"
    )
    exploded = explode_dimensions(
        with_profiles,
        ["experiment_id", "variant"],
        overall=F.lit(None),
        device="device",
        experiment_date=to_utc_date("assigned_at"),
    )
    return planned_sample_ratio_test(
        sum_by_arm(exploded, BY_SEGMENT, users=F.lit(1)), plans, defaults
    ).select(
        *BY_SEGMENT,
        *arm_column_names("users"),
        "expected_share",
        *alias_columns(
            chi_square="srm_chi_square", p_value="srm_p_value", passed="srm_passed"
        ),
    )


def covariate_balance(
    units: DataFrame,
    dimensions: Sequence[str] = USER_ATTRIBUTES,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Run Pearson's chi-square test of independence between arm and each unit attribute.

    With two arms of sizes C and T, the statistic is C * T times the sum over segments of the
    squared difference between the segment's shares of the arms, divided by the segment's size.
    """
    share_diff = TwoProportionComparison("users", "users_overall").lift
    segment_size = sum_across_arms()
    term = (
        share_diff**2
        / segment_size
        * F.col("control_users_overall")
        * F.col("treatment_users_overall")
    )
    return (
        with_overall_counts(segment_counts(units, dimensions))
        .filter(min_across_arms("users_overall") > 0)
        .groupBy(*BY_DIMENSION)
        .agg(
            *alias_columns(
                segments=F.count("*"),
                chi_square=F.sum(term),
                gap=F.max(F.abs(share_diff)),
            )
        )
        .select(
            *BY_DIMENSION,
            "segments",
            "chi_square",
            *alias_columns(
                p_value=chi_square_p_value("chi_square", F.col("segments") - 1),
                max_share_gap="gap",
            ),
        )
        .withColumn("balanced", F.col("p_value") >= design.srm_alpha)
    )


def aa_calibration(
    users: DataFrame,
    events: DataFrame,
    num_splits: int = 100,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Run an A/A conversion test on each of ``num_splits`` splits of all active users.

    If the assignment rule and the test are valid, about ``alpha`` of the splits are significant.
    """
    population = (
        get_user_profiles(users)
        .join(event_flags(events), "user_id")
        .select("user_id", "purchased")
    )
    dummy_ids = F.lit([f"aa_{split_no}" for split_no in range(1, num_splits + 1)])
    counts = (
        repartition_across_cores(population, F.xxhash64("user_id"))
        .select("*", F.posexplode(dummy_ids).alias("position", "dummy_id"))
        .withColumn(
            "variant",
            assign_variant(assign_bucket(F.col("dummy_id"), F.col("user_id")), design),
        )
        .groupBy((F.col("position") + 1).alias("split_no"))
        .agg(
            *agg_per_arm("users", F.count, "purchased"),
            *agg_per_arm("conversions", total, "purchased"),
        )
    )
    return add_conversion_test(counts, design).select(
        "split_no", *COUNT_COLUMNS, "z_score", "significant"
    )
