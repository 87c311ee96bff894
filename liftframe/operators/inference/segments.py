"""Conversion lift by segment. These breakdowns are diagnostic and never gate a decision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions.columns import alias_columns, total
from liftframe.functions.distributions import chi_square_p_value, normal_cdf
from liftframe.functions.estimates import (
    TwoProportionComparison,
    confidence_interval,
    proportion_variance,
)
from liftframe.operators.frames import (
    arm_column_names,
    sum_across_arms,
    explode_dimensions,
    min_across_arms,
)
from liftframe.operators.inference.decision import (
    COUNT_COLUMNS,
    filter_comparable,
    add_conversion_test,
    pair_arms,
)
from liftframe.operators.model.outcomes import USER_ATTRIBUTES, assignment_cohorts
from liftframe.operators.model.summaries import BY_VARIANT, row_weight

BY_DIMENSION = ("experiment_id", "dimension")
BY_SEGMENT = (*BY_DIMENSION, "segment")


def segment_counts(
    units: DataFrame, dimensions: Sequence[str] = USER_ATTRIBUTES
) -> DataFrame:
    """Count users and conversions per arm for every value of each dimension, including null."""
    if "experiment_date" in dimensions:
        units = assignment_cohorts(units)
    exploded = explode_dimensions(
        units.withColumn("users", row_weight(units)),
        [*BY_VARIANT, "users", "purchased"],
        **{name: name for name in dimensions},
    )
    return pair_arms(exploded, BY_SEGMENT)


def with_overall_counts(counts: DataFrame) -> DataFrame:
    """Add experiment-level totals to the output of :func:`segment_counts` as ``<count>_overall``."""
    dimension_window = Window.partitionBy(*BY_DIMENSION)
    return counts.withColumns(
        {
            f"{name}_overall": F.sum(name).over(dimension_window)
            for name in COUNT_COLUMNS
        }
    )


def segment_lift_tests(
    units: DataFrame,
    dimensions: Sequence[str] = USER_ATTRIBUTES,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Run the conversion test on every segment that has units in both arms."""
    return add_conversion_test(
        filter_comparable(segment_counts(units, dimensions)), design
    ).select(
        *BY_SEGMENT,
        *COUNT_COLUMNS,
        "absolute_lift",
        "relative_lift",
        "z_score",
        normal_cdf("z_score").alias("normal_cdf"),
        "p_value",
        "ci_low",
        "ci_high",
        "significant",
    )


def effect_consistency(
    units: DataFrame,
    dimensions: Sequence[str] = ("device", "acquisition_channel", "experiment_date"),
) -> DataFrame:
    """Count, per dimension, the segments whose lift has the same sign as the overall lift."""
    lifts = with_overall_counts(segment_counts(units, dimensions)).withColumns(
        {
            "lift": TwoProportionComparison().lift,
            "overall_lift": TwoProportionComparison(
                "conversions_overall", "users_overall"
            ).lift,
        }
    )
    num_segments = F.col("segments")
    return (
        lifts.filter(F.isnotnull("overall_lift"))
        .groupBy(*BY_DIMENSION, "overall_lift")
        .agg(
            *alias_columns(
                segments=F.count("lift"),
                agreeing=F.count_if(F.signum("lift") == F.signum("overall_lift")),
                min_lift=F.min("lift"),
                max_lift=F.max("lift"),
            )
        )
        .withColumn(
            "consistent", (num_segments > 0) & (F.col("agreeing") == num_segments)
        )
    )


def effect_heterogeneity(
    units: DataFrame,
    dimensions: Sequence[str] = (*USER_ATTRIBUTES, "experiment_date"),
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Run Cochran's Q test for heterogeneity of lift across each dimension's segments.

    Only segments with units in both arms are included; the rest count as ``skipped_segments``.
    Variances use Laplace-smoothed rates (one success and one failure added), so they stay positive
    at 0% or 100% conversion. ``i_squared`` is the share of the variation in lift not explained by
    chance. The test results are null for a dimension with fewer than two segments.
    """
    weight, lift = F.col("weight"), F.col("lift")
    control_variance, treatment_variance = (
        proportion_variance(
            (F.col(conversions_col) + 1) / (F.col(users_col) + 2), users_col
        )
        for conversions_col, users_col in zip(
            arm_column_names("conversions"), arm_column_names("users")
        )
    )
    dimension_window = Window.partitionBy(*BY_DIMENSION)
    pooled_lift = F.sum(weight * lift).over(dimension_window) / F.sum(weight).over(
        dimension_window
    )
    is_testable = F.col("segments") > 1
    dof = F.greatest(F.col("segments") - 1, F.lit(1))
    return (
        segment_counts(units, dimensions)
        .withColumns(
            {
                "weight": 1 / (control_variance + treatment_variance),
                "lift": TwoProportionComparison().lift,
            }
        )
        .withColumn("deviation", weight * (lift - pooled_lift) ** 2)
        .groupBy(*BY_DIMENSION)
        .agg(
            *alias_columns(
                segments=F.count(lift),
                skipped_segments=F.count_if(lift.isNull()),
                q_statistic=F.sum("deviation"),
            )
        )
        .withColumns(
            {
                "q_statistic": F.when(is_testable, F.col("q_statistic")),
                "i_squared": F.when(
                    is_testable, 1 - dof / F.greatest("q_statistic", dof)
                ),
                "p_value": F.when(is_testable, chi_square_p_value("q_statistic", dof)),
            }
        )
        .withColumn("heterogeneous", F.col("p_value") < design.alpha)
    )


def stratified_lift(
    units: DataFrame,
    strata: Sequence[str] = ("device", "acquisition_channel"),
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute the size-weighted mean lift across strata, skipping strata that lack either arm."""
    comparison = TwoProportionComparison()
    has_both_arms = min_across_arms() > 0
    stratum_size = sum_across_arms()
    users_used = F.sum(F.when(has_both_arms, stratum_size))
    return (
        pair_arms(units, ["experiment_id", *strata])
        .groupBy("experiment_id")
        .agg(
            *alias_columns(
                strata=F.count_if(has_both_arms),
                users_used=users_used,
                users_skipped=total(F.when(~has_both_arms, stratum_size)),
                absolute_lift=F.sum(stratum_size * comparison.lift) / users_used,
                std_error=F.sqrt(F.sum(stratum_size**2 * comparison.variance))
                / users_used,
            )
        )
        .filter(F.col("strata") > 0)
        .select("*", *confidence_interval("absolute_lift", "std_error", design))
    )
