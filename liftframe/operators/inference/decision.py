"""Conversion tests and ship recommendations computed from per-arm counts.

:func:`pair_arms` aggregates units to four counts per group. Every later step only adds columns to
those rows, so a single job can test any number of experiments or segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.errors import UndecidableError
from liftframe.functions.columns import is_true
from liftframe.functions.distributions import chi_square_p_value, two_sided_p_value
from liftframe.functions.estimates import (
    TwoProportionComparison,
    confidence_interval,
    sample_ratio_chi_square,
    users_per_arm,
)
from liftframe.operators.frames import (
    BY_EXPERIMENT,
    arm_column_names,
    min_across_arms,
    sum_by_arm,
)
from liftframe.operators.model.summaries import row_weight

# Published values of the ``recommendation`` column.
SHIP = "Ship treatment"
HOLD = "Do not ship; collect more evidence"

COUNT_COLUMNS = arm_column_names("users", "conversions")

_MAX_ERROR_EXAMPLES = 10


def pair_arms(units: DataFrame, group_by: Sequence[str] = BY_EXPERIMENT) -> DataFrame:
    """Pivot each arm's ``users`` and ``conversions`` into one row per group."""
    return sum_by_arm(units, group_by, users=row_weight(units), conversions="purchased")


def filter_comparable(counts: DataFrame) -> DataFrame:
    """Keep rows that have users in both arms."""
    return counts.filter(min_across_arms() > 0)


def add_conversion_lift(counts: DataFrame) -> DataFrame:
    """Add both conversion rates and the absolute and relative lift over control."""
    rates = TwoProportionComparison()
    return counts.withColumns(
        {
            "control_rate": rates.control,
            "treatment_rate": rates.treatment,
            "absolute_lift": rates.lift,
            "relative_lift": rates.relative_lift,
        }
    )


def add_two_proportion_test(counts: DataFrame) -> DataFrame:
    """Add the ``z_score`` and two-sided ``p_value`` of the pooled two-proportion z-test."""
    scored = counts.withColumn("z_score", TwoProportionComparison().z_score)
    return scored.withColumn("p_value", two_sided_p_value("z_score"))


def add_lift_interval(counts: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Add the unclipped Wald interval of the absolute lift, using the unpooled standard error."""
    rates = TwoProportionComparison()
    return counts.select(
        "*", *confidence_interval(rates.lift, F.sqrt(rates.variance), design)
    )


def add_conversion_test(
    counts: DataFrame, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Add rates, lifts, the z-test, the confidence interval and a ``significant`` flag."""
    test_results = add_lift_interval(
        add_two_proportion_test(add_conversion_lift(counts)), design
    )
    return test_results.withColumn(
        "significant", is_true(F.col("p_value") < design.alpha)
    )


def add_sample_ratio_test(
    counts: DataFrame,
    design: Design = DEFAULT_DESIGN,
    treatment_share: Column | None = None,
) -> DataFrame:
    """Add a sample ratio mismatch (SRM) test against the design's or a per-row treatment share."""
    treatment_share = (
        F.lit(design.treatment_share) if treatment_share is None else treatment_share
    )
    return (
        counts.withColumn(
            "srm_chi_square",
            sample_ratio_chi_square(*arm_column_names("users"), treatment_share),
        )
        .withColumn("srm_p_value", chi_square_p_value("srm_chi_square"))
        .withColumn("srm_passed", is_true(F.col("srm_p_value") >= design.srm_alpha))
    )


def power_check(counts: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Add the required sample size per arm, and whether the smaller arm has reached it."""
    required_size = F.when(
        min_across_arms() > 0, required_users(F.lit(design.mde), design)
    )
    return counts.withColumns(
        {"planned_mde": F.lit(design.mde), "required_users_per_variant": required_size}
    ).withColumn("adequately_powered", meets_sample_size("required_users_per_variant"))


def add_ship_decision(counts: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Add all statistics, a ``status`` and the ``recommendation``.

    A treatment ships when its lift is positive and significant, the SRM test passes and both arms
    reach the required sample size. Statistics that cannot be computed are null and block shipping,
    so one invalid experiment does not affect the others; ``status`` gives the reason.
    """
    with_checks = power_check(
        add_sample_ratio_test(add_conversion_test(counts, design), design), design
    )
    status = (
        F.when(min_across_arms() == 0, "missing_arm")
        .when(F.isnull("required_users_per_variant"), "invalid_baseline")
        .otherwise("ok")
    )
    return with_checks.withColumns(
        {
            "status": status,
            "recommendation": F.when(passes_all_gates(), SHIP).otherwise(HOLD),
        }
    )


def analyze_experiments(
    units: DataFrame, experiments: DataFrame, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Apply :func:`add_ship_decision` to all ``experiments``, including those with no units."""
    counts = experiments.join(pair_arms(units), "experiment_id", "left").fillna(
        0, COUNT_COLUMNS
    )
    return add_ship_decision(counts, design)


def require_decidable(decisions: DataFrame) -> None:
    """Eagerly evaluate the decisions and raise ``UndecidableError`` if any status is not ``ok``."""
    undecidable = decisions.filter(F.col("status") != "ok").select(
        "experiment_id", "status"
    )
    examples = undecidable.orderBy("experiment_id").take(_MAX_ERROR_EXAMPLES)
    if examples:
        details = ", ".join(f"{row.experiment_id} ({row.status})" for row in examples)
        raise UndecidableError(
            f"Some experiments cannot be decided, among them: {details}"
        )


def baseline_rate(design: Design) -> Column:
    """Return the planned control conversion rate, falling back to the observed rate."""
    return (
        TwoProportionComparison().control
        if design.baseline is None
        else F.lit(design.baseline)
    )


def required_users(effect: Column, design: Design) -> Column:
    """Return the sample size per arm that the design needs to detect an absolute ``effect``."""
    quantiles = F.lit(design.z_alpha), F.lit(design.z_power)
    return users_per_arm(baseline_rate(design), effect, *quantiles)


def meets_sample_size(required_column: str) -> Column:
    """Return whether both arms reach the sample size in ``required_column``."""
    return is_true(min_across_arms() >= F.col(required_column))


def passes_all_gates() -> Column:
    """Return whether the lift is positive and significant, and the SRM and power checks pass."""
    checks_passed = (
        F.col("significant") & F.col("srm_passed") & F.col("adequately_powered")
    )
    return is_true(checks_passed & (F.col("absolute_lift") > 0))
