"""Sample size calculations, enrolment forecasts and feasibility checks for experiment plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import ARMS, DEFAULT_DESIGN, PURCHASE, Design
from liftframe.functions.clock import DAY, WEEK, period_no, add_interval
from liftframe.functions.columns import to_indicator, is_true, alias_columns
from liftframe.functions.distributions import critical_z, normal_quantile
from liftframe.functions.estimates import (
    TwoProportionComparison,
    fraction_or_default,
    users_per_arm,
)
from liftframe.operators.frames import (
    BY_EXPERIMENT,
    sum_across_arms,
    min_across_arms,
    sum_by_arm,
)
from liftframe.operators.inference.decision import (
    baseline_rate,
    filter_comparable,
    passes_all_gates,
    meets_sample_size,
    required_users,
    add_sample_ratio_test,
    add_two_proportion_test,
)
from liftframe.operators.model.outcomes import get_user_profiles
from liftframe.operators.sizing import sized_join
from liftframe.operators.timelines import period_boundary_events


def required_sample_size(
    counts: DataFrame,
    basis_points: Sequence[int] = (50, 100, 250, 500),
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute the required sample size and shortfall for each experiment with a control arm.

    Returns one row per experiment and effect size: those in ``basis_points``, plus the design's
    minimum detectable effect (MDE) rounded to the nearest basis point.
    """
    effect_sizes = sorted({*basis_points, max(round(design.mde * 10_000), 1)})
    shortfall = F.col("required_users") - F.col("smaller_arm_users")
    return (
        counts.filter(F.col("control_users") > 0)
        .withColumn("mde_basis_points", F.explode(F.lit(effect_sizes)))
        .select(
            "experiment_id",
            "mde_basis_points",
            *alias_columns(
                baseline=baseline_rate(design),
                required_users=required_users(
                    F.col("mde_basis_points") / 10_000, design
                ),
                smaller_arm_users=min_across_arms(),
            ),
        )
        .withColumns(
            {
                "users_lacking": F.when(shortfall < 0, 0).otherwise(shortfall),
                "adequately_powered": is_true(shortfall <= 0),
            }
        )
    )


def with_plan_settings(
    counts: DataFrame, plans: DataFrame, defaults: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Add each experiment's registered settings and the resulting ``required_users``.

    Missing or invalid settings fall back to ``defaults``.
    """
    counts_with_plans = counts.join(plans, "experiment_id", "left")
    return _with_required_users(
        counts_with_plans, counts.columns, baseline_rate(defaults), defaults
    )


def planned_design_decision(
    counts: DataFrame, plans: DataFrame, defaults: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Compute ship decisions from registered plans; invalid settings fall back to ``defaults``."""
    counts_with_plans = with_plan_settings(filter_comparable(counts), plans, defaults)
    return (
        add_sample_ratio_test(
            add_two_proportion_test(counts_with_plans), defaults, F.col("share")
        )
        .select(
            "experiment_id",
            *alias_columns(
                absolute_lift=TwoProportionComparison().lift,
                significant=F.col("p_value") < F.col("alpha"),
            ),
            "srm_passed",
            "required_users",
            meets_sample_size("required_users").alias("adequately_powered"),
        )
        .withColumn("ship", passes_all_gates())
    )


def enrolment_forecast(
    units: DataFrame,
    plans: DataFrame,
    as_of: datetime,
    lookback: timedelta = WEEK,
    defaults: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Forecast the days until both arms reach the planned size, at their ``lookback`` growth rates.

    ``days_to_go`` is 0 once both have reached it. It is null if an undersized arm has no recent
    enrolments, or if the sample size is undefined for the baseline.
    """
    assigned_at = F.col("assigned_at")
    counts = sum_by_arm(
        units.filter(~is_true(assigned_at >= as_of)),
        BY_EXPERIMENT,
        users=F.lit(1),
        conversions="purchased",
        recent=to_indicator(assigned_at >= as_of - lookback),
    )
    lookback_days, days_remaining = lookback / DAY, []
    for arm in ARMS:
        shortfall = F.col("required_users") - F.col(f"{arm}_users")
        projected_days = F.ceil(
            F.try_divide(shortfall * lookback_days, f"{arm}_recent")
        )
        days_remaining.append(F.when(shortfall <= 0, 0).otherwise(projected_days))
    control_days, treatment_days = days_remaining
    return with_plan_settings(filter_comparable(counts), plans, defaults).select(
        "experiment_id",
        "required_users",
        *alias_columns(
            smaller_arm_users=min_across_arms(),
            users_per_day=sum_across_arms("recent") / lookback_days,
            days_to_go=F.when(
                control_days.isNotNull() & treatment_days.isNotNull(),
                F.greatest(*days_remaining),
            ),
        ),
    )


def with_baseline_traffic(
    plans: DataFrame,
    users: DataFrame,
    events: DataFrame,
    lookback: timedelta = 2 * WEEK,
) -> DataFrame:
    """Add counts of known ``visitors`` and ``buyers`` in the ``lookback`` before a plan starts."""
    flagged_events = events.withColumn(
        "purchased", to_indicator(F.col("event_name") == PURCHASE)
    )
    visits = sized_join(
        period_boundary_events(flagged_events, lookback, by=["purchased"]),
        get_user_profiles(users),
        "user_id",
    )
    last_period = period_no("starts_at", lookback)
    event_at = F.col("event_at")
    plan_periods = plans.withColumn(
        "period", F.explode(F.array(last_period - 1, last_period))
    )
    traffic = (
        visits.withColumn("period", period_no(event_at, lookback))
        .join(plan_periods, "period")
        .filter(
            (event_at >= add_interval("starts_at", -lookback))
            & (event_at < F.col("starts_at"))
        )
        .groupBy("experiment_id", "user_id")
        .agg(F.max("purchased").alias("purchased"))
        .groupBy("experiment_id")
        .agg(*alias_columns(visitors=F.count("*"), buyers=F.sum("purchased")))
    )
    return plans.join(traffic, "experiment_id", "left").fillna(
        0, ["visitors", "buyers"]
    )


def prelaunch_feasibility(
    traffic: DataFrame, defaults: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Check whether each plan's baseline traffic meets the sample size in its smaller arm.

    ``traffic`` is the output of :func:`with_baseline_traffic`. ``detectable_basis_points`` is the
    smallest effect detectable with that traffic, or null if there is none. Plans without a valid
    baseline use the conversion rate of those visitors.
    """
    traffic_columns = ["experiment_id", "visitors", "buyers"]
    effect_bps = F.col("basis_points")
    smaller_arm_users = F.col("visitors") * F.least("share", 1 - F.col("share"))
    required_size = users_per_arm(
        F.col("baseline"), effect_bps / 10_000, F.col("z_alpha"), F.col("z_power")
    )
    return (
        _with_required_users(
            traffic, traffic_columns, F.try_divide("buyers", "visitors"), defaults
        )
        .withColumn("feasible", is_true(F.col("required_users") <= smaller_arm_users))
        .withColumn("basis_points", F.explode(F.sequence(F.lit(1), F.lit(10_000))))
        .groupBy(*traffic_columns, "baseline", "required_users", "feasible")
        .agg(
            F.min(F.when(required_size <= smaller_arm_users, effect_bps)).alias(
                "detectable_basis_points"
            )
        )
    )


def _with_required_users(
    plans: DataFrame,
    keep_columns: Sequence[str],
    default_baseline: Column,
    defaults: Design,
) -> DataFrame:
    """Select ``keep_columns`` and add each plan's resolved settings and ``required_users``."""
    settings = alias_columns(
        share=fraction_or_default("treatment_share", defaults.treatment_share),
        baseline=fraction_or_default("planned_baseline", default_baseline),
        mde=fraction_or_default("planned_mde", defaults.mde),
        alpha=fraction_or_default("alpha", defaults.alpha),
        power=fraction_or_default("planned_power", defaults.power),
    )
    required_size = users_per_arm(
        *map(F.col, ("baseline", "mde", "z_alpha", "z_power"))
    )
    return (
        plans.select(*keep_columns, *settings)
        .withColumns(
            {"z_alpha": critical_z("alpha"), "z_power": normal_quantile("power")}
        )
        .withColumn("required_users", required_size)
    )
