"""Conversion test and ship decision queries over a directory of shop tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions import distributions
from liftframe.operators.inference import (
    attribution,
    bayesian,
    decision,
    multiplicity,
    planning,
    randomization,
    segments,
)
from liftframe.operators.model.outcomes import build_units, event_flags
from liftframe.shop import REPORTING_TIME, Shop
from liftframe.sources.schemas import EXPOSURES, PLANS
from liftframe.sources.workspace import materialize


def analyze_experiments(
    spark: SparkSession,
    data_dir: str,
    design: Design = DEFAULT_DESIGN,
    strict: bool = False,
) -> DataFrame:
    """Return each experiment's ship recommendation with all supporting statistics.

    If ``strict`` is true, raise ``UndecidableError`` when any experiment cannot be decided.
    """
    shop = Shop(spark, data_dir)
    decisions = decision.analyze_experiments(shop.units, shop.experiments, design)
    if strict:
        decisions = materialize(decisions)
        decision.require_decidable(decisions)
    return decisions


def pair_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot control and treatment counts into one row per experiment."""
    return decision.pair_arms(Shop(spark, data_dir).units)


def conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's conversion rates with their absolute and relative lift."""
    return decision.add_conversion_lift(pair_arms(spark, data_dir))


def two_proportion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-sided pooled z-test of conversion for each experiment."""
    return decision.add_two_proportion_test(pair_arms(spark, data_dir))


def lift_interval(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Return the confidence interval of each experiment's absolute lift."""
    return decision.add_lift_interval(pair_arms(spark, data_dir), design)


def normal_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal CDF of each z-score, which is the one-sided p-value for a negative lift."""
    cdf = distributions.normal_cdf("z_score").alias("normal_cdf")
    return two_proportion_test(spark, data_dir).select("experiment_id", "z_score", cdf)


def power_check(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Check whether both arms of each experiment are large enough to detect the planned effect."""
    return decision.power_check(pair_arms(spark, data_dir), design)


def ship_decision(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Return each experiment's recommendation with only the four criteria that determine it."""
    gate_columns = ["absolute_lift", "significant", "srm_passed", "adequately_powered"]
    decisions = analyze_experiments(spark, data_dir, design)
    return decisions.select("experiment_id", *gate_columns, "recommendation")


def required_sample_size(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Compute each experiment's required sample size and shortfall for several effect sizes.

    The effect sizes are 0.5, 1, 2.5 and 5 percentage points, plus the design's minimum detectable
    effect rounded to the nearest basis point.
    """
    return planning.required_sample_size(pair_arms(spark, data_dir), design=design)


def prelaunch_feasibility(
    spark: SparkSession,
    data_dir: str,
    baseline: float | None = None,
    mde: float | None = None,
    alpha: float | None = None,
    power: float | None = None,
) -> DataFrame:
    """Compute each plan's sample size and the smallest effect detectable with its prior traffic.

    Traffic is measured over the two weeks before the plan starts. Any setting passed here
    overrides the registered value in every plan.
    """
    overrides = dict(
        planned_baseline=baseline, planned_mde=mde, alpha=alpha, planned_power=power
    )
    overrides = {name: value for name, value in overrides.items() if value is not None}
    if not all(0 < value < 1 for value in overrides.values()):
        raise ValueError(f"Settings must lie strictly between 0 and 1: {overrides}")
    shop = Shop(spark, data_dir)
    plans = shop.read(PLANS).withColumns(
        {name: F.lit(value) for name, value in overrides.items()}
    )
    traffic = planning.with_baseline_traffic(plans, shop.users, shop.events)
    return planning.prelaunch_feasibility(traffic)


def enrolment_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORTING_TIME,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Forecast the days each experiment needs to reach its planned size at last week's rate.

    Events that occurred or were received at or after ``as_of`` are excluded.
    """
    shop = Shop(spark, data_dir)
    events_as_of = shop.events.filter(F.greatest("event_at", "received_at") < as_of)
    units = build_units(shop.users, shop.assignments, event_flags(events_as_of))
    return planning.enrolment_forecast(units, shop.read(PLANS), as_of, defaults=design)


def planned_design_decision(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Evaluate each experiment against its registered design."""
    plans = Shop(spark, data_dir).read(PLANS)
    return planning.planned_design_decision(pair_arms(spark, data_dir), plans, design)


def false_discovery_control(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Adjust the experiments' p-values for multiple testing."""
    tests = decision.filter_comparable(two_proportion_test(spark, data_dir))
    return multiplicity.adjust_p_values(
        tests.select("experiment_id", "p_value"), design.alpha
    )


def bayesian_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each treatment's probability of beating control and its expected loss if shipped."""
    return bayesian.bayesian_conversion(pair_arms(spark, data_dir))


def segment_lift_tests(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Test conversion separately for every device, channel and country."""
    return segments.segment_lift_tests(Shop(spark, data_dir).units, design=design)


def effect_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices, channels and days whose lift has the same sign as the overall lift."""
    return segments.effect_consistency(Shop(spark, data_dir).units)


def effect_heterogeneity(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Test whether lift differs significantly across devices, channels, countries or days."""
    return segments.effect_heterogeneity(Shop(spark, data_dir).units, design=design)


def stratified_lift(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Estimate lift stratified by device and channel to adjust for chance imbalance in the arms."""
    return segments.stratified_lift(Shop(spark, data_dir).units, design=design)


def sample_ratio_mismatch(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Compare arm sizes with the planned split, overall, by device and by day."""
    shop = Shop(spark, data_dir)
    return randomization.sample_ratio_mismatch(
        shop.users, shop.assignments, shop.read(PLANS), design
    )


def covariate_balance(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Test whether the arms differ in their users' devices, channels or countries."""
    return randomization.covariate_balance(Shop(spark, data_dir).units, design=design)


def aa_calibration(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Measure the false positive rate over 100 A/A splits of all users."""
    shop = Shop(spark, data_dir)
    return randomization.aa_calibration(shop.users, shop.events, design=design)


def attributed_conversion(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Test all assigned users on their purchases in the first week after assignment."""
    shop = Shop(spark, data_dir)
    return attribution.attributed_conversion(shop.members, shop.events, design=design)


def exposed_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test only exposed users, counting purchases since their first exposure."""
    shop = Shop(spark, data_dir)
    return attribution.exposed_lift(shop.members, shop.read(EXPOSURES), shop.events)


def sequential_test(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Run a daily sequential test for each experiment and flag when it can be stopped."""
    shop = Shop(spark, data_dir)
    return attribution.sequential_test(shop.members, shop.events, design=design)


def novelty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lift in each week after assignment with that of the first week."""
    shop = Shop(spark, data_dir)
    return attribution.novelty_check(shop.members, shop.events)
