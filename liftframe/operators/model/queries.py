"""Queries for the outcome model, its stages and its summaries over a directory of shop tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.design import FUNNEL_STEPS, TREATMENT
from liftframe.operators.frames import filter_to_arms
from liftframe.operators.model import outcomes, summaries
from liftframe.shop import Shop

_UNIT_KEY = ("experiment_id", "user_id", "variant", "assigned_at")


def step_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each distinct event with its funnel step, if any."""
    events = Shop(spark, data_dir).events
    return (
        outcomes.step_indicators(events)
        .select("event_id", "user_id", *FUNNEL_STEPS)
        .distinct()
    )


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the funnel steps that each user in the event log has ever completed."""
    return outcomes.event_flags(Shop(spark, data_dir).events)


def user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's distinct orders and sum their revenue."""
    revenue_by_user = outcomes.user_revenue(Shop(spark, data_dir).orders)
    return revenue_by_user.select(
        "user_id", "order_count", F.col("revenue").cast("double")
    )


def assigned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignments of known users with their channel, device and country."""
    shop = Shop(spark, data_dir)
    profiles = outcomes.get_user_profiles(shop.users, *outcomes.USER_ATTRIBUTES)
    return outcomes.assigned_users(profiles, shop.assignments)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignments included in the analysis, with their funnel flags."""
    return Shop(spark, data_dir).units.select(*_UNIT_KEY, *FUNNEL_STEPS)


def attach_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's priced order count and revenue to each analysed assignment, 0 if none."""
    units = Shop(spark, data_dir).units_with_revenue
    return units.select(*_UNIT_KEY, "priced_orders", F.col("revenue").cast("double"))


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outcome model: attributes, funnel flags and revenue per analysed assignment."""
    return outcomes.user_funnel(Shop(spark, data_dir).units_with_revenue)


def assignment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analysed assignment with its UTC cohort date and conversion flag."""
    cohorts = outcomes.assignment_cohorts(Shop(spark, data_dir).units)
    return cohorts.select(*_UNIT_KEY, "experiment_date", "purchased")


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each variant's users per funnel stage, with stage-to-stage conversion rates."""
    return summaries.ordered(summaries.funnel_summary(Shop(spark, data_dir).units))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each variant's conversion and revenue."""
    return summaries.ordered(
        summaries.experiment_summary(Shop(spark, data_dir).units_with_revenue)
    )


def select_arm(
    spark: SparkSession, data_dir: str, variant: str = TREATMENT
) -> DataFrame:
    """Summarise one variant of every experiment, reading only that variant's assignments."""
    return filter_to_arms(experiment_summary(spark, data_dir), [variant])


def segment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each variant's conversion and revenue per user by device."""
    return ordered_results(spark, data_dir, ["device"])


def acquisition_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each variant's conversion and revenue per user by acquisition channel."""
    return ordered_results(spark, data_dir, ["acquisition_channel"])


def daily_experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each variant's conversion and revenue per user by assignment date."""
    units = Shop(spark, data_dir).units_with_revenue
    return summaries.ordered(summaries.daily_experiment_results(units))


def ordered_results(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = ("country",)
) -> DataFrame:
    """Break down each variant's results by user attributes (default: country), sorted by key."""
    units = Shop(spark, data_dir).units_with_revenue
    return summaries.ordered(summaries.segment_results(units, dimensions))
