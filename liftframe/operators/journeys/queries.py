"""Funnel, session and retention queries over a directory of shop tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftframe.operators.journeys import cohorts, visits
from liftframe.shop import REPORTING_TIME, Shop


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each arm who complete the funnel steps in order in their first week."""
    shop = Shop(spark, data_dir)
    return cohorts.ordered_funnel(shop.members, shop.events)


def time_to_purchase(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate each arm's cumulative conversion rate by day since assignment."""
    shop = Shop(spark, data_dir)
    return cohorts.time_to_purchase(shop.members, shop.events, as_of)


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by signup week and acquisition channel."""
    shop = Shop(spark, data_dir)
    return cohorts.signup_retention(shop.users, shop.events)


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, bounces and funnel steps per day and device, with the median duration."""
    shop = Shop(spark, data_dir)
    return visits.session_funnel(shop.users, shop.events)


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most frequent session paths per device."""
    shop = Shop(spark, data_dir)
    return visits.top_session_paths(shop.users, shop.events)


def purchase_chance_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per device, the probability of a session reaching a purchase from each event type."""
    shop = Shop(spark, data_dir)
    return visits.purchase_chance_by_event(shop.users, shop.events)
