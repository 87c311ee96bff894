"""Entry points that run the streaming jobs over all available data in a directory of shop tables.

Each job stores its state in ``output_dir``, which defaults to a new shared directory. Given the
directory of a previous run, the job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.shop import REPORTING_TIME, Shop
from liftframe.sources.schemas import (
    ASSIGNMENTS,
    EVENTS,
    EXPOSURES,
    ORDERS,
    PAGE_LOADS,
    PLANS,
    USERS,
)
from liftframe.sources.workspace import new_output_dir
from liftframe.streaming.carts import CartAbandonment
from liftframe.streaming.credits import ExposureAttribution
from liftframe.streaming.ingest import EventIngest
from liftframe.streaming.live_summary import LiveSummary
from liftframe.streaming.monitors import HourlyFunnel, LatencyAlerts, SampleRatioMonitor
from liftframe.streaming.sessions import Sessions


def stream_event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store streamed events, quarantining invalid ones, and return their counts."""
    job = EventIngest(spark, output_dir or new_output_dir(spark, "event_ingest"))
    return job.catch_up(Shop(spark, data_dir).stream(EVENTS))


def stream_experiment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each variant's funnel, conversion and revenue from the event and order streams."""
    shop = Shop(spark, data_dir)
    state_dir = output_dir or new_output_dir(spark, "live_summary")
    job = LiveSummary(spark, state_dir, shop.users, shop.assignments)
    return job.catch_up(shop.stream(EVENTS), shop.stream(ORDERS))


def stream_srm_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Flag the days on which an experiment's cumulative assignments show sample ratio mismatch."""
    shop = Shop(spark, data_dir)
    state_dir = output_dir or new_output_dir(spark, "split_monitor")
    job = SampleRatioMonitor(spark, state_dir, shop.read(PLANS), design)
    return job.catch_up(shop.stream(ASSIGNMENTS))


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of on-time funnel events per device."""
    shop = Shop(spark, data_dir)
    state_dir = output_dir or new_output_dir(spark, "hourly_funnel")
    job = HourlyFunnel(spark, state_dir, shop.users, users_version=shop.version(USERS))
    return job.catch_up(shop.stream(EVENTS))


def stream_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap."""
    job = Sessions(spark, output_dir or new_output_dir(spark, "sessions"))
    return job.catch_up(Shop(spark, data_dir).stream(EVENTS))


def stream_cart_abandonment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Track add-to-cart events that are not followed by a purchase within one day."""
    job = CartAbandonment(spark, output_dir or new_output_dir(spark, "carts"), as_of)
    return job.catch_up(Shop(spark, data_dir).stream(EVENTS))


def stream_exposure_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute each order to the buyer's latest exposure per experiment in a one-day lookback."""
    shop = Shop(spark, data_dir)
    job = ExposureAttribution(spark, output_dir or new_output_dir(spark, "credits"))
    return job.catch_up(shop.stream(EXPOSURES), shop.stream(ORDERS))


def stream_latency_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate page latency in one-hour sliding windows and flag those with too many slow loads."""
    job = LatencyAlerts(spark, output_dir or new_output_dir(spark, "latency_alerts"))
    return job.catch_up(Shop(spark, data_dir).stream(PAGE_LOADS))
