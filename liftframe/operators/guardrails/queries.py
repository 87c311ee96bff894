"""Guardrail and bot detection queries over a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.operators.guardrails import bots, side_effects
from liftframe.shop import Shop
from liftframe.sources.schemas import PAGE_LOADS, REFUNDS


def refund_guardrail(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Test whether treatment raises the buyer refund rate, and report net revenue per arm."""
    shop = Shop(spark, data_dir)
    return side_effects.refund_guardrail(
        shop.members, shop.orders, shop.read(REFUNDS), design
    )


def latency_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, tail and maximum page latency per arm and page type."""
    shop = Shop(spark, data_dir)
    return side_effects.latency_guardrail(shop.members, shop.read(PAGE_LOADS))


def event_guardrails(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Report whether each event type's rate is up, down or flat under treatment."""
    shop = Shop(spark, data_dir)
    return side_effects.event_guardrails(shop.members, shop.events, design)


def bot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who exceed the event rate thresholds or have a bot user agent."""
    shop = Shop(spark, data_dir)
    return bots.bot_users(shop.events, shop.read(PAGE_LOADS))


def bot_filtered_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment's conversion with and without bots."""
    shop = Shop(spark, data_dir)
    return bots.bot_filtered_lift(shop.users, shop.assignments, shop.events)
