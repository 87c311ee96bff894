"""Queries that fit models to a directory of shop tables.

Queries that save a model or report write to ``output_dir``, defaulting to a new shared directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions.clock import WEEK
from liftframe.operators.learning import classifiers, clusters, effects, features, rules
from liftframe.shop import REPORTING_TIME, Shop
from liftframe.sources.schemas import BOT_LABELS, PAGE_LOADS
from liftframe.sources.workspace import new_output_dir


def adjusted_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each treatment's odds ratio, controlling for device, channel and country."""
    return effects.adjusted_odds_ratio(Shop(spark, data_dir).units)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = REPORTING_TIME - 2 * WEEK,
) -> DataFrame:
    """Predict each user's probability of purchasing in the two weeks after the cutoff."""
    shop = Shop(spark, data_dir)
    output_path = output_dir or new_output_dir(spark, "purchase_propensity")
    return classifiers.purchase_propensity(
        shop.users, shop.events, shop.orders, cutoff, output_path
    )


def bot_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on labelled accounts and predict the bot probability of every active account."""
    shop = Shop(spark, data_dir)
    output_path = output_dir or new_output_dir(spark, "bot_classifier")
    return classifiers.bot_classifier(
        shop.events, shop.read(PAGE_LOADS), shop.read(BOT_LABELS), output_path
    )


def behaviour_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group active users into six clusters by visits, views, carts, purchases and revenue."""
    shop = Shop(spark, data_dir)
    behaviour_features = features.build_behaviour_features(
        shop.users, shop.events, shop.orders
    )
    return clusters.behaviour_clusters(
        behaviour_features, output_dir or new_output_dir(spark, "clusters")
    )


def uplift_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each member's conversion probability with and without the treatment."""
    shop = Shop(spark, data_dir)
    member_features = features.build_member_features(
        shop.users, shop.members, shop.events
    )
    return effects.uplift_scores(
        member_features, output_dir or new_output_dir(spark, "uplift")
    )


def responsive_segment_discovery(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Find the segments each treatment helps or harms most and validate them on a holdout set."""
    shop = Shop(spark, data_dir)
    member_features = features.build_member_features(
        shop.users, shop.members, shop.events
    )
    return rules.responsive_segments(member_features, shop.orders, design=design)
