"""Reach, overlap and account linking queries over a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftframe.operators.audiences import interactions, linking, reach
from liftframe.shop import Shop


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each arm's active users per day and over the trailing week."""
    shop = Shop(spark, data_dir)
    return reach.approx_active_users(shop.members, shop.events)


def approx_experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of experiments."""
    return reach.approx_experiment_overlap(Shop(spark, data_dir).assignments)


def experiment_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test overlapping experiments for correlated assignment and non-additive effects."""
    shop = Shop(spark, data_dir)
    return interactions.experiment_interactions(shop.members, shop.events)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share sessions and count experiments where a cluster spans both arms."""
    shop = Shop(spark, data_dir)
    return linking.linked_accounts(shop.events, shop.assignments)
