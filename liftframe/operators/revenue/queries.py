"""Revenue comparison queries over a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.operators.revenue import bootstrap, distribution, means
from liftframe.shop import Shop


def revenue_per_user_test(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Test the difference between the arms' mean revenue per user."""
    return means.revenue_per_user_test(Shop(spark, data_dir).units_with_revenue, design)


def order_value_test(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Compare the arms' average order value, accounting for correlation among a user's orders."""
    return means.order_value_test(Shop(spark, data_dir).units_with_revenue, design)


def cuped_revenue_lift(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Compare two weeks of revenue, CUPED-adjusted using the two weeks before assignment."""
    shop = Shop(spark, data_dir)
    return means.cuped_revenue_lift(shop.members, shop.orders, design=design)


def capped_revenue_lift(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Compare revenue per user with the top 1% of spenders capped."""
    return distribution.capped_revenue_lift(
        Shop(spark, data_dir).units_with_revenue, design=design
    )


def revenue_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether treatment users tend to spend more than control users (Mann-Whitney U)."""
    return distribution.revenue_rank_test(Shop(spark, data_dir).units_with_revenue)


def revenue_bootstrap(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Bootstrap a confidence interval for the revenue difference without assuming normality."""
    return bootstrap.revenue_bootstrap(
        Shop(spark, data_dir).units_with_revenue, design=design
    )
