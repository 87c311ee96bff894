"""Differences in mean revenue, with normal confidence intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftframe.design import ARMS, DEFAULT_DESIGN, Design
from liftframe.functions.clock import WEEK, periods_between
from liftframe.functions.columns import ColumnOrName, alias_columns
from liftframe.functions.distributions import two_sided_p_value
from liftframe.functions.estimates import confidence_interval, divide_or_zero
from liftframe.operators.frames import (
    BY_EXPERIMENT,
    arm_column_names,
    arm_difference,
    filter_to_arms,
    agg_per_arm,
    min_across_arms,
    sum_by_arm,
)
from liftframe.operators.skew import HotKeys


def mean_amount(amount: ColumnOrName) -> Column:
    """Compute the mean of decimal amounts from their exact sum."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def sample_variance(amount: ColumnOrName) -> Column:
    """Compute the sample variance, returning exactly 0 when all amounts are equal.

    Merging partial aggregates would otherwise leave floating-point error in that case.
    """
    return F.when(F.min(amount) < F.max(amount), F.var_samp(amount)).otherwise(0.0)


def difference_standard_error() -> Column:
    """Compute the standard error of a difference in means from each arm's variance and size."""
    control, treatment = (
        F.col(f"{arm}_variance") / F.col(f"{arm}_users") for arm in ARMS
    )
    return F.sqrt(control + treatment)


def revenue_per_user_test(
    units: DataFrame, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Run a two-sample z-test on mean revenue, without assuming equal variances."""
    return (
        filter_to_arms(units)
        .groupBy("experiment_id")
        .agg(
            *agg_per_arm("users", F.count, "revenue"),
            *agg_per_arm("mean", mean_amount, "revenue"),
            *agg_per_arm("variance", sample_variance, "revenue"),
        )
        .filter(min_across_arms() >= 2)
        .withColumns(
            {
                "difference": arm_difference("mean"),
                "std_error": difference_standard_error(),
            }
        )
        .drop(*arm_column_names("variance"))
        .withColumn("z_score", divide_or_zero("difference", "std_error"))
        .withColumn("p_value", two_sided_p_value("z_score"))
        .select("*", *confidence_interval("difference", "std_error", design))
    )


def order_value_test(units: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Compare average order value, with a delta-method interval for the ratio of user totals.

    The randomization unit is the user, not the order, so the variance comes from each user's
    residual: actual revenue minus the revenue predicted by their order count. Squared residuals
    are summed over groups of users with the same order count, which takes one pass over the units
    and avoids catastrophic cancellation between large sums.
    """
    group_size = F.col("size")
    orders_per_user = F.col("priced_orders")
    revenue = F.col("revenue")
    by_order_count = (
        filter_to_arms(units)
        .groupBy("experiment_id", "variant", "priced_orders")
        .agg(
            *alias_columns(
                size=F.count("*"),
                revenue=F.sum(revenue),
                within=sample_variance(revenue),
            )
        )
    )
    arm_window = Window.partitionBy("experiment_id", "variant")
    avg_order_value = F.try_divide(
        F.sum(revenue).over(arm_window).cast("double"),
        F.sum(group_size * orders_per_user).over(arm_window),
    )
    mean_residual = (
        revenue.cast("double") / group_size - avg_order_value * orders_per_user
    )
    arm_totals = sum_by_arm(
        by_order_count.withColumn(
            "squares",
            (group_size - 1) * F.col("within") + group_size * mean_residual**2,
        ),
        BY_EXPERIMENT,
        users=group_size,
        buyers=F.when(orders_per_user > 0, group_size),
        orders=group_size * orders_per_user,
        revenue=revenue,
        squares="squares",
    )
    arm_stats = {}
    for arm in ARMS:
        users = F.col(f"{arm}_users")
        orders = F.col(f"{arm}_orders")
        residual_variance = F.col(f"{arm}_squares") / (users - 1)
        arm_stats[f"{arm}_value"] = F.col(f"{arm}_revenue").cast("double") / orders
        arm_stats[f"{arm}_variance"] = residual_variance * (users / orders) ** 2
    return (
        arm_totals.filter(min_across_arms("buyers") >= 2)
        .withColumns(arm_stats)
        .select(
            "experiment_id",
            *arm_column_names("orders", "value"),
            arm_difference("value").alias("difference"),
            *confidence_interval(
                arm_difference("value"), difference_standard_error(), design
            ),
        )
    )


def with_pre_post_revenue(
    members: DataFrame, orders: DataFrame, period_length: timedelta
) -> DataFrame:
    """Add each member's revenue in the ``period_length`` ``before`` and ``after`` assignment."""
    priced_orders = orders.select(
        "order_id", "user_id", "ordered_at", "revenue"
    ).dropna()
    period = F.col("period")
    hot_users = HotKeys.of(priced_orders, "user_id")
    user_revenue = (
        hot_users.join(priced_orders, members, distinct=True)
        .withColumn(
            "period", periods_between("assigned_at", "ordered_at", period_length)
        )
        .filter(period.isin(-1, 0))
        .groupBy("experiment_id", "user_id")
        .agg(
            *alias_columns(
                before=F.sum(F.when(period == -1, F.col("revenue"))),
                after=F.sum(F.when(period == 0, F.col("revenue"))),
            )
        )
    )
    return members.join(user_revenue, ["experiment_id", "user_id"], "left").fillna(
        0, ["before", "after"]
    )


def cuped_revenue_lift(
    members: DataFrame,
    orders: DataFrame,
    period_length: timedelta = 2 * WEEK,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Compare revenue using CUPED, with pre-assignment revenue as the covariate.

    See Deng et al. (2013). Adjusted revenue is linear in pre- and post-assignment revenue, so its
    mean and variance follow from their moments without a second pass.
    """
    moments = (
        with_pre_post_revenue(members, orders, period_length)
        .groupBy("experiment_id")
        .agg(
            *alias_columns(
                var_before=sample_variance("before"),
                var_after=sample_variance("after"),
                covariance=F.covar_samp("before", "after"),
            ),
            *agg_per_arm("users", F.count, "after"),
            *agg_per_arm("before", mean_amount, "before"),
            *agg_per_arm("after", mean_amount, "after"),
            *agg_per_arm("var_before", F.var_samp, "before"),
            *agg_per_arm("var_after", F.var_samp, "after"),
            *agg_per_arm("covariance", F.covar_samp, "before", "after"),
        )
        .filter(min_across_arms() >= 2)
    )
    has_variance = F.least("var_before", "var_after") > 0
    theta = F.col("theta")
    covariance = F.col("covariance")
    adjusted_variances = {
        f"{arm}_variance": F.greatest(
            F.col(f"{arm}_var_after")
            - 2 * theta * F.col(f"{arm}_covariance")
            + theta**2 * F.col(f"{arm}_var_before"),
            F.lit(0.0),
        )
        for arm in ARMS
    }
    variance_reduction = F.when(
        has_variance, theta * covariance / F.col("var_after")
    ).otherwise(0.0)
    adjusted_difference = arm_difference("after") - theta * arm_difference("before")
    return (
        moments.withColumn(
            "theta",
            F.when(has_variance, covariance / F.col("var_before")).otherwise(0.0),
        )
        .withColumns(adjusted_variances)
        .select(
            "experiment_id",
            "theta",
            *alias_columns(
                variance_reduction=variance_reduction,
                raw_difference=arm_difference("after"),
                adjusted_difference=adjusted_difference,
            ),
            *confidence_interval(
                adjusted_difference, difference_standard_error(), design
            ),
        )
    )
