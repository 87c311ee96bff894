"""Conversion tests that count only activity after a member's assignment or exposure."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions.clock import WEEK, to_utc_date
from liftframe.functions.columns import to_indicator, is_true, alias_columns
from liftframe.functions.estimates import TwoProportionComparison
from liftframe.operators.frames import sum_across_arms, min_across_arms, sum_by_arm
from liftframe.operators.inference.decision import (
    COUNT_COLUMNS,
    filter_comparable,
    add_conversion_test,
    pair_arms,
)
from liftframe.operators.skew import HotKeys
from liftframe.operators.timelines import (
    MEMBER_COLUMNS,
    explode_active_periods,
    filter_valid_events,
    first_purchase,
    purchases,
)


def attributed_conversion(
    members: DataFrame,
    events: DataFrame,
    window: timedelta = WEEK,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Run an intention-to-treat test on all members, counting purchases within ``window``."""
    outcomes = first_purchase(members, events, window).withColumn(
        "purchased", to_indicator(F.col("period_no") == 0)
    )
    return add_conversion_test(filter_comparable(pair_arms(outcomes)), design).select(
        "experiment_id",
        *COUNT_COLUMNS,
        "absolute_lift",
        "z_score",
        "p_value",
        "ci_low",
        "ci_high",
    )


def exposed_lift(
    members: DataFrame, exposures: DataFrame, events: DataFrame
) -> DataFrame:
    """Test members exposed after assignment, counting purchases from their first such exposure.

    Members are analyzed in their assigned arm, regardless of which variant they were shown.
    """
    valid_exposures = exposures.select(
        "experiment_id", "user_id", "exposed_at"
    ).dropna()
    hot_keys = HotKeys.of(valid_exposures, "experiment_id", "user_id")
    triggered = (
        hot_keys.join(valid_exposures, members, distinct=True)
        .filter(F.col("exposed_at") >= F.col("assigned_at"))
        .groupBy(*MEMBER_COLUMNS)
        .agg(F.min("exposed_at").alias("triggered_at"))
    )
    last_purchase = (
        filter_valid_events(purchases(events))
        .groupBy("user_id")
        .agg(F.max("event_at").alias("at"))
    )
    outcomes = triggered.join(last_purchase, "user_id", "left").withColumn(
        "purchased", to_indicator(F.col("at") >= F.col("triggered_at"))
    )
    rates = TwoProportionComparison()
    return (
        filter_comparable(pair_arms(outcomes))
        .join(members.groupBy("experiment_id").count(), "experiment_id")
        .select(
            "experiment_id",
            *COUNT_COLUMNS,
            *alias_columns(
                trigger_rate=sum_across_arms() / F.col("count"),
                absolute_lift=rates.lift,
                z_score=rates.z_score,
            ),
        )
    )


def sequential_test(
    members: DataFrame,
    events: DataFrame,
    min_users: int = 100,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute cumulative lift by day, with an always-valid p-value that allows repeated peeking.

    Uses the mixture sequential probability ratio test (mSPRT) of Johari et al. (2017), with the
    design's MDE as the standard deviation of the mixing distribution. Days contribute no evidence
    until both arms have ``min_users``, as the normal approximation is poor before that.
    """
    one, zero = F.lit(1), F.lit(0)
    increments = F.array(
        F.struct(
            *alias_columns(
                look_date=to_utc_date("assigned_at"), users=one, conversions=zero
            )
        ),
        F.struct(
            *alias_columns(
                look_date=to_utc_date("event_at"), users=zero, conversions=one
            )
        ),
    )
    dated_increments = (
        first_purchase(members, events)
        .select("experiment_id", "variant", F.inline(increments))
        .filter(F.isnotnull("look_date"))
    )
    daily = sum_by_arm(
        dated_increments,
        ["experiment_id", "look_date"],
        users="users",
        conversions="conversions",
    )
    cumulative_window = Window.partitionBy("experiment_id").orderBy("look_date")
    cumulative = daily.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in COUNT_COLUMNS}
    )

    rates = TwoProportionComparison()
    mixing_variance = design.mde**2
    lift = F.col("absolute_lift")
    variance = F.col("variance")
    marginal_variance = variance + mixing_variance
    inverse_likelihood_ratio = F.sqrt(marginal_variance / variance) * F.exp(
        -mixing_variance * lift**2 / (2 * variance * marginal_variance)
    )
    is_informative = is_true((variance > 0) & (min_across_arms() >= min_users))
    always_valid_p = F.least(
        F.min(F.when(is_informative, inverse_likelihood_ratio)).over(cumulative_window),
        F.lit(1.0),
    )
    return (
        cumulative.withColumns(
            {"absolute_lift": rates.lift, "variance": rates.variance}
        )
        .withColumn("always_valid_p", always_valid_p)
        .withColumn("may_stop", F.col("always_valid_p") < design.alpha)
        .drop("variance")
    )


def novelty_check(members: DataFrame, events: DataFrame) -> DataFrame:
    """Compute purchase rate lift among active members, by week since each member's assignment."""
    active_weeks = explode_active_periods(members, events, "assigned_at", WEEK)
    counts = sum_by_arm(
        active_weeks.withColumnRenamed("period_no", "week_no"),
        ["experiment_id", "week_no"],
        active=F.lit(1),
        buyers="purchased",
    )
    lift = F.col("absolute_lift")
    first_week_lift = F.max(F.when(F.col("week_no") == 0, lift)).over(
        Window.partitionBy("experiment_id")
    )
    return counts.withColumn(
        "absolute_lift", TwoProportionComparison("buyers", "active").lift
    ).withColumn("change_from_first_week", lift - first_week_lift)
