"""Per-user feature tables for the models. Duplicate rows are counted once in all of them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import ADD_TO_CART, PURCHASE, STEP_COUNTS
from liftframe.functions.clock import DAY, period_no, periods_between
from liftframe.functions.columns import to_indicator, is_true, alias_columns
from liftframe.operators.guardrails.bots import (
    build_activity_profile,
    is_bot_user_agent,
)
from liftframe.operators.model.outcomes import (
    USER_ATTRIBUTES,
    get_user_profiles,
    step_counts,
    user_revenue,
)
from liftframe.operators.sizing import sized_join
from liftframe.operators.skew import HotKeys
from liftframe.operators.timelines import filter_valid_events

MEMBER_FEATURES = (
    *USER_ATTRIBUTES,
    "account_age",
    "earlier_active_days",
    "earlier_step",
)


def is_held_out(fraction: float = 0.25) -> Column:
    """Return true for users in the holdout set, sampled deterministically by hashing the user id."""
    return F.xxhash64(F.lit("held_out"), "user_id") < round((fraction - 0.5) * 2**64)


def build_behaviour_features(
    users: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute funnel step counts and revenue for each known user with events."""
    event_counts = HotKeys.of(events, "user_id").reduce(
        events.select("event_id", "user_id", "event_name"),
        lambda df: df.distinct().groupBy("user_id").agg(*step_counts()),
    )
    active_users = sized_join(get_user_profiles(users), event_counts, "user_id")
    return sized_join(active_users, user_revenue(orders), "user_id", "left").select(
        "user_id", *STEP_COUNTS, F.zeroifnull("revenue").cast("double").alias("revenue")
    )


def build_purchase_features(
    users: DataFrame,
    events: DataFrame,
    orders: DataFrame,
    cutoff: datetime,
    horizon: timedelta,
) -> DataFrame:
    """Build each known user's pre-cutoff features and a ``bought`` label for the horizon.

    Only the label uses data after the cutoff. Users with no events before it are excluded.
    """
    event_at = F.col("event_at")
    cutoff_at = F.lit(cutoff)
    before_cutoff = event_at < cutoff_at
    activity = (
        _deduplicate_events(
            events.filter(event_at < F.lit(cutoff + horizon)), "event_name", "event_at"
        )
        .groupBy("user_id")
        .agg(
            *alias_columns(
                bought=F.bool_or(
                    is_true(~before_cutoff & (F.col("event_name") == PURCHASE))
                ),
                events=F.count_if(before_cutoff),
                recent_events=F.count_if(
                    before_cutoff & (event_at >= F.lit(cutoff - horizon))
                ),
                days_since_first=periods_between(F.min(event_at), cutoff_at, DAY),
                days_since_last=periods_between(
                    F.max(F.when(before_cutoff, event_at)), cutoff_at, DAY
                ),
            ),
            *step_counts(F.when(before_cutoff, F.col("event_name"))),
        )
        .filter(F.col("events") > 0)
    )
    prior_revenue = user_revenue(orders.filter(F.col("ordered_at") < cutoff_at)).drop(
        "priced_orders"
    )
    return (
        get_user_profiles(users, "signup_at", *USER_ATTRIBUTES)
        .withColumn("account_days", periods_between("signup_at", cutoff_at, DAY))
        .drop("signup_at")
        .join(activity, "user_id")
        .join(prior_revenue, "user_id", "left")
    )


def build_traffic_features(events: DataFrame, page_loads: DataFrame) -> DataFrame:
    """Compute each user's event volume, event rate, funnel step shares and page load statistics."""
    step_shares = {
        f"{step}_share": F.col(step) / F.col("events") for step in STEP_COUNTS
    }
    latency = F.col("latency_ms")
    page_load_stats = (
        page_loads.select(
            "load_id",
            "user_id",
            latency,
            to_indicator(is_bot_user_agent()).alias("declared"),
        )
        .distinct()
        .groupBy("user_id")
        .agg(
            *alias_columns(
                loads=F.count("*"),
                declared=F.max("declared"),
                mean_latency_ms=F.avg(F.when(latency >= 0, latency)),
            )
        )
    )
    return sized_join(
        build_activity_profile(events).withColumns(step_shares),
        page_load_stats,
        "user_id",
        "left",
    )


def build_member_features(
    users: DataFrame, members: DataFrame, events: DataFrame
) -> DataFrame:
    """Build each known member's ``MEMBER_FEATURES`` as of assignment and a ``converted`` label.

    The label marks a purchase at or after assignment. Features are low-cardinality strings, so
    members can be aggregated by feature combination and rules over them stay readable.
    """
    event_at = F.col("event_at")
    event_name = F.col("event_name")
    daily_activity = (
        filter_valid_events(events)
        .groupBy("user_id", period_no(event_at, DAY).alias("day"))
        .agg(
            *alias_columns(
                first_event=F.min(event_at),
                first_cart=F.min(F.when(event_name == ADD_TO_CART, event_at)),
                first_purchase=F.min(F.when(event_name == PURCHASE, event_at)),
                last_purchase=F.max(F.when(event_name == PURCHASE, event_at)),
            )
        )
    )
    assigned_at = F.col("assigned_at")
    active_days = F.count_if(F.col("first_event") < assigned_at)
    activity_bucket = _bucketize(
        active_days, {"0": 1, "1": 2, "2 to 4": 5}, "5 or more"
    )
    furthest_step = (
        F.when(F.min("first_purchase") < assigned_at, "purchase")
        .when(F.min("first_cart") < assigned_at, "cart")
        .when(active_days > 0, "browsing")
        .otherwise("none")
    )
    member_history = (
        members.join(daily_activity, "user_id", "left")
        .groupBy(*members.columns)
        .agg(
            *alias_columns(
                converted=is_true(F.max("last_purchase") >= assigned_at),
                earlier_active_days=activity_bucket,
                earlier_step=furthest_step,
            )
        )
    )
    age_days = periods_between("signup_at", assigned_at, DAY)
    age_bucket = _bucketize(
        age_days, {"under a week": 7, "7 to 89 days": 90}, "90 days or more"
    )
    return (
        member_history.join(
            get_user_profiles(users, "signup_at", *USER_ATTRIBUTES), "user_id"
        )
        .withColumn("account_age", age_bucket)
        .drop("signup_at")
    )


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    return HotKeys.of(events, "user_id").distinct(
        events.select("event_id", "user_id", *columns)
    )


def _bucketize(value: Column, upper_bounds: dict[str, int], default: str) -> Column:
    """Return the first label whose bound exceeds the value, else ``default``; nulls stay null."""
    buckets = [F.when(value < bound, label) for label, bound in upper_bounds.items()]
    return F.coalesce(*buckets, F.when(value.isNotNull(), default))
