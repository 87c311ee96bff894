"""Cohort analyses of user activity after assignment or signup."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftframe.design import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, SESSION_START
from liftframe.functions.clock import (
    DAY,
    WEEK,
    periods_between,
    add_interval,
    utc_week_start,
)
from liftframe.functions.columns import alias_columns
from liftframe.operators.frames import join_null_safe, union_all
from liftframe.operators.journeys.sequences import collect_sorted_sequences
from liftframe.operators.model.outcomes import get_user_profiles
from liftframe.operators.model.summaries import BY_VARIANT
from liftframe.operators.skew import HotKeys
from liftframe.operators.timelines import (
    MEMBER_COLUMNS,
    explode_active_periods,
    filter_valid_events,
    first_purchase,
)

ORDERED_STEPS = {
    "started": SESSION_START,
    "viewed": PRODUCT_VIEW,
    "carted": ADD_TO_CART,
    "purchased": PURCHASE,
}

# Transitions are first composed in groups of up to 2**bits chunks to keep collected lists small.
_TRANSITION_MASK_BITS = 12


def ordered_funnel(
    members: DataFrame,
    events: DataFrame,
    steps: Mapping[str, str] = ORDERED_STEPS,
    window: timedelta = WEEK,
) -> DataFrame:
    """Count the members of each arm who reach each funnel step, in order, within the window.

    A user's events are scanned once per experiment, advancing whenever the next step occurs. To
    handle skew, a hot user's events are split into chunks instead. Each chunk is evaluated from
    every possible starting step, and only the resulting small transition arrays are composed.
    """
    event_names = list(steps.values())
    step_events = (
        filter_valid_events(events)
        .filter(F.col("event_name").isin(event_names))
        .withColumn(
            "step",
            (F.array_position(F.lit(event_names), F.col("event_name")) - 1).cast("int"),
        )
    )
    hot_users = HotKeys.of(step_events, "user_id")
    member_windows = members.withColumn(
        "closes_at", add_interval("assigned_at", window)
    )
    # Break timestamp ties by step so that simultaneous events count in funnel order.
    sequences, chunks = collect_sorted_sequences(
        step_events, hot_users, ["user_id"], ["event_at", "step"]
    )
    regular_progress = sequences.join(member_windows, "user_id").select(
        *BY_VARIANT, _advance_funnel(0).alias("reached")
    )

    start_states = range(len(event_names) + 1)
    transitions = F.sort_array(F.collect_list(F.struct("piece", "from_step")))
    composed = F.aggregate(
        transitions,
        F.lit(list(start_states)),
        lambda acc, chunk: F.transform(acc, lambda state: chunk["from_step"][state]),
    )
    hot_progress = (
        hot_users.join(chunks, member_windows)
        .withColumn("from_step", F.array(*map(_advance_funnel, start_states)))
        .groupBy(
            *MEMBER_COLUMNS, F.shiftright("piece", _TRANSITION_MASK_BITS).alias("piece")
        )
        .agg(composed.alias("from_step"))
        .groupBy(*MEMBER_COLUMNS)
        .agg(composed[0].alias("reached"))
    )

    steps_reached = F.col("reached")
    return (
        union_all([members, regular_progress, hot_progress])
        .groupBy(*BY_VARIANT)
        .agg(
            F.count_if(steps_reached.isNull()).alias("members"),
            *[
                F.count_if(steps_reached > index).alias(name)
                for index, name in enumerate(steps)
            ],
        )
    )


def time_to_purchase(
    members: DataFrame, events: DataFrame, until: datetime
) -> DataFrame:
    """Compute each arm's Kaplan-Meier curve of first purchases, by whole days since assignment.

    Members with no purchase when observation ends at ``until`` are right-censored on that day.
    """
    end = F.lit(until)
    outcomes = first_purchase(
        members.filter(F.col("assigned_at") < end),
        events.filter(F.col("event_at") < end),
        DAY,
    )
    day_no = F.coalesce(
        "period_no", periods_between("assigned_at", end, DAY).cast("int")
    )
    arm_window = Window.partitionBy(*BY_VARIANT)
    survival = F.product(1 - F.col("bought") / F.col("at_risk")).over(
        arm_window.orderBy("day_no")
    )
    return (
        outcomes.groupBy(*BY_VARIANT, day_no.alias("day_no"))
        .agg(*alias_columns(leaving=F.count("*"), bought=F.count("period_no")))
        .select(
            *BY_VARIANT,
            "day_no",
            F.sum("leaving")
            .over(arm_window.orderBy(F.desc("day_no")))
            .alias("at_risk"),
            "bought",
            (F.col("leaving") - F.col("bought")).alias("censored"),
        )
        .withColumn("converted_share", 1 - survival)
    )


def signup_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Count active users and buyers in each week since signup, per signup week and channel."""
    cohort_keys = ["signup_week", "acquisition_channel"]
    signups = get_user_profiles(
        users.filter(F.isnotnull("signup_at")), "signup_at", "acquisition_channel"
    )
    signups = signups.withColumn("signup_week", utc_week_start("signup_at"))
    cohort_sizes = signups.groupBy(*cohort_keys).agg(F.count("*").alias("cohort_users"))
    weekly_activity = (
        explode_active_periods(signups, events, "signup_at", WEEK)
        .groupBy(*cohort_keys, F.col("period_no").alias("week_no"))
        .agg(*alias_columns(active_users=F.count("*"), buyers=F.sum("purchased")))
    )
    return (
        join_null_safe(weekly_activity, cohort_sizes, cohort_keys)
        .select(*cohort_keys, "week_no", "cohort_users", "active_users", "buyers")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def _advance_funnel(start: int) -> Column:
    """Return the number of steps completed after the events in ``trail``, starting at ``start``."""

    def advance(steps_reached: Column, event: Column) -> Column:
        event_at = event["event_at"]
        in_window = (event_at >= F.col("assigned_at")) & (event_at < F.col("closes_at"))
        return steps_reached + ((event["step"] == steps_reached) & in_window).cast(
            "int"
        )

    return F.aggregate("trail", F.lit(start), advance)
