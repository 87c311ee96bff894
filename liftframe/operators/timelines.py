"""Time-based queries on user activity that avoid a full many-to-many join per user."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.design import PURCHASE
from liftframe.functions.clock import DAY, period_no, periods_between, add_interval
from liftframe.functions.columns import to_indicator, is_true, alias_columns
from liftframe.operators.sizing import sized_join
from liftframe.operators.skew import HotKeys, aggregate_by_key

MEMBER_COLUMNS = ("experiment_id", "user_id", "variant", "assigned_at")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``user_id`` and ``event_at``."""
    return events.filter(F.isnotnull("user_id") & F.isnotnull("event_at"))


def purchases(events: DataFrame) -> DataFrame:
    """Return events whose ``event_name`` is exactly ``purchase``."""
    return events.filter(F.col("event_name") == PURCHASE)


def period_boundary_events(
    events: DataFrame, period: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Reduce each user's events to the first and last ``event_at`` of every tumbling window.

    An interval at least one ``period`` long includes the start or end of every window it overlaps,
    so it contains one of the user's events if and only if it contains a boundary event. This
    leaves at most two rows per window to join, regardless of the user's event volume.
    """
    boundary_times = F.array_distinct(F.array(F.min("event_at"), F.max("event_at")))
    return (
        filter_valid_events(events)
        .groupBy("user_id", *by, period_no("event_at", period))
        .agg(boundary_times.alias("ends"))
        .select("user_id", *by, F.explode("ends").alias("event_at"))
    )


def first_purchase(
    members: DataFrame, events: DataFrame, period: timedelta = DAY
) -> DataFrame:
    """Add each member's first purchase at or after assignment, or null if there is none.

    ``period_no`` is the exact number of whole periods from assignment to that purchase.
    ``event_at`` is approximate: it is the time of a purchase in the same tumbling window.
    """
    post_assignment_time = F.when(
        F.col("event_at") >= F.col("assigned_at"), F.col("event_at")
    )
    boundary_purchases = aggregate_by_key(
        filter_valid_events(purchases(events)),
        "user_id",
        lambda df: period_boundary_events(df, period),
    )
    return (
        sized_join(members, boundary_purchases, "user_id", "left")
        .groupBy(*MEMBER_COLUMNS)
        .agg(F.min(post_assignment_time).alias("event_at"))
        .withColumn(
            "period_no", periods_between("assigned_at", "event_at", period).cast("int")
        )
    )


def explode_active_periods(
    df: DataFrame, events: DataFrame, start_col: str, period: timedelta
) -> DataFrame:
    """Repeat each row for every period since ``start_col`` in which its user has an event.

    Adds a zero-based ``period_no`` and a ``purchased`` flag for that period.
    """
    flagged_events = events.withColumn(
        "purchased", to_indicator(F.col("event_name") == PURCHASE)
    )
    period_index = (
        periods_between(start_col, "event_at", period).cast("int").alias("period_no")
    )
    return (
        sized_join(
            df,
            period_boundary_events(flagged_events, period, by=["purchased"]),
            "user_id",
        )
        .filter(F.col("event_at") >= F.col(start_col))
        .groupBy(*df.columns, period_index)
        .agg(F.max("purchased").alias("purchased"))
    )


def with_nearby_event_flag(
    df: DataFrame,
    other_df: DataFrame,
    time_col: str,
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Deduplicate ``df`` and add ``has_neighbour``: whether the user has a nearby ``other_df`` row.

    Both DataFrames must have ``user_id`` and ``time_col``. The match window runs from
    ``time_col - before`` to ``time_col + after``, inclusive. With time bucketed by the window
    length, each window spans the end of one bucket and the start of the next, so a row only needs
    the latest timestamp in the first bucket and the earliest timestamp in the second.
    """
    window_length = before + after
    event_time = F.col(time_col)
    bucket = period_no(time_col, window_length)
    null_timestamp = F.lit(None).cast("timestamp")
    bucket_candidates = F.array(
        F.struct(
            *alias_columns(_period=bucket, _last=event_time, _next=null_timestamp)
        ),
        F.struct(
            *alias_columns(_period=bucket - 1, _last=null_timestamp, _next=event_time)
        ),
    )
    bounds_df = (
        other_df.filter(F.isnotnull("user_id") & event_time.isNotNull())
        .select("user_id", F.inline(bucket_candidates))
        .groupBy("user_id", "_period")
        .agg(*alias_columns(_last=F.max("_last"), _next=F.min("_next")))
    )
    window_start = add_interval(time_col, -before)
    window_end = add_interval(time_col, after)
    bucketed_df = df.withColumn("_period", period_no(window_start, window_length))
    has_nearby_event = is_true(
        (F.col("_last") >= window_start) | (F.col("_next") <= window_end)
    )
    hot_keys = HotKeys.of(bucketed_df, "user_id", "_period")
    joined_df = hot_keys.join(bucketed_df, bounds_df, "left", distinct=True)
    return joined_df.select(*df.columns, has_nearby_event.alias("has_neighbour"))
