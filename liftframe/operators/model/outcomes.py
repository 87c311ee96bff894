"""The per-user outcome model used by every summary and conversion test.

A *unit* is a distinct assignment row whose user is known and has at least one event. Its outcomes
are the user's all-time outcomes. Events and orders are aggregated to one row per user before they
are joined, which avoids both join fan-out and skew from high-volume accounts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import FUNNEL_STEPS, STEP_COUNTS
from liftframe.functions.clock import to_utc_date
from liftframe.functions.columns import (
    ColumnOrName,
    to_column,
    to_indicator,
    alias_columns,
    total,
)
from liftframe.operators.sizing import sized_join
from liftframe.operators.skew import HotKeys, aggregate_by_key
from liftframe.sources.schemas import ASSIGNMENTS

USER_ATTRIBUTES = ("acquisition_channel", "device", "country")


def step_indicators(
    events: DataFrame, steps: Mapping[str, str] = FUNNEL_STEPS
) -> DataFrame:
    """Add a 0/1 column per funnel step indicating whether the event matches that step."""
    event_name = F.col("event_name")
    return events.withColumns(
        {flag: to_indicator(event_name == step) for flag, step in steps.items()}
    )


def step_counts(event_name: ColumnOrName = "event_name") -> list[Column]:
    """Return aggregate expressions that count the events for each funnel step."""
    event_name_col = to_column(event_name)
    return [
        F.count_if(event_name_col == step).alias(name)
        for name, step in STEP_COUNTS.items()
    ]


def event_flags(
    events: DataFrame, steps: Mapping[str, str] = FUNNEL_STEPS
) -> DataFrame:
    """Return one row per user with events, flagging the steps they ever completed, in any order."""
    flag_aggs = [F.max(flag).alias(flag) for flag in steps]
    flagged_events = step_indicators(events, steps)
    return aggregate_by_key(
        flagged_events, "user_id", lambda df: df.groupBy("user_id").agg(*flag_aggs)
    )


def user_revenue(orders: DataFrame) -> DataFrame:
    """Compute each user's distinct order count, priced order count and exact total revenue."""
    return (
        orders.select("order_id", "user_id", "revenue")
        .distinct()
        .groupBy("user_id")
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                priced_orders=F.count("revenue"),
                revenue=total("revenue"),
            )
        )
    )


def get_user_profiles(users: DataFrame, *columns: str) -> DataFrame:
    """Return one row per user with the given columns, partitioned for a join on ``user_id``."""
    profiles = users.select("user_id", *columns)
    return aggregate_by_key(
        profiles, "user_id", lambda df: df.dropDuplicates(["user_id"])
    )


def with_device(
    df: DataFrame, users: DataFrame, hot_users: HotKeys, distinct: bool = False
) -> DataFrame:
    """Add the user's ``device``, null for unknown users, optionally deduplicating the rows."""
    return hot_users.join(df, get_user_profiles(users, "device"), "left", distinct)


def join_assignments(
    assignments: DataFrame, per_user: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join assignments to a per-user table, dropping only exact duplicate assignments."""
    base_assignments = assignments.select(*ASSIGNMENTS.schema.names)
    return HotKeys.of(base_assignments, "user_id").join(
        base_assignments, per_user, how, distinct=True
    )


def active_users(
    users: DataFrame, activity: DataFrame, include_inactive: bool = False
) -> DataFrame:
    """Join known users' attributes to ``activity``, dropping or zero-filling inactive users."""
    profiles = get_user_profiles(users, *USER_ATTRIBUTES)
    if include_inactive:
        return sized_join(profiles, activity, "user_id", "left").fillna(
            0, activity.columns
        )
    return sized_join(profiles, activity, "user_id")


def attach_revenue(per_user: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each user's ``priced_orders`` and ``revenue``, both 0 for a user without orders."""
    revenue_by_user = user_revenue(orders).drop("order_count")
    return sized_join(per_user, revenue_by_user, "user_id", "left").fillna(
        0, revenue_by_user.columns
    )


def assigned_users(per_user: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join each user's row to every one of their distinct assignments."""
    return join_assignments(assignments.filter(F.isnotnull("user_id")), per_user)


def build_units(
    users: DataFrame,
    assignments: DataFrame,
    activity: DataFrame,
    orders: DataFrame | None = None,
    include_inactive: bool = False,
) -> DataFrame:
    """Build one row per unit, including revenue if ``orders`` is given.

    ``activity`` has one row per user with events and typically comes from :func:`event_flags`.
    """
    per_user = active_users(users, activity, include_inactive)
    if orders is not None:
        per_user = attach_revenue(per_user, orders)
    return assigned_users(per_user, assignments)


def user_funnel(units: DataFrame) -> DataFrame:
    """Project units with revenue onto the published schema."""
    return units.select(
        "experiment_id",
        "user_id",
        *USER_ATTRIBUTES,
        "variant",
        "assigned_at",
        *FUNNEL_STEPS,
        F.col("revenue").cast("double"),
    )


def assignment_cohorts(df: DataFrame) -> DataFrame:
    """Add ``experiment_date``, the UTC date of the assignment, unless the column already exists."""
    if "experiment_date" in df.columns:
        return df
    return df.withColumn("experiment_date", to_utc_date("assigned_at"))
