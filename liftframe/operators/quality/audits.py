"""Audits for missing, late or inconsistent records across feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.design import ARMS, CONTROL
from liftframe.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    to_utc_date,
)
from liftframe.functions.columns import alias_columns, total
from liftframe.operators.frames import union_all
from liftframe.operators.model.assignment import distinct_experiment_ids, members
from liftframe.operators.model.outcomes import (
    event_flags,
    join_assignments,
    get_user_profiles,
    with_device,
)
from liftframe.operators.skew import HotKeys
from liftframe.operators.timelines import purchases, with_nearby_event_flag


def population_attrition(
    users: DataFrame, assignments: DataFrame, events: DataFrame
) -> DataFrame:
    """Count each variant's distinct assignments by status: unknown user, inactive or analysed.

    The two rates show how sensitive the conversion rate is to excluding inactive users.
    """
    user_flags = get_user_profiles(users).join(event_flags(events), "user_id", "left")
    user_status = user_flags.select(
        "user_id", "purchased", F.isnotnull("purchased").alias("active")
    )
    known_user_count = F.col("analysed") + F.col("inactive")
    return (
        join_assignments(assignments, user_status, "left")
        .groupBy("experiment_id", "variant")
        .agg(
            *alias_columns(
                assigned=F.count("*"),
                unknown_user=F.count_if(F.isnull("active")),
                inactive=F.count_if(~F.col("active")),
                analysed=F.count_if("active"),
                purchasers=total("purchased"),
            )
        )
        .withColumns(
            {
                "analysed_rate": F.try_divide("purchasers", "analysed"),
                "rate_with_inactive": F.try_divide("purchasers", known_user_count),
            }
        )
    )


def purchase_order_reconciliation(
    events: DataFrame, orders: DataFrame, tolerance: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return purchase events and orders with no same-user counterpart within ``tolerance``."""
    purchase_records = purchases(events).select(
        *alias_columns(
            finding=F.lit("purchase_without_order"),
            record_id=F.col("event_id").cast("string"),
            user_id="user_id",
            happened_at="event_at",
        )
    )
    order_records = orders.select(
        *alias_columns(
            finding=F.lit("order_without_purchase"),
            record_id="order_id",
            user_id="user_id",
            happened_at="ordered_at",
        ),
        "revenue",
    )
    flagged_records = union_all(
        with_nearby_event_flag(left, right, "happened_at", tolerance, tolerance)
        for left, right in (
            (purchase_records, order_records),
            (order_records, purchase_records),
        )
    )
    return flagged_records.filter(~F.col("has_neighbour")).drop("has_neighbour")


def event_delay_audit(users: DataFrame, events: DataFrame) -> DataFrame:
    """Count distinct events per received date and device, bucketed by ingestion delay."""
    event_delays = events.select(
        "event_id",
        "user_id",
        *alias_columns(
            received_date=to_utc_date("received_at"),
            delay=micros_between("event_at", "received_at"),
        ),
    )
    hot_users = HotKeys.of(events, "user_id")
    delay = F.col("delay")
    minute_micros = to_micros(MINUTE)
    hour_micros = to_micros(HOUR)
    day_micros = to_micros(DAY)
    return (
        with_device(event_delays, users, hot_users, distinct=True)
        .groupBy("received_date", "device")
        .agg(
            *alias_columns(
                event_count=F.count("*"),
                undated=F.count_if(delay.isNull()),
                clock_ahead=F.count_if(delay < 0),
                within_minute=F.count_if(delay.between(0, minute_micros)),
                within_hour=F.count_if(delay.between(minute_micros + 1, hour_micros)),
                within_day=F.count_if(delay.between(hour_micros + 1, day_micros)),
                over_day=F.count_if(delay > day_micros),
                max_delay_seconds=F.max(delay) / 1e6,
            )
        )
    )


def exposure_audit(assignments: DataFrame, exposures: DataFrame) -> DataFrame:
    """Count each experiment's users whose logged exposures do not match their assignment."""
    user_exposures = (
        exposures.filter(F.isnotnull("user_id"))
        .groupBy("experiment_id", "user_id")
        .agg(
            *alias_columns(exposures=F.count("*"), first_seen_at=F.min("exposed_at")),
            *[
                F.bool_or(F.col("variant") != arm).alias(f"saw_other_than_{arm}")
                for arm in ARMS
            ],
        )
    )
    saw_wrong_variant = F.when(
        F.col("variant") == CONTROL, F.col("saw_other_than_control")
    ).when(F.isnotnull("variant"), F.col("saw_other_than_treatment"))
    joined = members(assignments).join(
        user_exposures, ["experiment_id", "user_id"], "full"
    )
    # Id-only rows keep experiments with no valid rows in the result without affecting any count.
    return (
        union_all(
            [
                joined,
                distinct_experiment_ids(assignments),
                distinct_experiment_ids(exposures),
            ]
        )
        .groupBy("experiment_id")
        .agg(
            *alias_columns(
                members=F.count("variant"),
                never_exposed=F.count_if(
                    F.isnotnull("variant") & F.isnull("exposures")
                ),
                wrong_variant=F.count_if(saw_wrong_variant),
                exposed_early=F.count_if(F.col("first_seen_at") < F.col("assigned_at")),
                exposed_unassigned=F.count_if(
                    F.isnull("variant") & F.isnotnull("exposures")
                ),
            )
        )
    )
