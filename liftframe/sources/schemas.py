"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
ID = LongType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)


@dataclass(frozen=True)
class TableSpec:
    """An input table. Delivery is at-least-once, so rows that share a ``key`` are duplicates."""

    name: str
    key: str | None
    schema: StructType


def _define_table(name: str, key: str | None, **columns: DataType) -> TableSpec:
    return TableSpec(
        name, key, StructType([StructField(*field) for field in columns.items()])
    )


USERS = _define_table(
    "shop_users",
    "user_id",
    user_id=TEXT,
    signup_at=TIMESTAMP,
    acquisition_channel=TEXT,
    device=TEXT,
    country=TEXT,
)
ASSIGNMENTS = _define_table(
    "shop_assignments",
    None,
    user_id=TEXT,
    experiment_id=TEXT,
    variant=TEXT,
    assigned_at=TIMESTAMP,
)
EVENTS = _define_table(
    "shop_events",
    "event_id",
    event_id=ID,
    user_id=TEXT,
    session_id=TEXT,
    event_name=TEXT,
    event_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
ORDERS = _define_table(
    "shop_orders",
    "order_id",
    order_id=TEXT,
    user_id=TEXT,
    ordered_at=TIMESTAMP,
    revenue=MONEY,
)
ORDER_CHANGES = _define_table(
    "order_changes",
    "change_id",
    change_id=ID,
    order_id=TEXT,
    change_type=TEXT,
    user_id=TEXT,
    ordered_at=TIMESTAMP,
    revenue=MONEY,
    changed_at=TIMESTAMP,
)
REFUNDS = _define_table(
    "order_refunds",
    "refund_id",
    refund_id=ID,
    order_id=TEXT,
    refunded_at=TIMESTAMP,
    amount=MONEY,
    reason=TEXT,
)
EXPOSURES = _define_table(
    "variant_exposures",
    "exposure_id",
    exposure_id=ID,
    user_id=TEXT,
    experiment_id=TEXT,
    variant=TEXT,
    exposed_at=TIMESTAMP,
)
PAGE_LOADS = _define_table(
    "page_loads",
    "load_id",
    load_id=ID,
    user_id=TEXT,
    page_type=TEXT,
    loaded_at=TIMESTAMP,
    latency_ms=IntegerType(),
    user_agent=TEXT,
)
PLANS = _define_table(
    "experiment_plans",
    "experiment_id",
    experiment_id=TEXT,
    starts_at=TIMESTAMP,
    ends_at=TIMESTAMP,
    treatment_share=DoubleType(),
    planned_baseline=DoubleType(),
    planned_mde=DoubleType(),
    alpha=DoubleType(),
    planned_power=DoubleType(),
    hypothesis=TEXT,
)
BOT_LABELS = _define_table(
    "bot_labels", "user_id", user_id=TEXT, is_bot=BooleanType(), reviewed_at=TIMESTAMP
)
LANDING_LINES = _define_table(
    "landing_lines",
    "line_id",
    line_id=ID,
    file_name=TEXT,
    line_no=ID,
    feed=TEXT,
    line_text=TEXT,
)

# The four source tables for every readout, keyed by feed name.
BASE_TABLES = {
    "users": USERS,
    "assignments": ASSIGNMENTS,
    "events": EVENTS,
    "orders": ORDERS,
}

# The schema of each raw CSV feed. The collector adds `received_at`, so raw events lack it.
FEED_SCHEMAS = {
    feed: StructType([field for field in table.schema if field.name != "received_at"])
    for feed, table in BASE_TABLES.items()
}
