"""Incrementally maintain a table with one row of outcomes per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.design import FUNNEL_STEPS
from liftframe.functions.columns import alias_columns
from liftframe.incremental.job import IncrementalJob
from liftframe.operators.frames import union_all
from liftframe.operators.model.outcomes import step_indicators
from liftframe.sources.state_tables import KeyedTable, AppendOnlyTable
from liftframe.sources.store import StateStore
from liftframe.sources.workspace import run_concurrently

_OUTCOMES_SCHEMA = """
    user_id string, event_count long, order_count long,
    started_session int, viewed_product int, added_to_cart int, purchased int,
    first_event_at timestamp, last_event_at timestamp, revenue decimal(28,2)
"""


def get_event_log(store: StateStore) -> AppendOnlyTable:
    """Return the log of processed events, used to deduplicate events across batches."""
    schema = "event_id long, user_id string, event_name string, event_at timestamp"
    return AppendOnlyTable(
        store, "events", f"{schema}, received_at timestamp", "received_at"
    )


def get_order_log(store: StateStore) -> AppendOnlyTable:
    """Return the log of processed orders, used to deduplicate orders across batches."""
    schema = (
        "order_id string, user_id string, ordered_at timestamp, revenue decimal(18,2)"
    )
    return AppendOnlyTable(store, "orders", schema, "ordered_at")


class UserOutcomes(IncrementalJob):
    """Maintains per-user counts, funnel flags and revenue. Each batch takes both events and orders."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.events = get_event_log(self.store)
        self.orders = get_order_log(self.store)
        self.outcomes = KeyedTable(
            self.store, "outcomes", _OUTCOMES_SCHEMA, ["user_id"]
        )

    def merge(self, events: DataFrame, orders: DataFrame) -> None:
        has_user_id = F.isnotnull("user_id")
        new_events, new_orders = run_concurrently(
            self.store.spark,
            lambda: self.events.admit(events.filter(has_user_id), "event_id"),
            lambda: self.orders.admit(orders.filter(has_user_id), "order_id"),
        )
        deltas_df = step_indicators(union_all([new_events, new_orders])).select(
            "user_id",
            *FUNNEL_STEPS,
            *alias_columns(
                event_count=F.isnotnull("event_id").cast("long"),
                order_count=F.isnotnull("order_id").cast("long"),
                first_event_at="event_at",
                last_event_at="event_at",
                revenue=F.zeroifnull("revenue"),
            ),
        )
        flag_aggs = dict.fromkeys(FUNNEL_STEPS, F.max)
        self.outcomes.merge(
            deltas_df, first_event_at=F.min, last_event_at=F.max, **flag_aggs
        )

    def result(self) -> DataFrame:
        return self.outcomes.read().withColumn(
            "revenue", F.col("revenue").cast("double")
        )
