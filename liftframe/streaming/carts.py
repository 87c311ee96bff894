"""Abandoned cart detection: add-to-cart events with no subsequent purchase."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.design import ADD_TO_CART, PURCHASE
from liftframe.functions.clock import DAY, WEEK, add_interval
from liftframe.functions.columns import alias_columns
from liftframe.operators.timelines import (
    filter_valid_events,
    period_boundary_events,
    purchases,
    with_nearby_event_flag,
)
from liftframe.sources.state_tables import KeyedTable, AppendOnlyTable
from liftframe.streaming.job import StreamJob

_PURCHASES_SCHEMA = "user_id string, event_at timestamp"


class CartAbandonment(StreamJob):
    """Tracks add-to-cart events not followed by a purchase by the same user within ``timeout``.

    A cart is ``pending`` until the timeout has elapsed at ``as_of`` (default: now), and
    ``abandoned`` afterwards. In either state, a late-arriving matching purchase removes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: datetime | None = None,
        timeout: timedelta = DAY,
    ) -> None:
        super().__init__(spark, folder)
        self._as_of, self._patience = as_of, timeout
        self.purchases = AppendOnlyTable(
            self.store, "purchases", _PURCHASES_SCHEMA, "event_at", max(WEEK, timeout)
        )
        self.carts = KeyedTable(
            self.store,
            "carts",
            f"event_id long, {_PURCHASES_SCHEMA}",
            ["user_id", "event_id"],
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        relevant_events = filter_valid_events(events).filter(
            F.col("event_name").isin(ADD_TO_CART, PURCHASE)
        )
        return relevant_events.select("event_id", "user_id", "event_name", "event_at")

    def merge(self, events: DataFrame) -> None:
        new_purchases = self.purchases.append(
            period_boundary_events(purchases(events), self._patience)
        )
        new_carts = events.filter(F.col("event_name") == ADD_TO_CART)
        candidate_purchases = self.purchases.around(
            new_carts, "event_at", self._patience, ["user_id"]
        )
        open_carts = self.carts.matching(new_purchases, on=["user_id"])
        is_converted = F.col("has_neighbour")
        self.carts.upsert(
            self._match(new_carts, candidate_purchases).filter(~is_converted),
            delete=self._match(open_carts, new_purchases).filter(is_converted),
        )

    def result(self) -> DataFrame:
        now = F.lit(self._as_of) if self._as_of else F.current_timestamp()
        status = F.when(
            add_interval("event_at", self._patience) < now, "abandoned"
        ).otherwise("pending")
        return self.carts.read().select(
            "event_id", "user_id", *alias_columns(carted_at="event_at", status=status)
        )

    def _match(self, carts: DataFrame, purchase_events: DataFrame) -> DataFrame:
        return with_nearby_event_flag(
            carts, purchase_events, "event_at", timedelta(0), self._patience
        )
