"""Maintain the current state of each order from change data capture (CDC) records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.incremental.job import IncrementalJob
from liftframe.sources.state_tables import KeyedTable

_ORDER_VALUE_COLUMNS = ("user_id", "ordered_at", "revenue")
_ORDERS_SCHEMA = """
    order_id string,
    state struct<
        change_id: long, change_type: string,
        user_id: string, ordered_at: timestamp, revenue: decimal(18,2)
    >
"""


class OrderCdcJob(IncrementalJob):
    """Applies batches of order changes, keeping the record with the highest ``change_id`` per order.

    Deleted orders are retained as tombstones so that a late-arriving older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.orders = KeyedTable(self.store, "orders", _ORDERS_SCHEMA, ["order_id"])

    def load(self, batch_name: str, orders: DataFrame) -> bool:
        """Load base orders as inserts with a null ``change_id``, so any change supersedes them."""
        cdc_columns = {
            "change_id": F.lit(None).cast("long"),
            "change_type": F.lit("insert"),
        }
        return self.deliver(batch_name, orders.withColumns(cdc_columns))

    def merge(self, changes: DataFrame) -> None:
        # Structs compare field by field, so max() picks the one with the highest change_id.
        state = F.struct("change_id", "change_type", *_ORDER_VALUE_COLUMNS)
        self.orders.merge(changes.select("order_id", state.alias("state")), state=F.max)

    def result(self) -> DataFrame:
        return (
            self.orders.read()
            .select("order_id", "state.*")
            .filter(F.col("change_type") != "delete")
            .select(
                "order_id",
                *_ORDER_VALUE_COLUMNS,
                F.col("change_id").alias("last_change_id"),
            )
        )
