"""Last-touch attribution of orders to the variant the buyer was most recently exposed to."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftframe.functions.clock import DAY, WEEK, period_no, add_interval
from liftframe.functions.columns import alias_columns
from liftframe.incremental.user_outcomes import get_order_log
from liftframe.operators.frames import union_all
from liftframe.operators.skew import HotKeys
from liftframe.sources.schemas import EXPOSURES
from liftframe.sources.state_tables import KeyedTable, AppendOnlyTable
from liftframe.sources.workspace import cached, run_concurrently
from liftframe.streaming.job import StreamJob

_BUCKETS_PER_WINDOW = 24
_ATTRIBUTION_SCHEMA = """
    order_id string, experiment_id string, user_id string, revenue decimal(18,2),
    exposure struct<exposed_at: timestamp, exposure_id: long, variant: string>
"""


def candidate_exposures(
    orders: DataFrame, exposures: DataFrame, window: timedelta
) -> DataFrame:
    """Return up to two exposures per order and experiment, including the latest in the lookback.

    This is a bucketed as-of join that avoids a per-user cross join of orders and exposures. Each
    order joins at most two of the time buckets in which its user was exposed: its own and the
    latest earlier one. A running max within each bucket then picks the latest preceding exposure.
    """
    bucket = F.col("slot")
    bucket_size = window / _BUCKETS_PER_WINDOW
    keys = ["user_id", "experiment_id", "slot"]
    # Sort only buyers' exposures; monitoring accounts have very many exposures and no orders.
    buyers = orders.select("user_id").distinct()
    buyer_exposures = HotKeys.of(exposures, "user_id").join(
        exposures, buyers, "left_semi"
    )
    bucketed_exposures = buyer_exposures.select(
        "user_id",
        "experiment_id",
        *alias_columns(
            slot=period_no("exposed_at", bucket_size),
            at="exposed_at",
            exposure=F.struct("exposed_at", "exposure_id", "variant"),
        ),
    )
    window_index = F.floor(bucket / _BUCKETS_PER_WINDOW)
    next_bucket = F.lead(bucket).over(
        Window.partitionBy("user_id", "experiment_id").orderBy(bucket)
    )
    bucket_ranges = (
        bucketed_exposures.select(*keys)
        .distinct()
        .withColumn("serves_until", F.least(next_bucket, bucket + _BUCKETS_PER_WINDOW))
        .withColumn("window_no", F.explode(F.array(window_index, window_index + 1)))
    )
    order_bucket = period_no("ordered_at", bucket_size)
    windowed_orders = orders.withColumns(
        {
            "at": F.col("ordered_at"),
            "window_no": F.floor(order_bucket / _BUCKETS_PER_WINDOW),
        }
    )
    bucketed_orders = (
        HotKeys.of(windowed_orders, "user_id", "window_no")
        .join(windowed_orders, bucket_ranges)
        .filter(order_bucket.between(bucket, F.col("serves_until")))
    )
    return (
        union_all([bucketed_orders, bucketed_exposures])
        .withColumn(
            "exposure", F.max("exposure").over(Window.partitionBy(*keys).orderBy("at"))
        )
        .filter(F.col("exposure.exposed_at") >= add_interval("ordered_at", -window))
        .select("order_id", "experiment_id", "user_id", "revenue", "exposure")
    )


class ExposureAttribution(StreamJob):
    """Maintains one attribution per order and experiment. Takes the exposure and order streams.

    Pass the exposure stream first. Records may arrive in either order: new orders are joined with
    all exposures, and new exposures with previously stored orders, replacing the existing
    attribution if the new exposure is more recent.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, window: timedelta = DAY
    ) -> None:
        super().__init__(spark, state_dir)
        if window > WEEK:
            raise ValueError(
                "The window may not exceed a week, the period of the stored logs"
            )
        self._window = window
        self.orders = get_order_log(self.store)
        self.exposures = AppendOnlyTable(
            self.store, "exposures", EXPOSURES.schema.toDDL(), "exposed_at"
        )
        self.credits = KeyedTable(
            self.store, "credits", _ATTRIBUTION_SCHEMA, ["order_id", "experiment_id"]
        )

    def prepare(self, exposures: DataFrame, orders: DataFrame) -> DataFrame:
        is_valid = F.isnotnull("user_id") & F.isnotnull(
            F.coalesce("exposed_at", "ordered_at")
        )
        return union_all([exposures, orders]).filter(is_valid)

    def merge(self, rows: DataFrame) -> None:
        is_order = F.isnotnull("order_id")
        lookup_options = {"reach": self._window, "on": ["user_id"]}
        stored_orders = self.orders.around(
            rows.filter(~is_order), "exposed_at", **lookup_options
        )
        new_orders, new_exposures = run_concurrently(
            self.store.spark,
            lambda: self.orders.admit(rows.filter(is_order), "order_id"),
            lambda: self.exposures.admit(rows.filter(~is_order), "exposure_id"),
        )
        all_exposures = self.exposures.around(
            new_orders, "ordered_at", **lookup_options
        )
        join_pairs = ((new_orders, all_exposures), (stored_orders, new_exposures))
        with cached(all_exposures), cached(stored_orders):
            candidates = union_all(
                candidate_exposures(*pair, self._window) for pair in join_pairs
            )
            self.credits.merge(candidates, user_id=F.max, revenue=F.max, exposure=F.max)

    def result(self) -> DataFrame:
        return self.credits.read().select(
            "order_id",
            "experiment_id",
            "user_id",
            "exposure.exposure_id",
            "exposure.variant",
            "revenue",
        )
