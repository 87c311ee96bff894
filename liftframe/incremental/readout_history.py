"""Daily point-in-time snapshots of experiment counts, based on the data received by each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftframe.design import PURCHASE
from liftframe.functions.clock import to_utc_date
from liftframe.functions.columns import is_true, alias_columns
from liftframe.incremental.job import IncrementalJob
from liftframe.operators.frames import filter_to_arms
from liftframe.operators.model.outcomes import build_units
from liftframe.operators.model.summaries import BY_VARIANT
from liftframe.sources.state_tables import KeyedTable
from liftframe.sources.workspace import materialized

_SNAPSHOTS_SCHEMA = """
    snapshot_date date, experiment_id string, variant string,
    users long, purchasers long, conversion_rate double
"""


def compute_count_intervals(
    users: DataFrame, assignments: DataFrame, events: DataFrame
) -> DataFrame:
    """Return cumulative ``users`` and ``purchasers`` per arm, valid from ``since`` to ``until`` (exclusive).

    A unit changes the counts on at most two dates, when it is first seen and when it converts, so
    the full history can be computed in a single pass.
    """
    received_at = F.col("received_at")
    purchase_received_at = F.when(F.col("event_name") == PURCHASE, received_at)
    first_event_times = events.groupBy("user_id").agg(
        *alias_columns(seen=F.min(received_at), bought=F.min(purchase_received_at))
    )
    units = build_units(
        users,
        filter_to_arms(assignments).filter(F.isnotnull("assigned_at")),
        first_event_times,
    )
    one, zero = F.lit(1), F.lit(0)
    deltas = F.array(
        F.struct(*alias_columns(at="seen", users=one, purchasers=zero)),
        F.struct(*alias_columns(at="bought", users=zero, purchasers=one)),
    )
    count_columns = ("users", "purchasers")
    variant_window = Window.partitionBy(*BY_VARIANT).orderBy("since")
    return (
        units.select(*BY_VARIANT, "assigned_at", F.inline(deltas))
        .filter(F.isnotnull("at"))
        .groupBy(
            *BY_VARIANT, to_utc_date(F.greatest("at", "assigned_at")).alias("since")
        )
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumns({name: F.sum(name).over(variant_window) for name in count_columns})
        .withColumn("until", F.lead("since").over(variant_window))
    )


class ReadoutHistory(IncrementalJob):
    """Maintains a snapshot of all arms for each UTC date on which events were received.

    Each batch must contain the full users, assignments and events tables. Only missing or changed
    snapshots are written, and the result is identical to a full rebuild.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.history = KeyedTable(
            self.store, "history", _SNAPSHOTS_SCHEMA, ["snapshot_date", *BY_VARIANT]
        )

    def merge(
        self, users: DataFrame, assignments: DataFrame, events: DataFrame
    ) -> None:
        snapshot_dates = events.agg(F.collect_set(to_utc_date("received_at")))
        valid_from = F.col("since")
        valid_to = F.col("until")
        dates_in_interval = F.filter(
            "dates", lambda date: (date >= valid_from) & ~is_true(date >= valid_to)
        )
        existing_df = self.history.read()
        rebuilt_df = (
            compute_count_intervals(users, assignments, events)
            .withColumn("dates", snapshot_dates.scalar())
            .withColumn("snapshot_date", F.explode(dates_in_interval))
            .withColumn("conversion_rate", F.col("purchasers") / F.col("users"))
        )
        with materialized(rebuilt_df.select(*existing_df.columns)) as current_df:
            self.history.upsert(
                current_df.subtract(existing_df),
                delete=existing_df.join(
                    current_df, list(self.history.keys), "left_anti"
                ),
            )

    def result(self) -> DataFrame:
        return self.history.read()
