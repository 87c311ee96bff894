"""Event stream ingestion with validation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.functions.clock import DAY, to_utc_date
from liftframe.functions.columns import is_true, alias_columns
from liftframe.operators.frames import union_all
from liftframe.sources.schemas import EVENTS
from liftframe.sources.state_tables import AppendOnlyTable
from liftframe.sources.workspace import run_concurrently
from liftframe.streaming.job import StreamJob

ACCEPTED = "accepted"


class EventIngest(StreamJob):
    """Deduplicates events into ``accepted``, or into ``quarantine`` with a rejection reason."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        schema = EVENTS.schema.toDDL()
        self.accepted = AppendOnlyTable(
            self.store, ACCEPTED, schema, "received_at", DAY, "received_date"
        )
        self.quarantine = AppendOnlyTable(
            self.store, "quarantine", f"{schema}, status string", "received_at"
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        status = (
            F.when(~is_true(F.col("user_id") != ""), "no_user")
            .when(~is_true(F.col("event_name") != ""), "no_name")
            .when(F.isnull("event_at"), "no_time")
            .otherwise(ACCEPTED)
        )
        return events.withColumn("status", status)

    def merge(self, events: DataFrame) -> None:
        is_valid = F.col("status") == ACCEPTED
        run_concurrently(
            self.store.spark,
            lambda: self.accepted.admit(events.filter(is_valid), "event_id"),
            lambda: self.quarantine.admit(events.filter(~is_valid), "event_id"),
        )

    def result(self) -> DataFrame:
        """Return the count and ID range of stored events by received date and status."""
        accepted = self.accepted.read().withColumn("status", F.lit(ACCEPTED))
        return (
            union_all([accepted, self.quarantine.read()])
            .groupBy(to_utc_date("received_at").alias("received_date"), "status")
            .agg(
                *alias_columns(
                    event_count=F.count("*"),
                    min_event_id=F.min("event_id"),
                    max_event_id=F.max("event_id"),
                )
            )
        )
