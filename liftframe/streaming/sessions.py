"""Sessionization of the event stream by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftframe.design import PURCHASE
from liftframe.functions.clock import MINUTE, period_no, add_interval
from liftframe.functions.columns import to_indicator, is_true, alias_columns
from liftframe.incremental.user_outcomes import get_event_log
from liftframe.operators.frames import union_all
from liftframe.operators.timelines import filter_valid_events
from liftframe.sources.state_tables import KeyedTable
from liftframe.sources.workspace import materialized
from liftframe.streaming.job import StreamJob

_SESSIONS_SCHEMA = """
    user_id string, started_at timestamp, ended_at timestamp, event_count long, purchased boolean
"""


def build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows of length ``gap``.

    Events in the same window always belong to the same session. The number of rows per user is
    bounded by the time range covered, regardless of how many events the user has.
    """
    spans = events.select(
        "user_id",
        *alias_columns(
            started_at="event_at",
            ended_at="event_at",
            event_count=F.lit(1),
            purchased=is_true(F.col("event_name") == PURCHASE),
        ),
    )
    return _aggregate_spans(spans, period_no("started_at", gap))


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's time spans that overlap or are at most ``gap`` apart into sessions."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = spans.withColumn(
        "opens", to_indicator(F.col("started_at") > add_interval(max_previous_end, gap))
    ).withColumn("session_no", F.sum("opens").over(user_window))
    return _aggregate_spans(sessionized, F.col("session_no"))


class Sessions(StreamJob):
    """Maintains each user's sessions. A late event may extend a stored session or merge two."""

    def __init__(
        self, spark: SparkSession, state_dir: str, gap: timedelta = 30 * MINUTE
    ) -> None:
        super().__init__(spark, state_dir)
        self._gap = gap
        self.events = get_event_log(self.store)
        keys = ["user_id", "started_at", "ended_at"]
        self.sessions = KeyedTable(self.store, "sessions", _SESSIONS_SCHEMA, keys)

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_valid_events(events).drop("session_id")

    def merge(self, events: DataFrame) -> None:
        new_events = self.events.admit(events, "event_id")
        partial_sessions = build_partial_sessions(new_events, self._gap)
        if self.sessions.is_empty:
            self.sessions.upsert(merge_spans(partial_sessions, self._gap))
            return
        with materialized(self._within_reach(new_events)) as stored:
            merged = merge_spans(union_all([stored, partial_sessions]), self._gap)
            self.sessions.upsert(
                merged.join(stored, stored.columns, "left_anti"),
                delete=stored.join(merged, stored.columns, "left_anti"),
            )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _within_reach(self, events: DataFrame) -> DataFrame:
        """Return the stored sessions within one gap of their user's time range in ``events``."""
        time_ranges = events.groupBy("user_id").agg(
            *alias_columns(first=F.min("event_at"), last=F.max("event_at"))
        )
        return (
            self.sessions.matching(time_ranges, on=["user_id"])
            .join(time_ranges, "user_id")
            .filter(F.col("ended_at") >= add_interval("first", -self._gap))
            .filter(F.col("started_at") <= add_interval("last", self._gap))
            .drop("first", "last")
        )


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    aggregations = alias_columns(
        started_at=F.min("started_at"),
        ended_at=F.max("ended_at"),
        event_count=F.sum("event_count"),
        purchased=F.max("purchased"),
    )
    return (
        spans.groupBy("user_id", group_key.alias("group"))
        .agg(*aggregations)
        .drop("group")
    )
