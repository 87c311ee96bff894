"""Collect events into sorted arrays, splitting hot keys into chunks to bound array size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftframe.design import PURCHASE
from liftframe.functions.columns import is_true, alias_columns
from liftframe.operators.skew import HotKeys, get_hot_key_threshold
from liftframe.operators.timelines import filter_valid_events
from liftframe.sources.workspace import materialize

SESSION_KEY = ("user_id", "session_id")

_CHUNKS_PER_HOT_KEY = 4


def session_events(events: DataFrame) -> DataFrame:
    """Filter to events that have a user ID, a timestamp and a non-empty session ID."""
    return filter_valid_events(events).filter(F.col("session_id") != "")


def collect_sorted_sequences(
    df: DataFrame, hot_keys: HotKeys, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Collect each key's distinct ``order_by`` values into a sorted ``trail`` array.

    The first DataFrame has one row per non-hot key. The second holds the hot keys, which are
    globally sorted and split into chunks with increasing ``piece`` numbers. Chunking is by row
    count, so even a burst of events with the same timestamp is split.
    """
    sorted_values = F.sort_array(F.collect_set(F.struct(*order_by))).alias("trail")
    sequences = df.filter(~hot_keys.is_hot).groupBy(*keys).agg(sorted_values)
    chunk_size = F.lit(
        max(get_hot_key_threshold(df.sparkSession) // _CHUNKS_PER_HOT_KEY, 2)
    )
    chunks = (
        df.filter(hot_keys.is_hot)
        .select(*keys, *order_by)
        .distinct()
        .orderBy(*keys, *order_by)
        .withColumn(
            "piece", F.call_function("div", F.monotonically_increasing_id(), chunk_size)
        )
        .groupBy(*keys, "piece")
        .agg(sorted_values)
    )
    # Chunk numbers depend on how the sort was partitioned, so materialize them before reuse.
    return sequences, materialize(chunks) if hot_keys.hashes else chunks


def session_sequences(
    events: DataFrame, hot_users: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Collect the ``names`` of each session's distinct named events, ordered by time and then ID.

    Returns regular sessions, one row each, and oversized sessions as chunks. Each chunk also has
    the ``previous`` and ``following`` event names from adjacent chunks, and whether an earlier
    chunk contains a purchase (``bought_before``). Only these per-chunk values, not an oversized
    session's full event list, are ever shuffled to a single task.
    """
    named_events = session_events(events).filter(F.isnotnull("event_name"))
    sequences, chunks = (
        df.withColumn("names", F.col("trail.event_name")).drop("trail")
        for df in collect_sorted_sequences(
            named_events, hot_users, SESSION_KEY, ["event_at", "event_id", "event_name"]
        )
    )

    session_window = Window.partitionBy(*SESSION_KEY).orderBy("piece")
    preceding_window = session_window.rowsBetween(Window.unboundedPreceding, -1)
    context = chunks.select(
        *SESSION_KEY,
        "piece",
        *alias_columns(
            previous=F.lag(F.element_at("names", -1)).over(session_window),
            following=F.lead(F.element_at("names", 1)).over(session_window),
            bought_before=is_true(
                F.max(F.array_contains("names", PURCHASE)).over(preceding_window)
            ),
        ),
    )
    with_context = chunks.join(context, [*SESSION_KEY, "piece"])
    is_only_chunk = F.isnull("previous") & F.isnull("following")
    return sequences.union(
        with_context.filter(is_only_chunk).select(*sequences.columns)
    ), with_context.filter(~is_only_chunk)
