"""Session analytics. A session is the set of events sharing a user ID and session ID."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftframe.design import ADD_TO_CART, PRODUCT_VIEW, PURCHASE
from liftframe.functions.clock import micros_between, to_utc_date
from liftframe.functions.columns import to_indicator, is_true, alias_columns
from liftframe.functions.numerics import compute_absorption_probabilities
from liftframe.operators.frames import join_null_safe, union_all
from liftframe.operators.journeys.sequences import (
    SESSION_KEY,
    session_events,
    session_sequences,
)
from liftframe.operators.model.outcomes import step_indicators, with_device
from liftframe.operators.ranks import with_ranks
from liftframe.operators.skew import HotKeys
from liftframe.sources.workspace import materialize

PATH_SEPARATOR = ">"

_SESSION_STEPS = {
    "with_view": PRODUCT_VIEW,
    "with_cart": ADD_TO_CART,
    "with_purchase": PURCHASE,
}


def session_funnel(users: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces, funnel steps and exact median duration per day and device."""
    sessions = (
        step_indicators(session_events(events), _SESSION_STEPS)
        .groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(
                session_date=to_utc_date(F.min("event_at")),
                length=micros_between(F.min("event_at"), F.max("event_at")),
                bounces=to_indicator(F.min("event_id") == F.max("event_id")),
            ),
            *[F.max(step).alias(step) for step in _SESSION_STEPS],
        )
        .withColumn("sessions", F.lit(1))
    )
    keys = ["session_date", "device"]
    sums = [
        F.sum(name).alias(name) for name in ("sessions", "bounces", *_SESSION_STEPS)
    ]
    device_sessions = with_device(sessions, users, HotKeys.of(events, "user_id"))
    duration_counts = materialize(device_sessions.groupBy(*keys, "length").agg(*sums))
    sessions_below = F.col("below")
    is_median_row = F.col("group_weight").between(
        2 * sessions_below, 2 * (sessions_below + F.col("sessions"))
    )
    median = F.avg(F.when(is_median_row, F.col("length"))) / 1e6
    return (
        with_ranks(duration_counts, keys, "length", "sessions")
        .groupBy(*keys)
        .agg(*sums, median.alias("median_seconds"))
    )


def top_session_paths(users: DataFrame, events: DataFrame, top: int = 20) -> DataFrame:
    """Rank each device's most frequent session paths, collapsing consecutive duplicate event names."""
    hot_users = HotKeys.of(events, "user_id")
    sequences, chunks = session_sequences(events, hot_users)
    path = F.array_join(
        _drop_consecutive_duplicates(F.lit(None)), PATH_SEPARATOR
    ).alias("path")
    session_paths = with_device(sequences.select(*SESSION_KEY, path), users, hot_users)
    regular_counts = materialize(
        session_paths.groupBy("device", "path").agg(F.count("*").alias("sessions"))
    )
    counts = (
        union_all(
            [regular_counts, _build_oversized_paths(chunks, regular_counts, users, top)]
        )
        .groupBy("device", "path")
        .agg(F.sum("sessions").alias("sessions"))
    )
    device_totals = counts.groupBy("device").agg(
        F.sum("sessions").alias("all_sessions")
    )
    return join_null_safe(
        _rank_top_paths(counts, top), device_totals, ["device"]
    ).select(
        "device",
        "path_rank",
        "path",
        "sessions",
        (F.col("sessions") / F.col("all_sessions")).alias("session_share"),
    )


def purchase_chance_by_event(users: DataFrame, events: DataFrame) -> DataFrame:
    """Model sessions as a Markov chain over event names, with purchase and exit as absorbing states.

    Transitions are counted in Spark. Each device's chain, only a few rows per event name, is then
    solved exactly for the probability of reaching a purchase from each event name.
    """
    hot_users = HotKeys.of(events, "user_id")
    sequences = union_all(session_sequences(events, hot_users))
    event_names = F.col("names")
    first_purchase_pos = F.nullif(F.array_position(event_names, PURCHASE), F.lit(0))
    num_transitions = F.coalesce(first_purchase_pos - 1, F.size(event_names)).cast(
        "int"
    )
    transitions = F.arrays_zip(
        F.slice(event_names, 1, num_transitions).alias("event_name"),
        F.slice(
            F.array_append(event_names, F.col("following")), 2, num_transitions
        ).alias("target"),
    )

    def solve_chain(pdf: pd.DataFrame) -> pd.DataFrame:
        edges = list(zip(pdf["event_name"], pdf["target"], pdf["count"]))
        probabilities = compute_absorption_probabilities(edges, PURCHASE)
        return pdf.assign(purchase_chance=[probabilities[name] for name, _, _ in edges])

    transition_counts = (
        with_device(sequences.where(~is_true(F.col("bought_before"))), users, hot_users)
        .select("device", F.inline(transitions))
        .groupBy("device", "event_name", "target")
        .count()
    )
    return (
        transition_counts.groupBy("device")
        .applyInPandas(
            solve_chain, f"{transition_counts.schema.toDDL()}, purchase_chance double"
        )
        .groupBy("device", "event_name")
        .agg(
            *alias_columns(
                moves=F.sum("count"), purchase_chance=F.max("purchase_chance")
            )
        )
    )


def _drop_consecutive_duplicates(previous: Column) -> Column:
    """Drop consecutive duplicates from ``names``, comparing the first element to ``previous``."""
    return F.filter(
        "names",
        lambda name, index: ~name.eqNullSafe(
            F.coalesce(F.get("names", index - 1), previous)
        ),
    )


def _rank_top_paths(counts: DataFrame, top: int) -> DataFrame:
    rank_window = Window.partitionBy("device").orderBy(F.desc("sessions"), "path")
    ranked = counts.where(F.isnotnull("path")).withColumn(
        "path_rank", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("path_rank") <= top)


def _build_oversized_paths(
    chunks: DataFrame, regular_counts: DataFrame, users: DataFrame, top: int
) -> DataFrame:
    """Return one row per oversized session, building ``path`` only if it could rank in the top N.

    Equal paths have equal lengths, so counting sessions by path length gives an upper bound on a
    path's frequency. A session is pruned if its bound is below the count of the Nth regular path,
    or if it can at best tie and its prefix already loses the tie-break. Pruned sessions have a
    null ``path`` and only count towards the total.
    """
    chunk_paths = (
        chunks.withColumn("names", _drop_consecutive_duplicates(F.col("previous")))
        .where(F.size("names") > 0)
        .select(
            *SESSION_KEY, "piece", F.array_join("names", PATH_SEPARATOR).alias("text")
        )
    )
    path_stats = chunk_paths.groupBy(*SESSION_KEY).agg(
        *alias_columns(
            length=F.sum(F.length("text") + 1) - 1, opening=F.min_by("text", "piece")
        )
    )
    sessions = with_device(path_stats, users, HotKeys.none("user_id")).withColumn(
        "alike", F.count("*").over(Window.partitionBy("device", "length"))
    )
    max_count_by_length = regular_counts.groupBy(
        "device", F.length("path").alias("length")
    ).agg(F.max("sessions").alias("ordinary_alike"))
    nth_path = _rank_top_paths(regular_counts, top).where(F.col("path_rank") == top)
    sessions = join_null_safe(
        sessions, max_count_by_length, ["device", "length"], "left"
    )
    thresholds = nth_path.select("device", "sessions", F.col("path").alias("last_path"))
    sessions = join_null_safe(sessions, thresholds, ["device"], "left")
    margin = F.col("alike") + F.zeroifnull("ordinary_alike") - F.zeroifnull("sessions")
    candidates = sessions.where(
        (margin > 0) | (margin == 0) & (F.col("opening") <= F.col("last_path"))
    )
    sorted_chunk_paths = F.sort_array(F.collect_list(F.struct("piece", "text")))["text"]
    paths = (
        chunk_paths.join(candidates, list(SESSION_KEY), "left_semi")
        .groupBy(*SESSION_KEY)
        .agg(F.array_join(sorted_chunk_paths, PATH_SEPARATOR).alias("path"))
    )
    return sessions.join(paths, list(SESSION_KEY), "left").select(
        "device", "path", F.lit(1).alias("sessions")
    )
