"""Test session path analysis, including sessions too large for a single task."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftframe.catalog import render_sql
from liftframe.operators.journeys import cohorts, queries, sequences, visits
from liftframe.operators.skew import HotKeys
from liftframe.sources.schemas import ASSIGNMENTS, EVENTS, USERS
from tests.building import at, make_df
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows


def solve_markov_chains(data_dir):
    sql = f"""
        SELECT device, list(event_name ORDER BY event_at, event_id)
        FROM ({render_sql("session_events")})
        WHERE event_name IS NOT NULL GROUP BY user_id, session_id, device
    """
    transitions = defaultdict(lambda: defaultdict(Counter))
    for device, event_names in connect_duckdb(data_dir).sql(sql).fetchall():
        for source, target in pairwise([*event_names, None]):
            if source == "purchase":
                break
            transitions[device][source][target] += 1
    for device, chain in transitions.items():
        transient_counts = np.array(
            [[outgoing[state] for state in chain] for outgoing in chain.values()]
        )
        totals = [outgoing.total() for outgoing in chain.values()]
        purchase_counts = [outgoing["purchase"] for outgoing in chain.values()]
        probabilities = np.linalg.solve(
            np.diag(totals) - transient_counts, purchase_counts
        )
        yield from (
            (device, *row) for row in zip(chain, totals, probabilities.tolist())
        )


def test_purchase_probabilities_match_markov_chain_solution(spark, data_dir):
    actual = collect_rows(queries.purchase_chance_by_event(spark, data_dir))
    assert_same_rows(actual, solve_markov_chains(data_dir))


@pytest.mark.usefixtures("small_keys_are_hot")
def test_transitions_are_counted_across_session_chunks(spark, odd_dir):
    actual = collect_rows(queries.purchase_chance_by_event(spark, odd_dir))
    assert_same_rows(actual, solve_markov_chains(odd_dir))


@pytest.mark.usefixtures("small_keys_are_hot")
def test_top_paths_include_long_sessions(spark):
    short_sessions = ["ab", "ab", "c", "c", "c", "d", "d", "d"]
    long_sessions = ["a" * 20 + "b" * 20, "xy" * 20, *["pq" * 7] * 4]
    steps = [
        (f"s{session_index}", name, at(hours=5 * position))
        for session_index, event_names in enumerate(short_sessions + long_sessions)
        for position, name in enumerate(event_names)
    ]
    events_df = make_df(
        spark, EVENTS, [(i, "u", *step, at()) for i, step in enumerate(steps)]
    )
    assert sorted(
        collect_rows(
            visits.top_session_paths(make_df(spark, USERS, []), events_df, top=2)
        )
    ) == [
        (None, 1, ">".join("pq" * 7), 4, 4 / 14),
        (None, 2, "a>b", 3, 3 / 14),
    ]


@pytest.mark.parametrize(
    ("hours", "reached"),
    [
        ((0, 0, 0, 0), (1, 1, 1, 1)),
        ((1, 2, 3, 168), (1, 1, 1, 0)),
        ((1, 3, 2, 4), (1, 1, 0, 0)),
        ((-1, 1, 2, 3), (0, 0, 0, 0)),
    ],
)
def test_funnel_counts_only_ordered_steps_within_seven_days(spark, hours, reached):
    steps = enumerate(zip(cohorts.ORDERED_STEPS.values(), hours))
    events = [(-i, "u", None, name, at(hours=hour), at()) for i, (name, hour) in steps]
    members_df = make_df(spark, ASSIGNMENTS, [("u", "x", "control", at())])
    funnel_df = cohorts.ordered_funnel(members_df, make_df(spark, EVENTS, events))
    assert collect_rows(funnel_df) == [("x", "control", 1, *reached)]


@pytest.mark.parametrize("microseconds_apart", [0, 2])
def test_event_burst_is_split_into_bounded_chunks(spark, microseconds_apart):
    event_names = list(cohorts.ORDERED_STEPS.values())
    event_count = 400_000
    events_df = spark.range(event_count).select(
        F.col("id").alias("event_id"),
        *[F.lit("u").alias(name) for name in sequences.SESSION_KEY],
        F.lit(event_names)[(F.col("id") * 4 / event_count).cast("int")].alias(
            "event_name"
        ),
        F.timestamp_micros(
            F.unix_micros(F.lit(at())) + F.col("id") * microseconds_apart
        ).alias("event_at"),
    )
    unsplit_df, chunks_df = sequences.session_sequences(
        events_df, HotKeys.of(events_df, "user_id")
    )
    sizes = [size for (size,) in chunks_df.select(F.size("names")).collect()]
    assert unsplit_df.isEmpty() and sum(sizes) == event_count and max(sizes) <= 25_000

    users_df = make_df(spark, USERS, [])
    members_df = make_df(spark, ASSIGNMENTS, [("u", "x", "control", at())])
    assert collect_rows(cohorts.ordered_funnel(members_df, events_df)) == [
        ("x", "control", 1, 1, 1, 1, 1)
    ]
    assert collect_rows(visits.top_session_paths(users_df, events_df)) == [
        (None, 1, ">".join(event_names), 1, 1.0)
    ]
    probabilities = collect_rows(visits.purchase_chance_by_event(users_df, events_df))
    assert_same_rows(
        probabilities, [(None, name, event_count // 4, 1.0) for name in event_names[:3]]
    )
