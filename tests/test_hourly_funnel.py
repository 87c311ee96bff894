"""Tests that the hourly funnel reads new events once and gives the same counts at any batch size."""

from __future__ import annotations

import pytest

from liftframe.sources import state_tables
from liftframe.sources.schemas import EVENTS, USERS
from liftframe.streaming.queries import stream_hourly_funnel
from tests.building import add_parquet_file, at, write_shop_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.measuring import measured
from tests.test_sizing import create_session


@pytest.fixture(autouse=True, params=["broadcast", "shuffled"])
def lookup(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(state_tables, "MAX_BROADCAST_ROWS", 0)


def test_new_events_are_read_back_once(spark, tmp_path):
    events = [
        (n, f"u{n % 50}", "s", "purchase", at(seconds=n), at(hours=3))
        for n in range(10_000)
    ]
    users = [(f"u{n}", at(), "organic", "mobile", "NA") for n in range(60)]
    source_dir = write_shop_tables(tmp_path / "source", {USERS: users, EVENTS: events})
    with measured(spark, tmp_path) as metrics:
        result_df = stream_hourly_funnel(spark, source_dir)
    assert_matches_sql(result_df, "stream_hourly_funnel", source_dir)
    # The batch is scanned once for on-time events and once for the remaining events.
    assert metrics.read < 3.5 * len(events)


def test_device_join_runs_in_parallel_for_large_batch(spark, tmp_path):
    events = [
        (n, f"u{n % 500}", "s", None, at(seconds=n), at(hours=3)) for n in range(10_000)
    ]
    users = [("u1", at(), "organic", "mobile", "NA")]
    source_dir = write_shop_tables(tmp_path / "source", {USERS: users, EVENTS: events})
    session = create_session(spark, 8_000)
    with measured(session, tmp_path) as metrics:
        result_df = stream_hourly_funnel(session, source_dir)
    assert_matches_sql(result_df, "stream_hourly_funnel", source_dir)
    assert max(metrics.shuffle_readers.values()) >= 8


def test_handles_nulls_unknown_users_duplicates_and_batches_without_new_events(
    spark, tmp_path
):
    devices = [
        ("a", "mobile"),
        ("a", "mobile"),
        ("b", None),
        ("", "tv"),
        (None, "x"),
        ("c", "x"),
    ]
    users = [(user_id, at(), "organic", device, "NA") for user_id, device in devices]
    source_dir = write_shop_tables(tmp_path / "source", {USERS: users})
    state_dir = str(tmp_path / "state")
    event_specs = [
        (1, "a", "purchase"),
        (1, "a", "purchase"),
        (2, "a", None),
        (3, "b", "session_start"),
        (4, None, "product_view"),
        (5, "unknown", "add_to_cart"),
        (6, "", "Purchase"),
    ]
    events = [
        (event_id, user_id, "s", name, at(), at())
        for event_id, user_id, name in event_specs
    ]
    null_timestamp_event = (7, "a", "s", "purchase", None, at())

    def ingest_and_get_counts(rows):
        add_parquet_file(source_dir, EVENTS, rows)
        return [
            row[1:]
            for row in collect_rows(stream_hourly_funnel(spark, source_dir, state_dir))
        ]

    expected = [("mobile", 2, 0, 0, 0, 1), (None, 3, 1, 1, 1, 0), ("tv", 1, 0, 0, 0, 0)]
    assert ingest_and_get_counts([]) == []
    assert_same_rows(ingest_and_get_counts(events), expected)
    assert_same_rows(ingest_and_get_counts([*events, null_timestamp_event]), expected)
