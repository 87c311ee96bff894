"""Incremental and streaming results must match a full rebuild despite batching and failures."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import timedelta
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from liftframe import Shop
from liftframe.catalog import render_sql
from liftframe.design import ARMS
from liftframe.incremental import queries
from liftframe.incremental.assignment_registry import AssignmentRegistry
from liftframe.incremental.daily_results import DailyResults
from liftframe.incremental.order_book import OrderCdcJob
from liftframe.incremental.readout_history import ReadoutHistory
from liftframe.incremental.user_outcomes import UserOutcomes
from liftframe.sources.files import SharedPath
from liftframe.sources.schemas import (
    ASSIGNMENTS,
    EVENTS,
    EXPOSURES,
    ORDER_CHANGES,
    ORDERS,
    PAGE_LOADS,
    USERS,
)
from liftframe.streaming import queries as streams
from liftframe.streaming.ingest import EventIngest
from liftframe.streaming.monitors import HourlyFunnel, LatencyAlerts
from liftframe.streaming.sessions import Sessions
from tests.building import add_parquet_file, at, make_df, write_shop_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.odd_shop import odd_tables

STREAMED_TABLES = {
    "stream_event_ingest": [EVENTS],
    "stream_experiment_summary": [EVENTS, ORDERS],
    "stream_srm_monitor": [ASSIGNMENTS],
    "stream_hourly_funnel": [EVENTS],
    "stream_sessions": [EVENTS],
    "stream_cart_abandonment": [EVENTS],
    "stream_exposure_orders": [EXPOSURES, ORDERS],
    "stream_latency_alerts": [PAGE_LOADS],
}


def split_into_batches(table):
    """Shuffle a table's edge-case rows and split them into three unevenly sized batches."""
    rows = odd_tables()[table]
    rows = Random(1).sample(rows, len(rows))
    return rows[:60], rows[60 : len(rows) // 2], rows[len(rows) // 2 :]


@contextmanager
def stopping(after_commit=False):
    """Inject and expect a failure at the block's first commit, after all its tables are written."""
    create_text = SharedPath.create_text

    def fail_commit(path, text):
        if after_commit:
            create_text(path, text)
        raise OSError("stopped by the test")

    with patch.object(SharedPath, "create_text", fail_commit):
        with pytest.raises(
            (OSError, StreamingQueryException), match="stopped by the test"
        ):
            yield


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_late_data_old_files_and_restart(spark, tmp_path, name):
    query = getattr(streams, name)
    streamed = STREAMED_TABLES[name]
    static = {
        table: rows for table, rows in odd_tables().items() if table not in streamed
    }
    source = write_shop_tables(tmp_path / "source", static)
    state = str(tmp_path / "state")

    def add_batch_and_run(index):
        for table in streamed:
            add_parquet_file(
                source,
                table,
                split_into_batches(table)[index],
                age=timedelta(days=30 * index),
            )
        return query(spark, source, state)

    assert_matches_sql(add_batch_and_run(0), name, source)
    with stopping():
        add_batch_and_run(1)
    assert_matches_sql(add_batch_and_run(2), name, source)


def test_committed_batch_is_skipped_on_replay(spark, odd_dir, tmp_path):
    with stopping(after_commit=True):
        streams.stream_event_ingest(spark, odd_dir, str(tmp_path))
    streams.stream_event_ingest(spark, odd_dir, str(tmp_path))

    job = EventIngest(spark, str(tmp_path))
    assert job.store.deliveries == ["batch-0"]
    stored_df = job.accepted.read().unionByName(job.quarantine.read().drop("status"))
    assert_same_rows(
        collect_rows(stored_df), collect_rows(Shop(spark, odd_dir).events.distinct())
    )
    assert list(tmp_path.glob("accepted/*/received_date=2025-03-03"))


def test_stream_compacts_tables_between_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("liftframe.streaming.job.BATCHES_PER_COMPACTION", 2)
    for rows in split_into_batches(PAGE_LOADS):
        add_parquet_file(tmp_path, PAGE_LOADS, rows)
    job = LatencyAlerts(spark, str(tmp_path / "state"))
    windows_df = job.catch_up(
        Shop(spark, str(tmp_path)).stream(PAGE_LOADS, files_per_batch=1)
    )
    assert_matches_sql(windows_df, "stream_latency_alerts", tmp_path)
    change_set_counts = map(len, job.store.partitions("windows").values())
    assert (len(job.store.deliveries), max(change_set_counts)) == (3, 2)


def test_every_event_is_counted_or_quarantined(spark, odd_dir, tmp_path):
    shop = Shop(spark, odd_dir)
    job = HourlyFunnel(spark, str(tmp_path), shop.users)
    event_count = sum(
        row.event_count for row in job.catch_up(shop.stream(EVENTS)).collect()
    )
    assert event_count + job.untimely.read().count() == shop.events.distinct().count()


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = Sessions(spark, str(tmp_path))

    def ingest_events(*minutes):
        rows = [
            (minute, "u", None, "search", at(minutes=minute), at())
            for minute in minutes
        ]
        job.deliver(str(minutes), make_df(spark, EVENTS, rows))
        return sorted(row.event_count for row in job.result().collect())

    assert ingest_events(0, 60, 200) == [1, 1, 1]
    assert ingest_events(30, 60) == [1, 3]
    job.compact()
    assert ingest_events(-30, 0) == [1, 4]


@pytest.mark.parametrize(
    ("name", "job_type", "tables"),
    [
        ("user_outcomes_upsert", UserOutcomes, [EVENTS, ORDERS]),
        ("first_assignment_upsert", AssignmentRegistry, [ASSIGNMENTS]),
    ],
)
def test_batches_are_applied_exactly_once(
    spark, odd_dir, tmp_path, name, job_type, tables
):
    def apply_batch(batch_id, index):
        dfs = [
            make_df(spark, table, split_into_batches(table)[index]) for table in tables
        ]
        return job_type(spark, str(tmp_path)).deliver(batch_id, *dfs)

    assert apply_batch("a", 0)
    with stopping():
        apply_batch("b", 1)
    assert (
        apply_batch("c", 2) and apply_batch("b", 1) and apply_batch("a sent again", 0)
    )
    assert not apply_batch("c", 2)

    job = job_type(spark, str(tmp_path))
    assert job.store.deliveries == ["a", "c", "b", "a sent again"]
    assert_matches_sql(job.result(), name, odd_dir)


def test_rerun_merges_only_when_there_is_new_input(spark, tmp_path):
    source = write_shop_tables(tmp_path / "source", {ORDERS: odd_tables()[ORDERS]})
    state = str(tmp_path / "state")
    for changes in split_into_batches(ORDER_CHANGES)[:2]:
        add_parquet_file(source, ORDER_CHANGES, changes)
        queries.order_changes_merge(spark, source, state)
    merged_df = queries.order_changes_merge(spark, source, state)
    assert_matches_sql(merged_df, "order_changes_merge", source)
    assert len(OrderCdcJob(spark, state).store.deliveries) == 3


def test_invalid_assignments_are_quarantined_once(spark, odd_dir, tmp_path):
    queries.first_assignment_upsert(spark, odd_dir, str(tmp_path))
    invalid_rows = {
        row for row in odd_tables()[ASSIGNMENTS] if None in row or row[2] not in ARMS
    }
    assert AssignmentRegistry(spark, str(tmp_path)).quarantine.read().count() == len(
        invalid_rows
    )


def test_stale_changes_and_late_orders_do_not_restore_old_state(
    spark, odd_dir, tmp_path
):
    job = OrderCdcJob(spark, str(tmp_path))
    first_df, *other_dfs = (
        make_df(spark, ORDER_CHANGES, rows)
        for rows in split_into_batches(ORDER_CHANGES)
    )
    job.deliver("first", first_df)
    committed_rows = collect_rows(job.result())
    with stopping():
        job.deliver("stopped", other_dfs[1])
    assert_same_rows(
        collect_rows(OrderCdcJob(spark, str(tmp_path)).result()), committed_rows
    )

    for i, changes_df in enumerate([*other_dfs, first_df]):
        job.deliver(f"changes {i}", changes_df)
    job.load("orders", Shop(spark, odd_dir).orders)
    assert_matches_sql(job.result(), "order_changes_merge", odd_dir)


def test_repeated_backfill_is_idempotent_and_logs_no_changes(spark, odd_dir, tmp_path):
    queries.daily_results_backfill(spark, odd_dir, str(tmp_path))
    rerun_df = queries.daily_results_backfill(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, "daily_results_backfill", odd_dir)

    shop = Shop(spark, odd_dir)
    job = DailyResults(spark, str(tmp_path))
    change_count = job.changes.read().count()
    job.deliver("all events once more", shop.users, shop.assignments, shop.events)
    assert job.changes.read().count() == change_count
    assert {row.outcome for row in job.last_restatement().collect()} == {"unchanged"}


def test_backfill_deletes_rows_for_removed_assignments(spark, odd_dir, tmp_path):
    shop = Shop(spark, odd_dir)
    job = DailyResults(spark, str(tmp_path))
    job.deliver("all", shop.users, shop.assignments, shop.events)
    remaining_df = shop.assignments.filter("experiment_id = 'large'")
    job.deliver("fewer", shop.users, remaining_df, make_df(spark, EVENTS, []))
    rebuilt_rows = (
        connect_duckdb(odd_dir).sql(render_sql("daily_experiment_results")).fetchall()
    )
    assert_same_rows(
        collect_rows(job.result()),
        [row[:5] for row in rebuilt_rows if row[0] == "large"],
    )


def test_history_backfills_missing_and_partial_dates(spark, odd_dir, tmp_path):
    shop = Shop(spark, odd_dir)
    early_events_df = shop.events.filter(F.col("received_at") < at(days=7, minutes=10))
    ReadoutHistory(spark, str(tmp_path)).deliver(
        "early", shop.users, shop.assignments, early_events_df
    )
    for _ in range(2):
        history_df = queries.readout_history(spark, odd_dir, str(tmp_path))
        assert_matches_sql(history_df, "readout_history", odd_dir)


def make_event(user_index, day, event_name="search"):
    return user_index, f"u{user_index}", "s", event_name, at(days=day), at(days=day)


def write_six_user_dataset(directory, events):
    user_ids = [f"u{i}" for i in range(6)]
    users = [(user_id, at(), None, None, None) for user_id in user_ids]
    assignments = [(user_id, "x", "control", at()) for user_id in user_ids]
    return write_shop_tables(
        directory, {USERS: users, ASSIGNMENTS: assignments, EVENTS: events}
    )


def test_late_data_restates_subsequent_snapshots(spark, tmp_path):
    source = write_six_user_dataset(
        tmp_path / "source", [make_event(0, day) for day in (0, 2, 3)]
    )
    queries.readout_history(spark, source, str(tmp_path / "state"))
    add_parquet_file(source, EVENTS, [make_event(i, 1) for i in range(1, 6)])
    history_df = queries.readout_history(spark, source, str(tmp_path / "state"))
    assert [row.users for row in history_df.orderBy("snapshot_date").collect()] == [
        1,
        6,
        6,
        6,
    ]


def test_later_backfills_compare_against_initially_stored_counts(spark, tmp_path):
    def run_backfill():
        result_df = queries.daily_results_backfill(
            spark, source, str(tmp_path / "state")
        )
        return collect_rows(result_df)[0][3:]

    source = write_six_user_dataset(
        tmp_path / "source", [make_event(0, 0), make_event(1, 0), make_event(2, 55)]
    )
    assert run_backfill() == (3, 0, 2, 0, "updated")
    add_parquet_file(source, EVENTS, [make_event(0, 56)])
    assert run_backfill() == (3, 0, 2, 0, "updated")
    add_parquet_file(source, EVENTS, [make_event(0, 57, "purchase"), make_event(3, 57)])
    assert run_backfill() == (4, 1, 2, 0, "updated")
    add_parquet_file(source, ASSIGNMENTS, [("u0", "x", "control", at(hours=1))])
    assert run_backfill() == (5, 2, 2, 0, "updated")
