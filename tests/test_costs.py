"""Tests for rows read and shuffled: small incremental batches stay cheap and no scan is redundant."""

from __future__ import annotations

from decimal import Decimal

import pytest

from liftframe import Shop
from liftframe.catalog import get_all_queries
from liftframe.design import ARMS
from liftframe.incremental.assignment_registry import AssignmentRegistry
from liftframe.operators.skew import HotKeys
from liftframe.sources import landing
from liftframe.sources.schemas import (
    ASSIGNMENTS,
    EVENTS,
    EXPOSURES,
    LANDING_LINES,
    ORDERS,
    PAGE_LOADS,
    PLANS,
    USERS,
)
from tests.building import add_parquet_file, at, write_shop_tables
from tests.comparing import assert_matches_sql
from tests.measuring import measured
from tests.test_incremental import STREAMED_TABLES

QUERIES = get_all_queries()


def generate_traffic(user_indices):
    """Generate rows per table for the given users, with one user arriving every twenty minutes."""
    visits = [(n, f"u{n}", ARMS[n % 2], at(minutes=20 * n)) for n in user_indices]
    event_names = ["add_to_cart", "purchase"]
    return {
        USERS: [
            (user_id, ts, "organic", "mobile", "NA") for _, user_id, _, ts in visits
        ],
        ASSIGNMENTS: [(user_id, "x", arm, ts) for _, user_id, arm, ts in visits],
        EVENTS: [
            (n, user_id, "s", event_names[n % 2], ts, ts)
            for n, user_id, _, ts in visits
        ],
        ORDERS: [(f"o{n}", user_id, ts, Decimal(5)) for n, user_id, _, ts in visits],
        EXPOSURES: [(n, user_id, "x", arm, ts) for n, user_id, arm, ts in visits],
        PAGE_LOADS: [(n, user_id, "home", ts, 100, "") for n, user_id, _, ts in visits],
        PLANS: [],
    }


LATE_TIMESTAMP = at(minutes=20 * 100 + 1)
LATE_ROWS = {
    ASSIGNMENTS: ("u100", "x", "treatment", LATE_TIMESTAMP),
    EVENTS: (-1, "u100", "s", "purchase", LATE_TIMESTAMP, LATE_TIMESTAMP),
    ORDERS: ("late", "u100", LATE_TIMESTAMP, Decimal(7)),
    EXPOSURES: (-1, "u100", "x", "treatment", LATE_TIMESTAMP),
    PAGE_LOADS: (-1, "u100", "home", LATE_TIMESTAMP, 9_000, ""),
}
INCREMENTAL_SOURCE_TABLES = STREAMED_TABLES | {"user_outcomes_upsert": [EVENTS, ORDERS]}


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", INCREMENTAL_SOURCE_TABLES)
def test_late_row_cost_does_not_scale_with_state_size(large, tmp_path, name):
    def measure_late_batch(num_users):
        source_dir = write_shop_tables(
            tmp_path / f"source-{num_users}", generate_traffic(range(num_users))
        )
        state_dir = str(tmp_path / f"state-{num_users}")
        QUERIES[name](large, source_dir, state_dir)
        for table in INCREMENTAL_SOURCE_TABLES[name]:
            add_parquet_file(source_dir, table, [LATE_ROWS[table]])
        with measured(large, tmp_path) as metrics:
            result_df = QUERIES[name](large, source_dir, state_dir)
        assert_matches_sql(result_df, name, source_dir)
        return metrics

    baseline_metrics = measure_late_batch(400)
    scaled_metrics = measure_late_batch(4_000)
    assert scaled_metrics.shuffled <= baseline_metrics.shuffled + 250
    assert 0 < scaled_metrics.read < 2_000


def test_assignment_upsert_reads_new_file_and_inserts_one_row(large, tmp_path):
    tables = generate_traffic(range(4_000))
    source_dir = write_shop_tables(tmp_path / "source", tables)
    state_dir = str(tmp_path / "state")
    QUERIES["first_assignment_upsert"](large, source_dir, state_dir)
    add_parquet_file(
        source_dir, ASSIGNMENTS, [LATE_ROWS[ASSIGNMENTS], tables[ASSIGNMENTS][0]]
    )
    with measured(large, tmp_path) as metrics:
        result_df = QUERIES["first_assignment_upsert"](large, source_dir, state_dir)
    assert_matches_sql(result_df, "first_assignment_upsert", source_dir)
    store = AssignmentRegistry(large, state_dir).store
    assert store.read(store.parts("registry"), "user_id string").count() == 4_001
    assert metrics.read < 1_000


def test_skew_join_shuffles_non_hot_key_rows_once(large, tmp_path):
    skewed_df = large.range(900_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    skewed_df = skewed_df.selectExpr("id", "id % 5000 AS key")
    lookup_df = large.range(5_000).toDF("key")
    hot_keys = HotKeys.of(skewed_df, "key")
    with measured(large, tmp_path) as metrics:
        assert hot_keys.join(skewed_df, lookup_df, distinct=True).count() == 600_001
    assert hot_keys.hashes and metrics.shuffled < 610_000


def test_readout_scans_events_once_for_users_and_once_for_ids(
    large, sample_dir, tmp_path
):
    row_counts = {
        name: df.count() for name, df in Shop(large, sample_dir).base_tables.items()
    }
    with measured(large, tmp_path) as metrics:
        QUERIES["experiment_readout"](large, sample_dir, str(tmp_path / "out"))
    # Assignments are also checked for hot user keys, listed by experiment, and read back as the model.
    scan_budget = 2 * sum(row_counts.values()) + 3 * row_counts["assignments"]
    model_df = large.read.parquet(str(tmp_path / "out" / "user_funnel"))
    grain = [
        "experiment_id",
        "variant",
        "device",
        "acquisition_channel",
        "date(assigned_at)",
    ]
    assert (
        metrics.read
        <= scan_budget + 13 * model_df.selectExpr(*grain).distinct().count()
    )


def test_raw_lines_are_not_shuffled_and_reads_are_pruned_by_feed(
    spark, sample_dir, tmp_path
):
    lines_df = Shop(spark, sample_dir).read(LANDING_LINES)
    line_counts = dict(lines_df.groupBy("feed").count().collect())
    with measured(spark, tmp_path) as metrics:
        classified_df = landing.classify_lines(lines_df)
    assert metrics.shuffled <= sum(line_counts.values()) - line_counts["assignments"]
    duplicate_count = classified_df.filter("status = 'duplicate_key'").count()
    for feed in ("users", "assignments", "orders"):
        with measured(spark, tmp_path) as metrics:
            landing.parse_loaded_rows(classified_df, feed).collect()
        assert metrics.read <= line_counts[feed] + duplicate_count
