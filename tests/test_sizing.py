"""Tests that partition counts scale with input size so per-task memory stays bounded."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from liftframe.catalog import get_all_queries, has_sql
from liftframe.operators.sizing import (
    TASK_BYTES_CONFIG_KEY,
    sized_join,
    estimate_partition_count,
)
from liftframe.operators.skew import HOT_KEY_ROWS_CONFIG_KEY
from liftframe.sources.schemas import EVENTS, PLANS, USERS
from tests.building import at, write_shop_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.measuring import measured

QUERIES = get_all_queries()
SIZE_AWARE_QUERIES = [
    "launch_review",
    "bot_classifier",
    "bot_users",
    "event_delay_audit",
    "behaviour_clusters",
    "bot_filtered_lift",
    "novelty_check",
    "attributed_conversion",
    "active_users",
    "assignment_violations",
    "sequential_test",
    "time_to_purchase",
    "assigned_users",
    "effect_consistency",
    "effect_heterogeneity",
    "assignment_cohorts",
    "enrolment_forecast",
]


def get_parquet_size_bytes(table_dir):
    return sum(file.stat().st_size for file in Path(table_dir).glob("*.parquet"))


def create_session(spark, task_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(TASK_BYTES_CONFIG_KEY, str(task_bytes))
    return session


def test_partition_count_scales_with_input_file_size(spark, tmp_path):
    path = tmp_path / "100% of the rows"
    spark.range(4_000, numPartitions=40).write.parquet(str(path))

    def get_partition_count(size_ratio):
        df = create_session(
            spark, int(get_parquet_size_bytes(path) / size_ratio)
        ).read.parquet(str(path))
        return estimate_partition_count(df, df.filter("id > 5"))

    assert [get_partition_count(size_ratio) for size_ratio in (0.5, 3, 30, 300)] == [
        None,
        4,
        32,
        512,
    ]
    assert estimate_partition_count(create_session(spark, 1).range(10)) is None


def test_join_partition_size_stays_bounded_with_8x_input(spark, tmp_path):
    def get_max_partition_size(num_rows):
        path = str(tmp_path / str(num_rows))
        spark.range(num_rows, numPartitions=1).select(
            F.xxhash64("id").alias("key")
        ).write.parquet(path)
        df = create_session(spark, 50_000).read.parquet(path).distinct()
        joined_df = sized_join(df, df, "key")
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == num_rows
        return max(partition_sizes)

    assert get_max_partition_size(160_000) < 1.2 * get_max_partition_size(20_000)


def test_prelaunch_traffic_is_aggregated_in_parallel(spark, tmp_path):
    event_names = ["purchase", "error", "error"]
    tables = {
        USERS: [(f"u{n}", at(), "organic", "mobile", "NA") for n in range(300)],
        EVENTS: [
            (n, f"u{n}", "s", event_names[n % 3], at(hours=n), at()) for n in range(330)
        ],
        PLANS: [(f"x{hours}", at(hours=hours), *[None] * 7) for hours in (30, 336)],
    }
    source_dir = write_shop_tables(tmp_path / "source", tables)
    session = create_session(
        spark, get_parquet_size_bytes(f"{source_dir}/shop_events.parquet") // 5
    )
    with measured(session, tmp_path) as metrics:
        rows = collect_rows(QUERIES["prelaunch_feasibility"](session, source_dir))
    assert sorted(row[:3] for row in rows) == [("x30", 30, 10), ("x336", 300, 100)]
    assert max(metrics.shuffle_readers.values()) >= 8


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_large_inputs_increase_parallelism_without_changing_results(
    spark, odd_dir, tmp_path, name
):
    session = create_session(
        spark, get_parquet_size_bytes(f"{odd_dir}/shop_assignments.parquet") // 5
    )
    session.conf.set(HOT_KEY_ROWS_CONFIG_KEY, "12")
    with measured(session, tmp_path) as metrics:
        result_df = QUERIES[name](session, odd_dir)
        if has_sql(name):
            assert_matches_sql(result_df, name, odd_dir)
        else:
            rows = collect_rows(result_df)
    if not has_sql(name):
        assert_same_rows(rows, collect_rows(QUERIES[name](spark, odd_dir)))
    assert max(metrics.shuffle_readers.values()) >= 8


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_hot_and_regular_keys_can_share_join_partitions(
    spark, odd_dir, broadcast_bytes
):
    num_cores = spark.sparkContext.defaultParallelism
    session = create_session(
        spark,
        get_parquet_size_bytes(f"{odd_dir}/shop_events.parquet") // (2 * num_cores),
    )
    session.conf.set("spark.sql.shuffle.partitions", str(8 * num_cores))
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", broadcast_bytes)
    session.conf.set(HOT_KEY_ROWS_CONFIG_KEY, "12")
    assert_matches_sql(
        QUERIES["active_users"](session, odd_dir), "active_users", odd_dir
    )
