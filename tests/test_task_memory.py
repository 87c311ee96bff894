"""Tests that peak task memory stays roughly constant when the user count grows 8x."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from liftframe.catalog import get_all_queries
from liftframe.operators.sizing import TASK_BYTES_CONFIG_KEY
from liftframe.sources.schemas import ASSIGNMENTS, EVENTS, PLANS, USERS
from tests.measuring import measured

QUERIES = get_all_queries()
USER_COUNTS = (40_000, 320_000)
BOUNDED_MEMORY_QUERIES = [
    "event_flags",
    "sequential_test",
    "time_to_purchase",
    "assigned_users",
    "active_users",
    "effect_consistency",
    "effect_heterogeneity",
    "assignment_cohorts",
    "enrolment_forecast",
]


def write_large_dataset(spark, output_dir, num_users, users_per_buyer=11):
    """Write a shop dataset with one file per table, and one assignment and one event per user."""
    timestamp_expr = "timestamp'2025-04-22 00:00:00Z' + make_dt_interval(0, 0, 0, id)"
    column_exprs = {
        "user_id": "hex(xxhash64(id))",
        "experiment_id": "'checkout'",
        "variant": "if(id % 2 = 0, 'control', 'treatment')",
        "device": "if(id % 3 = 0, 'desktop', 'mobile')",
        "event_id": "id",
        "event_name": f"if(id % {users_per_buyer} = 0, 'purchase', 'session_start')",
        **dict.fromkeys(
            ["signup_at", "assigned_at", "event_at", "received_at"], timestamp_expr
        ),
    }
    for table, num_rows in {
        USERS: num_users,
        ASSIGNMENTS: num_users,
        EVENTS: num_users,
        PLANS: 0,
    }.items():
        columns = [
            F.expr(column_exprs.get(field.name, "null"))
            .cast(field.dataType)
            .alias(field.name)
            for field in table.schema
        ]
        df = spark.range(num_rows, numPartitions=1).select(*columns)
        df.write.parquet(f"{output_dir}/{table.name}.parquet")
    return str(output_dir)


def task_memory(spark, query_name, source_dir, temp_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(TASK_BYTES_CONFIG_KEY, "500000")
    with measured(session, temp_dir) as metrics:
        QUERIES[query_name](session, source_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    return metrics.task_memory


@pytest.fixture(scope="module")
def crowds(spark, tmp_path_factory):
    return [
        write_large_dataset(spark, tmp_path_factory.mktemp("crowd"), num_users)
        for num_users in USER_COUNTS
    ]


@pytest.mark.parametrize("name", BOUNDED_MEMORY_QUERIES)
def test_task_memory_stays_bounded_as_user_count_grows(spark, crowds, tmp_path, name):
    small_peak, large_peak = (
        task_memory(spark, name, path, tmp_path) for path in crowds
    )
    assert large_peak < 1.5 * small_peak


def test_task_memory_stays_bounded_as_buyer_count_grows(spark, tmp_path):
    source_dirs = [
        write_large_dataset(spark, tmp_path / str(n), n, users_per_buyer=1)
        for n in USER_COUNTS
    ]
    small_peak, large_peak = (
        task_memory(spark, "time_to_purchase", path, tmp_path) for path in source_dirs
    )
    assert large_peak < 1.5 * small_peak
