"""Tests that large warehouse builds scan the stored events once and keep task size bounded."""

from __future__ import annotations

import pytest

from liftframe import Shop
from liftframe.operators.model.summaries import SUMMARY_BUILDERS
from liftframe.operators.sizing import sized_stages
from liftframe.operators.skew import HOT_KEY_ROWS_CONFIG_KEY
from liftframe.plans import queries, rebuild, warehouse
from liftframe.sources.schemas import EVENTS, ORDERS
from tests.building import add_parquet_file, at
from tests.comparing import assert_matches_sql
from tests.measuring import measured
from tests.test_runs import build_clean_tables, write_raw_files
from tests.test_sizing import create_session
from tests.test_task_memory import USER_COUNTS, write_large_dataset


def test_rebuild_scans_stored_events_once_with_hot_key(spark, tmp_path):
    session = create_session(spark, 8_000)
    tables = build_clean_tables()
    session.conf.set(HOT_KEY_ROWS_CONFIG_KEY, "1000")
    user_ids = ["u1" if n % 5 == 0 else f"u{n % 400}" for n in range(20_000)]
    tables[EVENTS] += [
        (n, user_id, "s", "search", at(), at())
        for n, user_id in enumerate(user_ids, 400)
    ]
    write_raw_files(tmp_path, tables)
    with measured(session, tmp_path) as metrics:
        rebuild.rebuild_warehouse(session, str(tmp_path), f"{tmp_path}/warehouse")
    # Expect three scans: validate the raw files, load them, and read the stored rows for the model.
    assert metrics.read < 3.5 * len(tables[EVENTS])
    summary_df = rebuild.open_published(session, f"{tmp_path}/warehouse")[
        "experiment_summary"
    ]
    assert [(row.users, row.purchasers) for row in summary_df.collect()] == [
        (200, 20),
        (200, 80),
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_partition_sizing_does_not_change_model_results(
    spark, tmp_path, request, tables
):
    session = create_session(spark, 500)
    source_dir = request.getfixturevalue(tables)
    session.conf.set(HOT_KEY_ROWS_CONFIG_KEY, "12")
    queries.build_warehouse(session, source_dir, str(tmp_path))
    for name in (warehouse.MODEL_TABLE, *SUMMARY_BUILDERS):
        assert_matches_sql(session.table(name), name, source_dir)


def test_failed_build_restores_session_config(spark, odd_dir):
    session = create_session(spark, 500)
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), sized_stages(Shop(session, odd_dir).events):
        assert session.conf.getAll != original_conf
        raise InterruptedError
    assert session.conf.getAll == original_conf


def test_model_task_memory_stays_bounded_as_user_count_grows(spark, tmp_path):
    def measure_task_memory(num_users):
        source_dir = write_large_dataset(spark, tmp_path / str(num_users), num_users)
        add_parquet_file(source_dir, ORDERS, [])
        session = create_session(spark, 500_000)
        queries.build_warehouse(session, source_dir, f"{source_dir}/warehouse")
        stored_tables = {
            name: session.table(name) for name in Shop(session, source_dir).base_tables
        }
        with measured(session, tmp_path) as metrics, sized_stages(
            *stored_tables.values()
        ):
            warehouse.model_rows(stored_tables).write.format("noop").mode(
                "overwrite"
            ).save()
        return metrics.task_memory

    small_peak, large_peak = map(measure_task_memory, USER_COUNTS)
    assert large_peak < 1.5 * small_peak
