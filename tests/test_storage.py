"""Tests for state store commits, append-only tables, keyed tables and materialization."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from liftframe.functions.clock import DAY
from liftframe.sources import state_tables
from liftframe.sources.state_tables import KeyedTable, AppendOnlyTable
from liftframe.sources.store import StateStore
from liftframe.sources.workspace import (
    CHECKPOINT_DIR_CONFIG_KEY,
    materialize,
    materialized,
    get_shared_dir,
)
from tests.building import at, make_df
from tests.comparing import get_physical_plan, collect_rows

COUNTERS_SCHEMA = "key string, hits long"
TIMESTAMPED_SCHEMA = "id long, at timestamp"


@pytest.fixture
def store(spark, tmp_path):
    return StateStore(spark, str(tmp_path))


def test_keyed_table_merges_deletes_and_auto_compacts(spark, store, monkeypatch):
    monkeypatch.setattr(state_tables, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(store, "counters", COUNTERS_SCHEMA, ["key"], by=())
    with store.commit("first"):
        table.merge(
            make_df(spark, COUNTERS_SCHEMA, [("a", 1), ("b", 1), (None, 1), (None, 1)])
        )
    snapshot_df = table.read()
    with store.commit("second"):
        deleted_keys_df = make_df(spark, "key string", [("a",), ("b",)])
        table.upsert(
            make_df(spark, COUNTERS_SCHEMA, [("b", 7)]), delete=deleted_keys_df
        )
    for batch_id in ("third", "fourth"):
        with store.commit(batch_id):
            table.merge(make_df(spark, COUNTERS_SCHEMA, [(None, 5)]))

    assert dict(collect_rows(table.read())) == {"b": 7, None: 12}
    assert len(store.parts("counters")) == 2
    assert dict(collect_rows(snapshot_df)) == {"a": 1, "b": 1, None: 2}


def test_lookup_filters_keyed_table_before_shuffle(spark, store):
    table = KeyedTable(store, "counters", COUNTERS_SCHEMA, ["key"])
    df = make_df(spark, COUNTERS_SCHEMA, [("a", 1), ("b", 1)])
    for batch_id in ("first", "second"):
        with store.commit(batch_id):
            table.upsert(df)
    plan = get_physical_plan(table.matching(df).filter("key > 'a'"))
    assert "GreaterThan(key,a)" in plan
    assert plan.index("Window") < plan.index("BroadcastHashJoin LeftSemi")


def test_append_only_table_reads_only_relevant_time_partitions(spark, store):
    log = AppendOnlyTable(store, "ticks", TIMESTAMPED_SCHEMA, "at", DAY)
    with store.commit("first"):
        log.append(
            make_df(
                spark,
                TIMESTAMPED_SCHEMA,
                [(-1, None), *((day, at(days=day)) for day in range(9))],
            )
        )
    late_df = make_df(
        spark,
        TIMESTAMPED_SCHEMA,
        [(4, at(days=4)), (40, at(days=4)), (40, at(days=4)), (-1, None)],
    )
    assert sorted(row.id for row in log.around(late_df, "at", DAY).collect()) == [
        -1,
        3,
        4,
        5,
    ]

    with store.commit("late"):
        assert [row.id for row in log.admit(late_df, "id").collect()] == [40]
    with store.commit():
        log.compact()
    assert (len(store.parts("ticks")), log.read().count()) == (10, 11)


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    concurrent_store = StateStore(spark, store.folder)
    with store.commit("mine"):
        pass
    with pytest.raises(FileExistsError), concurrent_store.commit("theirs"):
        pass
    assert concurrent_store.deliveries == ["mine"]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY) in file for file in files
    )


def test_materialized_deletes_temp_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        temp_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert temp_dir.parent.exists() and not temp_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_compaction_rewrites_only_small_files_in_fragmented_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(state_tables, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(store, "counters", COUNTERS_SCHEMA, ["key"])
    with store.commit("bulk"):
        table.upsert(spark.range(50_000).selectExpr("string(id) AS key", "id AS hits"))
    base_parts = store.parts("counters")
    with store.commit("deletion"):
        table.upsert(
            make_df(spark, COUNTERS_SCHEMA, []),
            delete=make_df(spark, "key string", [("7",)]),
        )
    for batch_id in "abc":
        with store.commit(batch_id):
            table.merge(make_df(spark, COUNTERS_SCHEMA, [("7", 1), ("8", 0)]))
    assert store.parts("counters")[:-2] == base_parts
    assert dict(collect_rows(table.read().filter("key IN ('7', '8')"))) == {
        "7": 3,
        "8": 8,
    }


def test_lookups_return_same_rows_when_batch_exceeds_broadcast_limit(
    spark, store, monkeypatch
):
    monkeypatch.setattr(state_tables, "MAX_BROADCAST_ROWS", 0)
    log = AppendOnlyTable(store, "ticks", TIMESTAMPED_SCHEMA, "at")
    table = KeyedTable(store, "counters", COUNTERS_SCHEMA, ["key"])
    for ids in ([1, 2], [2, 3]):
        with store.commit():
            inserted_df = log.admit(
                make_df(spark, TIMESTAMPED_SCHEMA, [(row_id, at()) for row_id in ids]),
                "id",
            )
            table.merge(inserted_df.selectExpr("'all' AS key", "id AS hits"))
    assert collect_rows(table.read()) == [("all", 6)]
