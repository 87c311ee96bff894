"""Scalability tests for query plans, skew handling and distributed algorithms."""

from __future__ import annotations

import re
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from liftframe.catalog import get_all_queries
from liftframe.operators.audiences.linking import connected_components
from liftframe.operators.groups import SaltedGroups
from liftframe.operators.ranks import with_ranks
from liftframe.operators.skew import HotKeys
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

QUERIES = get_all_queries()


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled to mimic large-table shuffle joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_salted_join_spreads_hot_key_across_partitions(shuffling):
    skewed_df = shuffling.range(900_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    lookup_df = shuffling.range(5_000).toDF("key")
    joined_df = HotKeys.of(skewed_df, "key").join(skewed_df, lookup_df)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 90_000


def test_salted_groups_join_aggregates_without_partition_skew(shuffling):
    skewed_df = shuffling.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    groups = SaltedGroups(skewed_df, ["key"], ["id"])
    joined_df = groups.join(groups.figures(size=F.count("*")))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    _, partition_sizes, max_group_sizes = zip(*partition_stats)
    assert (sum(partition_sizes), max(max_group_sizes)) == (90_000, 30_000)
    assert max(partition_sizes) < 6_000


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    keys = ["hot"] * 50 + [None] * 30 + ["unmatched"] * 20 + ["cold"]
    left_df = make_df(spark, "id long, key string", enumerate(keys))
    right_df = make_df(
        spark, "key string, n int", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )
    hot_keys = HotKeys.of(left_df, "key")
    assert sum(map(len, hot_keys.hashes.values())) == 3
    assert_same_rows(
        collect_rows(hot_keys.join(left_df, right_df, how)),
        collect_rows(left_df.join(right_df, "key", how)),
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_many_hot_keys_are_each_salted_by_row_count(spark):
    df = spark.range(50_000).selectExpr(
        "if(id < 36000, id % 3000, if(id < 49000, -1, id)) key"
    )
    hot_keys = HotKeys.of(df, "key")
    assert df.filter(~hot_keys.is_hot & (F.col("key") < 3_000)).isEmpty()
    assert df.filter(~hot_keys.is_hot).count() > 990
    assert (sorted(hot_keys.hashes), len(hot_keys.hashes[1_024])) == ([4, 1_024], 1)


def test_model_scans_each_table_once_with_column_pruning(shuffling, sample_dir):
    plan = get_physical_plan(QUERIES["experiment_summary"](shuffling, sample_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:string,user_id:string,revenue:decimal(18,2)",
        "user_id:string",
        "user_id:string,event_name:string",
        "user_id:string,experiment_id:string,variant:string,assigned_at:timestamp",
    ]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("select_arm", "EqualTo(variant,treatment)"),
        ("attributed_conversion", "EqualTo(event_name,purchase)"),
        ("pair_arms", "In(variant, [control,treatment])"),
    ],
)
def test_predicates_are_pushed_down_to_scan(shuffling, sample_dir, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](shuffling, sample_dir))


def test_bucketed_ranks_match_full_sort(spark):
    rng = Random(0)
    rows = [
        (group, value, rng.randint(1, 5))
        for group in ("a", None)
        for value in {0, *(rng.randint(-3_000, 3_000) for _ in range(300))}
    ]
    expected = [
        (
            *row,
            sum(
                weight
                for group, value, weight in rows
                if group == row[0] and value < row[1]
            ),
            sum(weight for group, _, weight in rows if group == row[0]),
        )
        for row in rows
    ]
    histogram_df = make_df(spark, "name string, value long, weight long", rows)
    assert_same_rows(
        collect_rows(with_ranks(histogram_df, ["name"], "value", "weight")), expected
    )


def test_connected_components_handles_long_chains_and_stars(spark):
    shuffled_nodes = Random(0).sample(range(1_000, 1_300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_nodes),
        *((2_300, n) for n in range(2_000, 2_300)),
    ]
    edges_df = make_df(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = {(node, node // 1_000 * 1_000) for edge in edges for node in edge}
    assert_same_rows(collect_rows(connected_components(edges_df)), expected)
