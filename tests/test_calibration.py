"""Tests that A/A splits follow the assignment rule with minimal string processing per hash."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from liftframe.operators.inference import queries, randomization
from liftframe.operators.model.assignment import assign_bucket
from liftframe.sources.schemas import EVENTS, USERS
from tests.building import at, make_df
from tests.comparing import get_physical_plan, collect_rows

USER_IDS = ["u1", "U1", "", " ", "a:b", "ü", "用户", "long" * 50]


def bucket(experiment_id, user_id):
    return (
        int(hashlib.md5(f"{experiment_id}:{user_id}".encode()).hexdigest()[:8], 16)
        % 10_000
    )


def test_bucket_uses_md5_prefix_and_is_null_when_either_id_is_null(spark):
    id_pairs = [*(("é", user_id) for user_id in USER_IDS), ("é", None), (None, "u1")]
    df = make_df(spark, "experiment_id string, user_id string", id_pairs)
    actual = df.select(
        assign_bucket(F.col("experiment_id"), F.col("user_id"))
    ).collect()
    assert [row[0] for row in actual] == [
        *(bucket("é", user_id) for user_id in USER_IDS),
        None,
        None,
    ]


def test_every_split_counts_each_known_active_user_once(spark):
    buyer_ids = USER_IDS[::3]
    known_user_ids = [*USER_IDS, *USER_IDS, None, "inactive"]
    actions = [(user_id, None) for user_id in USER_IDS]
    actions += [(user_id, "purchase") for user_id in (*buyer_ids, None, "unknown")]
    users_df = make_df(
        spark, USERS, [(user_id, at(), None, None, None) for user_id in known_user_ids]
    )
    event_rows = [
        (n, user_id, "s", name, at(), at()) for n, (user_id, name) in enumerate(actions)
    ]
    events_df = make_df(spark, EVENTS, event_rows * 2)

    def count_per_arm(split_no, user_ids):
        control_count = sum(
            bucket(f"aa_{split_no}", user_id) < 5_000 for user_id in user_ids
        )
        return control_count, len(user_ids) - control_count

    actual = sorted(
        row[:5]
        for row in collect_rows(randomization.aa_calibration(users_df, events_df))
    )
    assert actual == [
        (n, *count_per_arm(n, USER_IDS), *count_per_arm(n, buyer_ids))
        for n in range(1, 101)
    ]
    assert randomization.aa_calibration(users_df, events_df.limit(0)).isEmpty()


def test_plan_avoids_per_user_string_casts_and_slices_md5_as_binary(spark, odd_dir):
    plan = get_physical_plan(queries.aa_calibration(spark, odd_dir))
    assert not re.search(r"cast\(\w+#\d+ as string\)", plan)
    assert plan.count("md5(") == plan.count("substring(cast(md5(") == 1
