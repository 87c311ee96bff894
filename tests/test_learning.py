"""Test ML models against a dense reference fit, held-out users and synthetic treatment effects."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from liftframe import Shop
from liftframe.catalog import render_sql
from liftframe.operators.learning import (
    classifiers,
    clusters,
    effects,
    features,
    queries,
    rules,
)
from liftframe.sources.schemas import BOT_LABELS, ORDERS, PAGE_LOADS
from tests.building import at, make_df
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank()[labels]
    positives = labels.sum()
    return (ranks.mean() - (positives + 1) / 2) / (len(labels) - positives)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic members with 30% baseline conversion and lift of +20 pp (tablet), -15 pp (DE)."""
    rng, size = np.random.default_rng(0), 20_000
    choices = {
        "variant": ["control", "treatment"],
        **dict.fromkeys(features.MEMBER_FEATURES, ["a", "b", None]),
        "device": ["mobile", "desktop", "tablet"],
        "country": ["US", "DE", "NA"],
    }
    members = pd.DataFrame(
        {name: rng.choice(values, size) for name, values in choices.items()}
    )
    effect = 0.2 * (members.device == "tablet") - 0.15 * (members.country == "DE")
    members["converted"] = rng.random(size) < 0.3 + effect * (
        members.variant == "treatment"
    )
    members = members.assign(
        experiment_id="x", user_id=members.index.astype(str), effect=effect
    )
    return spark.createDataFrame(members).withColumn("assigned_at", F.lit(at()))


def test_odds_ratios_match_dense_unit_level_fit(spark, data_dir):
    def fit_logistic(experiment_id, units):
        covariates = units[["device", "acquisition_channel", "country"]]
        treated = units["t"].to_numpy(float)
        dummies = pd.get_dummies(covariates, dummy_na=True)
        design_matrix = np.column_stack([treated, np.ones(len(units)), dummies])
        weights = np.zeros(design_matrix.shape[1])
        for _ in range(25):
            probs = 1 / (1 + np.exp(-design_matrix @ weights))
            hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(
                len(weights)
            )
            weights -= np.linalg.solve(
                hessian, design_matrix.T @ (probs - units["purchased"]) + weights
            )
        control_logits = design_matrix[:, 1:] @ weights[1:]
        rates = [
            np.mean(1 / (1 + np.exp(-control_logits - shift)))
            for shift in (0, weights[0])
        ]
        return experiment_id, len(units), np.exp(weights[0]), *rates

    experiments = (
        connect_duckdb(data_dir)
        .sql(render_sql("arm_units"))
        .df()
        .groupby("experiment_id")
    )
    expected = [
        fit_logistic(name, units)
        for name, units in experiments
        if units["t"].nunique() == 2
    ]
    assert_same_rows(
        collect_rows(queries.adjusted_odds_ratio(spark, data_dir)), expected
    )


def test_propensity_is_calibrated_and_ranks_held_out_users(spark, sample_dir, tmp_path):
    sql = """
        SELECT user_id, count(DISTINCT event_id) FILTER (event_at < '2025-04-14') AS events,
            count(*) FILTER (event_name = 'purchase' AND event_at >= '2025-04-14') > 0 AS label
        FROM shop_events SEMI JOIN shop_users USING (user_id)
        WHERE event_at < '2025-04-28' GROUP BY user_id HAVING events > 0
    """
    scored = queries.purchase_propensity(spark, sample_dir, str(tmp_path)).toPandas()
    users = scored.merge(
        connect_duckdb(sample_dir).sql(sql).df(), how="outer", validate="1:1"
    )
    assert users.bought.equals(users.label)
    assert users.held_out.mean() == pytest.approx(0.25, abs=0.02)
    assert users.score.mean() == pytest.approx(users.bought.mean(), rel=0.2)

    held_out = users[users.held_out]
    auc = area_under_roc(held_out.score, held_out.bought)
    assert auc >= area_under_roc(held_out.events, held_out.bought) - 0.05
    report = spark.read.parquet(f"{tmp_path}/held_out_quality").first()
    assert (report.users, report.area_under_roc) == (
        len(held_out),
        pytest.approx(auc, abs=0.002),
    )


def test_propensity_features_do_not_leak_future_data(spark, odd_dir):
    shop, cutoff = Shop(spark, odd_dir), at(days=7)

    def collect_features(events_df, orders_df):
        features_df = features.build_purchase_features(
            shop.users, events_df, orders_df, cutoff, timedelta(14)
        )
        return collect_rows(features_df.drop("bought"))

    events_df = shop.events.where(F.col("event_at") < cutoff).distinct()
    orders_df = shop.orders.where(F.col("ordered_at") < cutoff).distinct()
    assert_same_rows(
        collect_features(shop.events, shop.orders),
        collect_features(events_df, orders_df),
    )


def test_bot_classifier_detects_held_out_bots(spark, sample_dir, tmp_path):
    sql = """
        SELECT user_id, count(DISTINCT event_id) AS events
        FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
    """
    scored = queries.bot_classifier(spark, sample_dir, str(tmp_path)).toPandas()
    users = scored.merge(
        connect_duckdb(sample_dir).sql(sql).df(), how="outer", validate="1:1"
    )
    assert users.score.between(0, 1).all()
    assert not users.held_out[users.is_bot.isna()].any()

    held_out = users[users.held_out].astype({"is_bot": bool})
    is_bot = held_out.is_bot
    assert (
        area_under_roc(held_out.score, is_bot)
        >= area_under_roc(held_out.events, is_bot) - 0.1
    )
    assert (held_out.flagged == is_bot).mean() > max(is_bot.mean(), 1 - is_bot.mean())

    shop = Shop(spark, sample_dir)
    features_df = features.build_traffic_features(shop.events, shop.read(PAGE_LOADS))
    rescored_df = classifiers.score(
        features_df, PipelineModel.load(f"{tmp_path}/model")
    )
    assert_same_rows(
        collect_rows(rescored_df.select("user_id", "score")),
        zip(users.user_id, users.score),
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    shop = Shop(spark, odd_dir)
    labels_df = shop.read(BOT_LABELS).withColumn("is_bot", features.is_held_out())
    scored_df = classifiers.bot_classifier(
        shop.events, shop.read(PAGE_LOADS), labels_df, str(tmp_path)
    )
    users = scored_df.toPandas()
    assert users.held_out.any()
    assert users.score.nunique() == 1 and not users.flagged.any()


def test_clusters_are_a_reproducible_k_means_solution(spark, data_dir, tmp_path):
    sql = f"""
        SELECT user_id, count(*) FILTER (event_name = 'session_start'),
            count(*) FILTER (event_name = 'product_view'),
            count(*) FILTER (event_name = 'add_to_cart'),
            count(*) FILTER (event_name = 'purchase'), coalesce(max(revenue), 0)
        FROM (SELECT DISTINCT * FROM shop_events SEMI JOIN shop_users USING (user_id))
        LEFT JOIN ({render_sql("user_revenue")}) USING (user_id) GROUP BY user_id
    """
    rows = collect_rows(queries.behaviour_clusters(spark, data_dir, str(tmp_path)))
    assert_same_rows(
        [row[:-1] for row in rows], connect_duckdb(data_dir).sql(sql).fetchall()
    )
    assert_same_rows(rows, collect_rows(queries.behaviour_clusters(spark, data_dir)))

    points = np.log1p(np.maximum([row[1:-1] for row in rows], 0))
    cluster_ids = np.array([row[-1] for row in rows])
    sizes = np.bincount(cluster_ids).tolist()
    assert len(sizes) == 6 and sizes == sorted(sizes, reverse=True)
    centroids = np.array([points[cluster_ids == i].mean(axis=0) for i in range(6)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == cluster_ids) >= 0.99
    saved_centroids = sorted(collect_rows(spark.read.parquet(f"{tmp_path}/centres")))
    np.testing.assert_allclose(
        saved_centroids, np.column_stack([range(6), sizes, centroids]), atol=1e-9
    )


@pytest.mark.parametrize("points", [1, 3, 6])
def test_at_most_k_distinct_points_each_get_a_cluster(spark, tmp_path, points):
    schema = ", ".join(f"{name} long" for name in clusters.FEATURE_COLUMNS)
    rows = [
        (1, 0, 0, 0, 1_000 + point)
        for point in range(points)
        for _ in range(points - point)
    ]
    clustered_df = clusters.behaviour_clusters(
        make_df(spark, schema, rows), str(tmp_path)
    )
    assert all(row.cluster_no == row.revenue - 1_000 for row in clustered_df.collect())


def test_features_are_pre_assignment_and_label_is_post_assignment(spark, odd_dir):
    sql = f"""
        SELECT experiment_id, user_id,
            count(*) FILTER (event_name = 'purchase' AND event_at >= assigned_at) > 0,
            count(*) FILTER (event_name = 'purchase' AND event_at < assigned_at) > 0,
            count(DISTINCT event_at::DATE) FILTER (event_at < assigned_at) BETWEEN 2 AND 4
        FROM ({render_sql("members")}) SEMI JOIN shop_users USING (user_id)
        LEFT JOIN shop_events USING (user_id) GROUP BY ALL
    """
    shop = Shop(spark, odd_dir)
    features_df = features.build_member_features(
        shop.users, shop.members, shop.events
    ).selectExpr(
        "experiment_id",
        "user_id",
        "converted",
        "earlier_step = 'purchase'",
        "earlier_active_days = '2 to 4'",
    )
    assert_same_rows(
        collect_rows(features_df), connect_duckdb(odd_dir).sql(sql).fetchall()
    )


def test_uplift_scores_recover_synthetic_effect(spark, planted, tmp_path):
    scored_df = effects.uplift_scores(planted, str(tmp_path))
    users = scored_df.join(planted.select("user_id", "effect"), "user_id").toPandas()
    assert len(users) == planted.count()
    assert (users.uplift - users.effect).abs().mean() < 0.04

    bands = spark.read.parquet(f"{tmp_path}/validation").orderBy("band").collect()
    assert sum(band.users for band in bands) == pytest.approx(len(users) / 4, rel=0.05)
    assert bands[0].ci_high < 0 < bands[-1].ci_low


def test_uplift_scores_are_calibrated_per_arm_and_device(spark, sample_dir):
    sql = f"""
        SELECT experiment_id, user_id, variant, device
        FROM ({render_sql("members")}) JOIN (SELECT DISTINCT * FROM shop_users) USING (user_id)
        QUALIFY count(*) FILTER (variant = 'control') OVER (PARTITION BY experiment_id)
            BETWEEN 200 AND count(*) OVER (PARTITION BY experiment_id) - 200
    """
    expected = connect_duckdb(sample_dir).sql(sql).df()
    scored = queries.uplift_scores(spark, sample_dir).toPandas()
    users = scored.merge(expected, validate="1:1")
    assert len(users) == len(scored) == len(expected)

    assigned_arm_score = users.control_score.where(
        users.variant == "control", users.treatment_score
    )
    errors = (assigned_arm_score - users.converted).groupby(
        [users.experiment_id, users.variant, users.device]
    )
    large_group_bias = errors.mean()[errors.size() >= 500]
    assert len(large_group_bias) and large_group_bias.abs().max() < 0.025


def test_synthetic_segments_are_discovered_and_confirmed(spark, planted):
    segments = rules.responsive_segments(planted, make_df(spark, ORDERS, [])).collect()
    top_rules = {row.direction: row for row in segments if row.rule_rank == 1}
    assert (
        "device = 'tablet'" in top_rules["helps"].rule and top_rules["helps"].stands_out
    )
    assert "country = 'DE'" in top_rules["harms"].rule and top_rules["harms"].stands_out
    assert (
        top_rules["helps"].held_out_lift
        > top_rules["helps"].held_out_lift_elsewhere + 0.1
    )


def test_uniform_effect_is_confirmed_without_segment_heterogeneity(spark, planted):
    threshold = F.when(F.col("variant") == "treatment", 5).otherwise(3)
    uniform_df = planted.withColumn(
        "converted", F.pmod(F.xxhash64("user_id"), F.lit(10)) < threshold
    )
    segments = rules.responsive_segments(
        uniform_df, make_df(spark, ORDERS, [])
    ).collect()
    assert [(row.confirmed, row.stands_out) for row in segments] == [(True, False)] * 3


def test_spurious_segments_are_not_confirmed(spark, planted):
    no_effect_df = planted.withColumn("converted", F.xxhash64("user_id") > 0)
    segments = rules.responsive_segments(
        no_effect_df, make_df(spark, ORDERS, [])
    ).collect()
    assert segments and not any(row.confirmed for row in segments)


@pytest.mark.parametrize(
    "query",
    [
        queries.purchase_propensity,
        queries.bot_classifier,
        queries.responsive_segment_discovery,
    ],
)
def test_models_handle_edge_case_rows(spark, odd_dir, query):
    result = query(spark, odd_dir).toPandas()
    assert result.filter(["score", "p_value"]).iloc[:, 0].between(0, 1).all()


def test_uplift_scores_capture_large_effect_on_one_device(spark, tmp_path):
    rates = {("tablet", "control"): 0.1, ("tablet", "treatment"): 0.5}
    rates |= {("mobile", "control"): 0.2, ("mobile", "treatment"): 0.2}
    rows = [
        (f"{device}-{arm}-{n}", device, arm, n % 10 < 10 * rate)
        for (device, arm), rate in rates.items()
        for n in range(1_000 if device == "tablet" else 5_000)
    ]
    members_df = make_df(
        spark, "user_id string, device string, variant string, converted boolean", rows
    )
    constant_cols = {
        name: F.lit("x")
        for name in ("experiment_id", *features.MEMBER_FEATURES)
        if name != "device"
    }
    scored_df = effects.uplift_scores(
        members_df.withColumns(constant_cols), str(tmp_path)
    )
    tablet_df = scored_df.where(F.col("user_id").startswith("tablet"))
    means = tablet_df.agg(F.avg("control_score"), F.avg("treatment_score")).first()
    assert tuple(means) == pytest.approx((0.1, 0.5), abs=0.01)
