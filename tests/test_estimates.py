"""Tests comparing sketch and resampling estimates with exact counts and a reference bootstrap."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from liftframe.catalog import render_sql
from liftframe.design import ARMS
from liftframe.operators.audiences import queries as audiences
from liftframe.operators.guardrails import queries as guardrails
from liftframe.operators.revenue import bootstrap
from liftframe.operators.revenue import queries as revenue
from tests.building import make_df
from tests.comparing import connect_duckdb, collect_rows


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT experiment_id, variant, event_at::DATE, user_id
        FROM ({render_sql("member_events")}) WHERE event_at IS NOT NULL
    """
    active_users = defaultdict(set)
    for *key, user_id in connect_duckdb(data_dir).sql(query).fetchall():
        active_users[tuple(key)].add(user_id)

    rows = collect_rows(audiences.approx_active_users(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(active_users)
    for experiment, arm, day, dau, wau in rows:
        trailing_week = [
            active_users.get((experiment, arm, day - timedelta(lag)), ())
            for lag in range(7)
        ]
        assert dau == pytest.approx(len(trailing_week[0]), rel=0.05)
        assert wau == pytest.approx(len(set().union(*trailing_week)), rel=0.05)


def test_approx_overlaps_are_within_tolerance_and_consistent(spark, data_dir):
    query = "SELECT experiment_id, list(user_id) FROM shop_assignments GROUP BY ALL"
    user_lists = connect_duckdb(data_dir).sql(query).fetchall()
    audience = {experiment: set(users) - {None} for experiment, users in user_lists}

    rows = collect_rows(audiences.approx_experiment_overlap(spark, data_dir))
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audience), 2))
    approx_sizes = {}
    for a, b, users_a, users_b, approx_union, approx_intersection in rows:
        exact_union = len(audience[a] | audience[b])
        assert (users_a, users_b) == (
            approx_sizes.setdefault(a, users_a),
            approx_sizes.setdefault(b, users_b),
        )
        assert approx_union == pytest.approx(exact_union, rel=0.04)
        assert approx_intersection == pytest.approx(
            len(audience[a] & audience[b]), abs=0.05 * exact_union
        )
        assert 0 <= approx_intersection <= min(users_a, users_b)
    assert approx_sizes == pytest.approx(
        {name: len(users) for name, users in audience.items()}, rel=0.04
    )


def test_latency_percentiles_are_within_rank_error(spark, data_dir):
    query = f"""
        SELECT experiment_id, variant, page_type, list(latency_ms)
        FROM ({render_sql("members")}) JOIN (SELECT DISTINCT * FROM page_loads) USING (user_id)
        WHERE loaded_at >= assigned_at AND latency_ms >= 0 GROUP BY ALL
    """
    latencies_by_group = {
        row[:3]: np.array(row[3])
        for row in connect_duckdb(data_dir).sql(query).fetchall()
    }

    rows = guardrails.latency_guardrail(spark, data_dir).collect()
    assert len(rows) == len(latencies_by_group)
    for row in rows:
        latencies = latencies_by_group[row[:3]]
        assert (row.loads, row.max_ms) == (len(latencies), latencies.max())
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert value in latencies
            assert np.mean(latencies < value) - 0.002 <= quantile
            assert quantile <= np.mean(latencies <= value) + 0.002


def test_bootstrap_standard_errors_approximate_analytic_values(spark, data_dir):
    query = f"""
        SELECT experiment_id, list(revenue::DOUBLE) FILTER (c), list(revenue::DOUBLE) FILTER (t)
        FROM ({render_sql("arm_units")}) GROUP BY ALL HAVING bool_or(c) AND bool_or(t)
    """
    revenue_by_experiment = {
        row[0]: row[1:] for row in connect_duckdb(data_dir).sql(query).fetchall()
    }

    rows = revenue.revenue_bootstrap(spark, data_dir).collect()
    assert len(rows) == len(revenue_by_experiment)
    for row in rows:
        control, treatment = revenue_by_experiment[row.experiment_id]
        assert (row.control_users, row.treatment_users) == (
            len(control),
            len(treatment),
        )
        assert row.difference == pytest.approx(np.mean(treatment) - np.mean(control))
        if min(len(control), len(treatment)) < 100:
            assert (row.std_error, row.ci_low, row.ci_high) == (None, None, None)
        else:
            variance = sum(np.var(arm) / len(arm) for arm in (control, treatment))
            assert row.std_error == pytest.approx(variance**0.5, rel=0.15)


def test_blockwise_bootstrap_matches_reference_and_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "AMOUNTS_PER_BLOCK", 8)
    rng = np.random.default_rng(1)
    amounts = rng.lognormal(8, 1.5, (2, 300)).astype(int) * (rng.random((2, 300)) < 0.3)
    cents_by_arm = dict(zip(ARMS, amounts))
    units_df = make_df(
        spark,
        "experiment_id string, variant string, revenue decimal(18,2)",
        [
            ("x", arm, Decimal(int(amount)) / 100)
            for arm in ARMS
            for amount in cents_by_arm[arm]
        ],
    )
    control, treatment = (
        rng.choice(cents_by_arm[arm], (20_000, 300)).mean(axis=1) for arm in ARMS
    )
    reference_diffs = (treatment - control) / 100

    row = bootstrap.revenue_bootstrap(units_df).first()
    assert row.std_error == pytest.approx(reference_diffs.std(), rel=0.1)
    assert 0.01 < np.mean(reference_diffs < row.ci_low) < 0.045
    assert 0.01 < np.mean(reference_diffs > row.ci_high) < 0.045
    assert bootstrap.revenue_bootstrap(units_df.repartition(5)).first() == row
