"""Tests for the dashboard tables, using one experiment with known metrics."""

from __future__ import annotations

from decimal import Decimal

import pytest

from liftframe.operators.inference import decision
from liftframe.operators.model import summaries
from liftframe.operators.reporting import funnels, panels, queries
from tests.building import make_df
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def totals(spark):
    schema = """
        experiment_id string, variant string, users long,
        viewed_product long, added_to_cart long, purchased long, revenue decimal(18,2)
    """
    rows = [
        ("x", "control", 5989, 4895, 1895, 1069, Decimal("54307.40")),
        ("x", "treatment", 6011, 4975, 2075, 1321, Decimal("66931.54")),
    ]
    return make_df(spark, schema, rows)


def test_headline_kpis(totals):
    row = panels.headline_kpis(totals).first()
    assert (row.total_users, row.smaller_arm_users, row.revenue_impact) == (
        12000,
        5989,
        12624.14,
    )


def test_scorecard_formatting(totals):
    assert sorted(row[2:] for row in collect_rows(panels.scorecard(totals))) == [
        ("Control", "5,989", "1,069", "17.85%", "$54,307", "$9.07", "$50.80"),
        ("Treatment", "6,011", "1,321", "21.98%", "$66,932", "$11.13", "$50.67"),
    ]


def test_evidence_text_is_null_for_undefined_statistics(spark, totals):
    experiments_df = make_df(spark, "experiment_id string", [("x",), ("y",)])
    evidence_df = panels.statistical_evidence(
        decision.analyze_experiments(totals, experiments_df)
    )
    assert sorted(collect_rows(evidence_df)) == [
        ("x", decision.SHIP, "23.1%", "1.51e-8", "2.70% – 5.55%", "3,880", "5,989"),
        ("y", decision.HOLD, None, None, None, None, "0"),
    ]


def test_step_lift_equals_difference_of_published_rates(totals):
    lifts_df = funnels.funnel_step_lift(summaries.funnel_summary(totals))
    assert sorted(collect_rows(lifts_df)) == [
        ("x", "cart_to_purchase", 56.41, 63.66, 7.25),
        ("x", "session_to_view", 81.73, 82.76, 1.03),
        ("x", "view_to_cart", 38.71, 41.71, 3.0),
    ]


def test_largest_funnel_drop_is_view_to_cart_in_both_arms(totals):
    drops_df = funnels.largest_funnel_drop(summaries.funnel_summary(totals))
    assert [row.step for row in drops_df.collect()] == ["view_to_cart"] * 2


def test_daily_trend_is_sorted_by_experiment_and_date(spark, odd_dir):
    sort_keys = [row[:2] for row in collect_rows(queries.daily_trend(spark, odd_dir))]
    assert sort_keys == sorted(sort_keys)
