"""Test the outcome model and its summaries against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from liftframe import Design, Shop
from liftframe.operators.model import assignment, outcomes, queries, summaries
from liftframe.sources.schemas import ASSIGNMENTS, EVENTS, ORDERS, USERS
from tests.building import at, make_df, write_shop_tables
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def six_users(tmp_path_factory):
    """Write a six-user dataset with every row duplicated.

    u3 has no events, u4 has a purchase event but no order, u5 has an order but no purchase
    event, and u6 is unassigned.
    """
    events_by_user = {
        "u1": [
            "session_start",
            "product_view",
            "product_view",
            "add_to_cart",
            *["purchase"] * 2,
        ],
        "u2": ["session_start"],
        "u4": ["purchase"],
        "u5": ["error"],
        "u6": ["session_start"],
    }
    events = [(user, name) for user in events_by_user for name in events_by_user[user]]
    assignments = [
        ("u1", "control", "2026-01-05T10:00:00+00:00"),
        ("u2", "control", "2026-01-05T23:30:00-05:00"),
        ("u3", "control", "2026-01-05T11:00:00+00:00"),
        ("u4", "treatment", "2026-01-05T12:00:00+00:00"),
        ("u5", "treatment", "2026-01-06T09:00:00+00:00"),
    ]
    orders = [("o1", "u1", "20.00"), ("o2", "u1", "30.50"), ("o3", "u5", "10.00")]
    tables = {
        USERS: [(f"u{i}", at(), "organic", "mobile", "US") for i in range(1, 7)],
        ASSIGNMENTS: [
            (user, "x", arm, datetime.fromisoformat(ts))
            for user, arm, ts in assignments
        ],
        EVENTS: [
            (i, user, "s", name, at(), at()) for i, (user, name) in enumerate(events)
        ],
        ORDERS: [
            (order, user, at(), Decimal(amount)) for order, user, amount in orders
        ],
    }
    duplicated_tables = {table: rows * 2 for table, rows in tables.items()}
    return write_shop_tables(tmp_path_factory.mktemp("six_users"), duplicated_tables)


def test_one_outcome_row_per_active_assigned_user(spark, six_users):
    funnel_df = queries.user_funnel(spark, six_users)
    assert sorted(
        collect_rows(funnel_df.select("user_id", *funnel_df.columns[-5:]))
    ) == [
        ("u1", 1, 1, 1, 1, 50.5),
        ("u2", 1, 0, 0, 0, 0.0),
        ("u4", 0, 0, 0, 1, 0.0),
        ("u5", 0, 0, 0, 0, 10.0),
    ]


def test_funnel_rates_are_null_after_empty_stage(spark, six_users):
    assert collect_rows(queries.funnel_summary(spark, six_users)) == [
        ("x", "control", 2, 1, 1, 1, 50.0, 100.0, 100.0),
        ("x", "treatment", 2, 0, 0, 1, 0.0, None, None),
    ]


def test_average_order_value_is_per_buyer(spark, six_users):
    assert collect_rows(queries.experiment_summary(spark, six_users)) == [
        ("x", "control", 2, 1, 0.5, 50.5, 25.25, 50.5),
        ("x", "treatment", 2, 1, 0.5, 10.0, 5.0, 10.0),
    ]


def test_daily_results_group_by_utc_assignment_date(spark, six_users):
    assert collect_rows(queries.daily_experiment_results(spark, six_users)) == [
        ("x", date(2026, 1, 5), "control", 1, 1, 100.0, 50.5),
        ("x", date(2026, 1, 5), "treatment", 1, 1, 100.0, 0.0),
        ("x", date(2026, 1, 6), "control", 1, 0, 0.0, 0.0),
        ("x", date(2026, 1, 6), "treatment", 1, 0, 0.0, 10.0),
    ]


def test_inactive_users_can_be_included_in_denominator(spark, six_users):
    shop = Shop(spark, six_users)
    flags_df = outcomes.event_flags(shop.events)
    units_df = outcomes.build_units(
        shop.users, shop.assignments, flags_df, include_inactive=True
    )
    control_row = min(collect_rows(summaries.funnel_summary(units_df)))
    assert control_row == ("x", "control", 3, 1, 1, 1, 33.33, 100.0, 100.0)


def test_funnel_steps_are_configurable(spark, six_users):
    flags_df = outcomes.event_flags(Shop(spark, six_users).events, {"failed": "error"})
    assert collect_rows(flags_df.filter("failed = 1")) == [("u5", 1)]


@pytest.mark.parametrize("name", summaries.SUMMARY_BUILDERS)
def test_summaries_are_sorted_by_key_with_nulls_first(spark, odd_dir, name):
    summary_df = getattr(queries, name)(spark, odd_dir)
    keys = [
        row[: summary_df.columns.index("variant") + 1]
        for row in collect_rows(summary_df)
    ]
    assert keys == sorted(
        keys, key=lambda key: [(value is not None, value) for value in key]
    )


@pytest.mark.parametrize("summary", summaries.SUMMARY_BUILDERS.values())
def test_pre_aggregated_summaries_match_unit_level_summaries(spark, odd_dir, summary):
    units_df = Shop(spark, odd_dir).units_with_revenue
    assert_same_rows(
        collect_rows(summary(summaries.summary_totals(units_df))),
        collect_rows(summary(units_df)),
    )


def test_keeps_earliest_assignment_and_breaks_ties_to_control(spark):
    rows = [
        ("tied", "x", "treatment", at()),
        ("tied", "x", "control", at()),
        ("moved", "x", "control", at(days=1)),
        ("moved", "x", "treatment", at()),
        ("moved", "x", "holdout", at(days=-1)),
        ("undated", "x", "control", None),
    ]
    members_df = assignment.members(make_df(spark, ASSIGNMENTS, rows)).select(
        "user_id", "variant"
    )
    assert dict(collect_rows(members_df)) == {"tied": "control", "moved": "treatment"}


def test_increasing_treatment_share_keeps_existing_treatment_users(spark, sample_dir):
    users_df = Shop(spark, sample_dir).users

    def get_treated_users(share):
        assigned_df = assignment.assign_variants(
            users_df, "ramp", Design(treatment_share=share)
        )
        return set(
            collect_rows(
                assigned_df.filter(F.col("variant") == "treatment").select("user_id")
            )
        )

    before_ramp = get_treated_users(0.1)
    after_ramp = get_treated_users(0.5)
    assert before_ramp < after_ramp
    assert len(before_ramp) / len(after_ramp) == pytest.approx(0.2, abs=0.02)
