"""Test each query against its reference SQL."""

from __future__ import annotations

import re
from functools import partial

import pytest

from liftframe.catalog import get_all_queries, has_sql
from liftframe.sources.workspace import run_concurrently
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]

# One query for each code path that handles hot keys separately.
SKEW_AWARE_QUERIES = [
    "user_funnel",
    "population_attrition",
    "purchase_order_reconciliation",
    "event_delay_audit",
    "sample_ratio_mismatch",
    "exposed_lift",
    "cuped_revenue_lift",
    "refund_guardrail",
    "bot_users",
    "ordered_funnel",
    "session_funnel",
    "top_session_paths",
    "linked_accounts",
    "load_raw_files",
    "stream_cart_abandonment",
    "stream_exposure_orders",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    def check_query(data_dir):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        assert_matches_sql(result_df, name, data_dir)

    run_concurrently(
        spark,
        *[
            partial(check_query, data_dir)
            for data_dir in (sample_dir, odd_dir, empty_dir)
        ],
    )


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_hot_key_splitting_preserves_results(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
