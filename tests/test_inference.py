"""Test ship decisions on known counts, and statistics without reference SQL against Python."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from liftframe import Design
from liftframe.catalog import render_sql
from liftframe.design import ARMS
from liftframe.errors import UndecidableError
from liftframe.operators.inference import (
    bayesian,
    decision,
    multiplicity,
    queries,
    segments,
)
from liftframe.sources.schemas import ASSIGNMENTS, EVENTS, PLANS, USERS
from tests.building import add_parquet_file, at, make_df, write_shop_tables
from tests.comparing import assert_same_rows, query_records, collect_rows

COUNTS_SCHEMA = """
    experiment_id string, control_conversions long, control_users long,
    treatment_conversions long, treatment_users long
"""
CASES = [
    ("winner", 1069, 5989, 1321, 6011),
    ("underpowered", 100, 1000, 140, 1000),
    ("imbalanced", 720, 4000, 1320, 6000),
    ("flat", 900, 5000, 910, 5000),
    ("harmful", 1321, 6011, 1069, 5989),
    ("equal", 100, 1000, 100, 1000),
    ("zero baseline", 0, 1000, 10, 1000),
    ("no headroom", 975, 1000, 990, 1000),
    ("saturated", 1000, 1000, 1000, 1000),
    ("empty arm", 0, 0, 10, 100),
    ("huge", 18 * 10**9, 10**11, 19 * 10**9, 10**11),
]


def compute_decisions(spark, design=Design()):
    decisions_df = decision.add_ship_decision(
        make_df(spark, COUNTS_SCHEMA, CASES), design
    )
    return {row.experiment_id: row for row in decisions_df.collect()}


@pytest.fixture(scope="module")
def decisions(spark):
    return compute_decisions(spark)


def test_winning_treatment_statistics(decisions):
    expected = {
        "absolute_lift": 0.04126986093481036,
        "relative_lift": 0.2312115969490919,
        "z_score": 5.659961860274877,
        "p_value": 1.5140664018031848e-08,
        "ci_low": 0.02699956622278757,
        "ci_high": 0.05554015564683315,
        "srm_chi_square": 0.04033333333333333,
        "srm_p_value": 0.8408302496157976,
        "required_users_per_variant": 3880,
    }
    actual = {name: decisions["winner"][name] for name in expected}
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)


@pytest.mark.parametrize(
    ("case", "failing"),
    [
        ("winner", []),
        ("huge", []),
        ("underpowered", ["adequately_powered"]),
        ("imbalanced", ["srm_passed"]),
        ("flat", ["significant"]),
        ("harmful", ["absolute_lift"]),
    ],
)
def test_any_failed_check_blocks_shipping(decisions, case, failing):
    row = decisions[case]
    checks = ("significant", "srm_passed", "adequately_powered", "absolute_lift")
    assert [check for check in checks if not row[check] > 0] == failing
    assert row.recommendation == (decision.HOLD if failing else decision.SHIP)


def test_swapping_arms_negates_z_score_and_preserves_p_value(decisions):
    assert decisions["harmful"].z_score == -decisions["winner"].z_score
    assert decisions["harmful"].p_value == decisions["winner"].p_value


@pytest.mark.parametrize("case", ["equal", "saturated"])
def test_identical_arms_are_not_significant(decisions, case):
    row = decisions[case]
    assert (row.z_score, row.p_value, row.srm_p_value, row.significant) == (
        0,
        1,
        1,
        False,
    )


@pytest.mark.parametrize(
    "case", ["zero baseline", "no headroom", "saturated", "empty arm"]
)
def test_undefined_sample_size_is_reported_and_blocks_shipping(decisions, case):
    row = decisions[case]
    assert row.status == ("missing_arm" if case == "empty arm" else "invalid_baseline")
    assert (row.required_users_per_variant, row.adequately_powered) == (None, False)
    assert row.recommendation == decision.HOLD


def test_design_parameters_change_decision_thresholds(spark):
    assert (
        compute_decisions(spark, Design(mde=0.05))["underpowered"].recommendation
        == decision.SHIP
    )
    assert (
        compute_decisions(spark, Design(treatment_share=0.6))[
            "imbalanced"
        ].recommendation
        == decision.SHIP
    )
    assert (
        compute_decisions(spark, Design(baseline=0.18))[
            "equal"
        ].required_users_per_variant
        == 3904
    )
    assert not compute_decisions(spark, Design(alpha=0.001))["underpowered"].significant


def test_design_rejects_invalid_parameters():
    with pytest.raises(ValueError, match="power"):
        Design(power=1.0)


def test_strict_mode_error_lists_undecidable_experiments(spark, odd_dir):
    with pytest.raises(
        UndecidableError, match=r"all_buy \(invalid_baseline\).*one_arm"
    ):
        queries.analyze_experiments(spark, odd_dir, strict=True)
    decision.require_decidable(
        decision.add_ship_decision(make_df(spark, COUNTS_SCHEMA, CASES[:6]))
    )


def test_planned_design_decisions_match_python_reference(spark, data_dir):
    def compute_expected(row):
        def get_setting(name, default):
            return row[name] if row[name] is not None and 0 < row[name] < 1 else default

        nc, nt, xc, xt = (row[name] for name in decision.COUNT_COLUMNS)
        share = get_setting("treatment_share", 0.5)
        alpha = get_setting("alpha", 0.05)
        baseline = get_setting("planned_baseline", xc / nc)
        mde = get_setting("planned_mde", 0.025)
        n = nc + nt
        lift = xt / nt - xc / nc
        normal = NormalDist()
        marginal_product = nc * nt * (xc + xt) * (n - xc - xt)
        significant = (
            n * (xt * nc - xc * nt) ** 2
            > marginal_product * normal.inv_cdf(alpha / 2) ** 2
        )
        srm_dist = NormalDist(n * share, math.sqrt(n * share * (1 - share)))
        srm_passed = 0.005 <= srm_dist.cdf(nt) <= 0.995
        required_users = None
        if baseline > 0 and baseline + mde < 1:
            rates = np.array(
                [[baseline + mde / 2, baseline + mde / 2], [baseline, baseline + mde]]
            )
            quantiles = [
                -normal.inv_cdf(alpha / 2),
                normal.inv_cdf(get_setting("planned_power", 0.8)),
            ]
            required_users = math.ceil(
                (np.sqrt((rates - rates**2).sum(axis=1)) @ quantiles / mde) ** 2
            )
        powered = required_users is not None and min(nc, nt) >= required_users
        ship = significant and srm_passed and powered and lift > 0
        return (
            row["experiment_id"],
            lift,
            significant,
            srm_passed,
            required_users,
            powered,
            ship,
        )

    experiments = query_records(
        data_dir,
        f"""FROM ({render_sql("pair_arms")}) LEFT JOIN experiment_plans USING (experiment_id)
        WHERE least(control_users, treatment_users) > 0""",
    )
    actual = collect_rows(queries.planned_design_decision(spark, data_dir))
    assert_same_rows(actual, map(compute_expected, experiments))


def test_posterior_integrals_match_monte_carlo_for_any_arm_size(spark):
    edge_cases = [
        ("one each", 0, 1, 1, 1),
        ("none", 0, 3, 0, 3),
        ("skewed", 0, 400, 25, 10**5),
    ]
    cases = {case[0]: case[1:] for case in CASES + edge_cases if case[2]}
    rows = bayesian.bayesian_conversion(
        make_df(spark, COUNTS_SCHEMA, CASES + edge_cases)
    ).collect()
    assert {row.experiment_id for row in rows} == set(cases)
    rng = np.random.default_rng(0)
    for row in rows:
        xc, nc, xt, nt = cases[row.experiment_id]
        lift = rng.beta(xt + 1, nt - xt + 1, 10**6) - rng.beta(
            xc + 1, nc - xc + 1, 10**6
        )
        assert (row.control_mean, row.treatment_mean) == (
            (xc + 1) / (nc + 2),
            (xt + 1) / (nt + 2),
        )
        assert row.prob_treatment_better == pytest.approx(np.mean(lift > 0), abs=0.004)
        assert row.expected_loss == pytest.approx(
            np.maximum(-lift, 0).mean(), abs=lift.std() / 100
        )


def test_opposite_lift_on_one_device_is_inconsistent_but_not_heterogeneous(spark):
    schema = "experiment_id string, device string, variant string, users long, purchased long"
    rows = [
        ("x", "desktop", "control", 1948, 378),
        ("x", "desktop", "treatment", 1942, 429),
        ("x", "mobile", "control", 3666, 611),
        ("x", "mobile", "treatment", 3707, 818),
        ("x", "tablet", "control", 375, 80),
        ("x", "tablet", "treatment", 362, 74),
    ]
    consistency = segments.effect_consistency(
        make_df(spark, schema, rows), ["device"]
    ).first()
    assert (consistency.segments, consistency.agreeing, consistency.consistent) == (
        3,
        2,
        False,
    )
    assert consistency.overall_lift == pytest.approx(0.04126986093481036)
    heterogeneity = segments.effect_heterogeneity(
        make_df(spark, schema, rows), ["device"]
    ).first()
    assert heterogeneity.p_value == pytest.approx(
        math.exp(-heterogeneity.q_statistic / 2)
    )
    assert not heterogeneity.heterogeneous


def test_tied_p_values_get_equal_adjustments(spark):
    p_values_df = make_df(
        spark, "id string, p_value double", zip("abcd", [0.01, 0.01, 0.04, 0.6])
    )
    assert_same_rows(
        collect_rows(multiplicity.adjust_p_values(p_values_df)),
        [
            ("a", 0.01, 0.02, 0.04, True),
            ("b", 0.01, 0.02, 0.04, True),
            ("c", 0.04, 0.04 * 4 / 3, 0.08, False),
            ("d", 0.6, 0.6, 0.6, False),
        ],
    )


def test_aa_splits_produce_standard_normal_z_scores(spark, sample_dir):
    z_scores = [
        row.z_score for row in queries.aa_calibration(spark, sample_dir).collect()
    ]
    assert abs(np.mean(z_scores)) < 0.3
    assert 0.8 < np.std(z_scores) < 1.2


def test_heterogeneity_flags_zero_conversion_segment_and_counts_skipped_segments(spark):
    schema = "experiment_id string, device string, variant string, users long, purchased long"
    rows = [
        (
            "broken",
            device,
            arm,
            5_000,
            0 if (device, arm) == ("tablet", "treatment") else 1_000,
        )
        for device in ("desktop", "mobile", "tablet")
        for arm in ARMS
    ]
    rows += [("thin", "mobile", arm, 3, 0) for arm in ARMS] + [
        ("thin", None, "control", 9, 1)
    ]
    result_df = segments.effect_heterogeneity(make_df(spark, schema, rows), ["device"])
    broken, sparse = sorted(result_df.collect())
    assert (broken.segments, broken.skipped_segments, broken.heterogeneous) == (
        3,
        0,
        True,
    )
    # Two lifts of 0 with variance 0.32 / 5000 and one of -0.2 with half that variance pool to -0.1.
    assert broken.q_statistic == pytest.approx(625, rel=0.01)
    assert sparse[2:] == (1, 1, None, None, None, None)


def test_forecast_uses_each_plan_and_ignores_data_after_as_of_date(spark, tmp_path):
    users = [(f"u{n}", ARMS[n % 2], at(days=n // 20)) for n in range(280)]
    events = [
        (n, user, "s", "purchase" if n % 10 < 2 else "search", time, time)
        for n, (user, _, time) in enumerate(users)
    ]
    plans = [
        ("met", 0.2, 0.2, None),
        ("strict", 0.18, 0.025, None),
        ("weak", None, 0.1, 0.5),
    ]
    tables = {
        USERS: [(user, at(), None, None, None) for user, _, _ in users],
        ASSIGNMENTS: [
            (user, plan[0], arm, time) for user, arm, time in users for plan in plans
        ],
        EVENTS: events,
        PLANS: [
            (name, None, None, None, baseline, mde, None, power, "")
            for name, baseline, mde, power in plans
        ],
    }
    source = write_shop_tables(tmp_path, tables)
    as_of = at(days=14)
    # Each arm has 140 users and enrols 10 per day, with a 20% conversion rate.
    expected = [("met", 82, 0), ("strict", 3_904, 377), ("weak", 145, 1)]
    expected = [(name, required, 140, 20.0, days) for name, required, days in expected]
    assert_same_rows(
        collect_rows(queries.enrolment_forecast(spark, source, as_of)), expected
    )

    timestamps = [(as_of, as_of), (at(), as_of)]
    later_events = [
        (-1 - n, f"u{2 * n}", "s", "purchase", *timestamps[n % 2]) for n in range(100)
    ]
    add_parquet_file(source, EVENTS, later_events)
    assert_same_rows(
        collect_rows(queries.enrolment_forecast(spark, source, as_of)), expected
    )


def test_only_default_interval_uses_rounded_quantile():
    assert Design().z_interval == 1.96
    assert Design(alpha=0.1).z_interval == pytest.approx(1.6448536)


@pytest.mark.parametrize(
    "chosen", [{}, {"baseline": 0.18, "mde": 0.025, "alpha": 0.05}]
)
def test_feasibility_matches_python_reference(spark, data_dir, chosen):
    def compute_expected(plan):
        def get_setting(name, default):
            value = chosen.get(name.removeprefix("planned_"), plan[name])
            return value if value is not None and 0 < value < 1 else default

        visitors = plan["visitors"]
        share = get_setting("treatment_share", 0.5)
        baseline = get_setting(
            "planned_baseline", plan["buyers"] / visitors if visitors else None
        )
        z_alpha = NormalDist().inv_cdf(1 - get_setting("alpha", 0.05) / 2)
        z_beta = NormalDist().inv_cdf(get_setting("planned_power", 0.8))

        def get_sample_size(effect):
            if not baseline or (target := baseline + effect) >= 1:
                return None
            pooled_var = (baseline + target) * (1 - (baseline + target) / 2)
            unpooled_var = baseline * (1 - baseline) + target * (1 - target)
            return math.ceil(
                (z_alpha * pooled_var**0.5 + z_beta * unpooled_var**0.5) ** 2
                / effect**2
            )

        def is_feasible(effect):
            return get_sample_size(effect) is not None and get_sample_size(
                effect
            ) <= visitors * min(share, 1 - share)

        mde = get_setting("planned_mde", 0.025)
        min_mde_bps = next(
            (k for k in range(1, 10_000) if is_feasible(k / 10_000)), None
        )
        return (
            plan["experiment_id"],
            visitors,
            plan["buyers"],
            baseline,
            get_sample_size(mde),
            is_feasible(mde),
            min_mde_bps,
        )

    traffic_sql = """
        SELECT
            p.*, count(DISTINCT user_id) AS visitors,
            count(DISTINCT user_id) FILTER (event_name = 'purchase') AS buyers
        FROM experiment_plans p
        LEFT JOIN (FROM shop_events SEMI JOIN shop_users USING (user_id))
            ON event_at >= starts_at - INTERVAL 336 HOURS AND event_at < starts_at
        GROUP BY ALL
    """
    plans = query_records(
        data_dir, f"SELECT * EXCLUDE (starts_at, ends_at) FROM ({traffic_sql})"
    )
    actual = collect_rows(queries.prelaunch_feasibility(spark, data_dir, **chosen))
    assert_same_rows(actual, map(compute_expected, plans))
