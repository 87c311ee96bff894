"""Tests comparing column expressions and numeric routines with Python reference implementations."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftframe.functions import clock, display, distributions, numerics
from tests.building import at, make_df


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_normal_tail_probabilities_are_precise_for_large_z_scores(spark):
    z_scores = [step / 20 for step in range(-740, 741)]
    rows = list(zip(z_scores))
    p_values = evaluate(spark, "z double", rows, distributions.two_sided_p_value("z"))
    cdf_values = evaluate(spark, "z double", rows, distributions.normal_cdf("z"))
    np.testing.assert_allclose(
        p_values, [math.erfc(abs(z) / 2**0.5) for z in z_scores], rtol=1e-12
    )
    np.testing.assert_allclose(
        cdf_values, [math.erfc(-z / 2**0.5) / 2 for z in z_scores], rtol=1e-12
    )


def test_two_sided_p_value_handles_zero_extreme_and_null_inputs(spark):
    rows = [(0.0,), (1e6,), (None,)]
    assert evaluate(spark, "z double", rows, distributions.two_sided_p_value("z")) == [
        1.0,
        0.0,
        None,
    ]


def test_normal_quantile_matches_inverse_cdf(spark):
    probabilities = [1e-200, 1e-9, 0.005, 0.2, 0.4999, 0.5, 0.8, 0.975, 1 - 1e-12]
    actual = evaluate(
        spark, "p double", zip(probabilities), distributions.normal_quantile("p")
    )
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], abs=1e-13
    )


@pytest.mark.parametrize("degrees", [1, 2, 3, 12, 13, 2_000, 2_001])
def test_chi_square_p_value_matches_numerical_integration(spark, degrees):
    def integrate_upper_tail(statistic):
        x = np.linspace(statistic, statistic + 100 + degrees, 400_001)
        half_dof = degrees / 2
        return np.trapezoid(
            np.exp((half_dof - 1) * np.log(x / 2) - x / 2 - math.lgamma(half_dof)) / 2,
            x,
        )

    statistics = [degrees * factor for factor in (0.9, 1.0, 1.2)]
    expression = distributions.chi_square_p_value("x", F.lit(degrees))
    actual = evaluate(spark, "x double", zip([0.0, *statistics]), expression)
    assert actual == pytest.approx(
        [1.0, *map(integrate_upper_tail, statistics)], rel=1e-6
    )


def test_decimal_ratio_rounds_half_away_from_zero_without_float_error(spark):
    rows = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("-0.01"), 3),
        (Decimal(1), 0),
    ]
    rows.append((Decimal("5000000.00"), 10**9 + 1))
    expression = display.format_currency(display.decimal_ratio("amount", "count"))
    actual = evaluate(spark, "amount decimal(18,2), count long", rows, expression)
    assert actual == ["$1.01", "$-1.01", "$0.00", None, "$0.00"]


def test_whole_dollars_round_half_toward_positive_infinity(spark):
    rows = zip(map(Decimal, ["1234.50", "-1234.50", "-0.50", "-0.51"]))
    actual = evaluate(
        spark, "amount decimal(18,2)", rows, display.format_whole_dollars("amount")
    )
    assert actual == ["$1,235", "$-1,234", "$0", "$-1"]


def test_only_the_first_character_is_capitalized(spark):
    rows = zip(["paid search", "éCLAIR", " x", "", None])
    actual = evaluate(spark, "text string", rows, display.capitalize_first("text"))
    assert actual == ["Paid search", "ÉCLAIR", " x", "", None]


def test_to_utc_date_handles_midnight_and_pre_epoch_timestamps(spark):
    rows = zip(
        [at(), at(microseconds=-1), datetime(1969, 12, 31, 23, tzinfo=timezone.utc)]
    )
    actual = evaluate(spark, "t timestamp", rows, clock.to_utc_date("t"))
    assert actual == [date(2025, 3, 3), date(2025, 3, 2), date(1969, 12, 31)]


def test_week_is_168_hours_across_dst_transition(spark):
    boundaries = [
        at(microseconds=-1),
        at(),
        at(hours=168, microseconds=-1),
        at(hours=168),
    ]
    weeks = clock.periods_between(F.lit(at()), "t", clock.WEEK)
    assert evaluate(spark, "t timestamp", zip(boundaries), weeks) == [-1, 0, 0, 1]


@pytest.mark.parametrize("size", [3, 10**9])
def test_logistic_regression_converges_with_perfectly_separated_groups(size):
    rng = np.random.default_rng(0)
    codes = numerics.encode_factor_levels(
        [np.zeros(300), rng.integers(4, size=300), np.arange(300) // 2]
    )
    trials = rng.integers(1, size, 300)
    successes = rng.binomial(trials, np.choose(codes[1] % 4, [0, 0.01, 0.5, 1]))
    coefficients = numerics.fit_logistic_regression(
        codes, np.ones(codes.shape), trials, successes
    )

    design_matrix = np.eye(len(coefficients))[codes].sum(axis=0)
    probs = numerics.sigmoid(design_matrix @ coefficients)
    gradient = design_matrix.T @ (trials * probs - successes) + coefficients
    hessian = design_matrix.T * (trials * probs * (1 - probs)) @ design_matrix + np.eye(
        len(coefficients)
    )
    assert np.abs(design_matrix @ np.linalg.solve(hessian, gradient)).max() < 1e-6


def test_absorption_probabilities_are_exact_for_slowly_absorbing_markov_chain():
    transitions = [
        ("a", "b", 10**15),
        ("b", "a", 10**15),
        ("a", "goal", 1),
        ("b", None, 3),
    ]
    transitions += [("c", "c", 5), ("c", None, 1)]
    probabilities = numerics.compute_absorption_probabilities(transitions, "goal")
    assert probabilities == {
        "a": pytest.approx(0.25),
        "b": pytest.approx(0.25),
        "c": 0.0,
    }
