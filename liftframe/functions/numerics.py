"""Numerical routines that run on Spark executors over pre-aggregated data."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Serialize this module with each task, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEWTON_STEPS = 100
_TOLERANCE = 1e-9


def encode_factor_levels(factors: Sequence[Iterable[Hashable]]) -> np.ndarray:
    """Encode levels as integers that are unique across factors, returning one row per factor."""
    level_codes: dict[tuple[int, Hashable], int] = {}
    return np.array(
        [
            [
                level_codes.setdefault((factor_idx, level), len(level_codes))
                for level in levels
            ]
            for factor_idx, levels in enumerate(factors)
        ]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_two_arms(
    factors: pd.DataFrame,
    users: np.ndarray,
    conversions: np.ndarray,
    interactions: Sequence[float] = (),
) -> np.ndarray:
    """Fit a ridge logistic regression to an experiment's cells and return the fitted log-odds.

    ``factors`` has one row per cell. The counts and the result have one row per arm (control
    first) and one column per cell. The model has an intercept, a treatment effect and one
    coefficient per factor level. ``interactions``, if given, has one entry per factor and adds a
    treatment interaction for each level. Each entry is the prior standard deviation of those
    interaction coefficients relative to that of the main effects.
    """
    ones = np.ones(users.size)
    is_treated = np.repeat([0.0, 1.0], len(factors))
    factor_levels = [np.tile(factors[name].to_numpy(), 2) for name in factors]
    terms = [
        (ones, ones),
        (ones, is_treated),
        *((levels, ones) for levels in factor_levels),
    ]
    terms += [
        (levels, is_treated * prior_std)
        for levels, prior_std in zip(factor_levels, interactions)
    ]

    codes = encode_factor_levels([levels for levels, _ in terms])
    scale = np.array([weight for _, weight in terms])
    coefficients = fit_logistic_regression(
        codes, scale, users.ravel(), conversions.ravel()
    )
    return (coefficients[codes] * scale).sum(axis=0).reshape(users.shape)


def fit_logistic_regression(
    codes: np.ndarray, scale: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimize the logistic loss of grouped outcomes plus half the coefficients' squared L2 norm.

    Each group is a column of ``codes`` and ``scale``, with log-odds
    ``(coefficients[codes] * scale).sum(axis=0)``. Newton steps are solved by conjugate gradient,
    so memory is linear in the number of groups rather than quadratic in the number of levels.
    """

    def matvec(coefficients: np.ndarray) -> np.ndarray:
        return (coefficients[codes] * scale).sum(axis=0)

    def rmatvec(group_values: np.ndarray) -> np.ndarray:
        return np.bincount(codes.ravel(), (group_values * scale).ravel())

    def gradient(coefficients: np.ndarray) -> np.ndarray:
        return (
            rmatvec(trials * sigmoid(matvec(coefficients)) - successes) + coefficients
        )

    def newton_step(coefficients: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(matvec(coefficients))
        hessian_weights = trials * probabilities * (1 - probabilities)
        return _solve_conjugate_gradient(
            lambda direction: rmatvec(hessian_weights * matvec(direction)) + direction,
            diagonal=rmatvec(hessian_weights * scale) + 1,
            target=-gradient(coefficients),
        )

    beta = np.zeros(codes.max() + 1)
    # For very large trial counts, rounding error in the gradient exceeds the default tolerance.
    tolerance = max(_TOLERANCE, np.finfo(float).eps * trials.sum())
    for _ in range(_NEWTON_STEPS):
        step = newton_step(beta)
        # Backtrack, since a large step may leave the region where the quadratic model holds.
        while np.abs(matvec(step)).max() > 0.5 and gradient(beta + step) @ step > 0:
            step /= 2
        beta += step
        if np.abs(step).max() < tolerance:
            return beta
    raise ArithmeticError(f"The logistic fit did not converge in {_NEWTON_STEPS} steps")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = target``, preconditioned by its diagonal."""
    solution = np.zeros_like(target)
    residual = target
    direction = target / diagonal
    error = residual @ direction
    tolerance = error * _TOLERANCE
    for _ in range(10 * len(target)):
        if error <= tolerance:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + direction * error / prev_error
    return solution


def compute_absorption_probabilities(
    transitions: Iterable[tuple[Hashable, Hashable, int]], absorbing_state: Hashable
) -> dict[Hashable, float]:
    """Return each source state's probability of reaching ``absorbing_state`` in a Markov chain.

    ``transitions`` holds ``(source, target, count)`` tuples. States are eliminated one at a time,
    least frequent first, by redirecting their incoming transitions to their successors. This keeps
    the chain sparse and avoids subtraction, so an unreachable state gives exactly 0.
    """
    out_edges: dict[Hashable, Counter] = defaultdict(Counter)
    predecessors: dict[Hashable, set] = defaultdict(set)
    for source, target, count in transitions:
        out_edges[source][target] += count
        predecessors[target].add(source)

    eliminated: dict[Hashable, dict[Hashable, float]] = {}
    for state in sorted(out_edges, key=lambda source: out_edges[source].total()):
        successors = out_edges.pop(state)
        del successors[state]
        outflow = successors.total()
        transition_probs = eliminated[state] = {
            target: count / outflow for target, count in successors.items()
        }
        for predecessor in filter(out_edges.__contains__, predecessors[state]):
            inflow = out_edges[predecessor].pop(state)
            for target, prob in transition_probs.items():
                out_edges[predecessor][target] += inflow * prob
                predecessors[target].add(predecessor)

    absorption_probs = {absorbing_state: 1.0}
    for state, transition_probs in reversed(eliminated.items()):
        absorption_probs[state] = sum(
            prob * absorption_probs.get(target, 0.0)
            for target, prob in transition_probs.items()
        )
    return {state: float(absorption_probs[state]) for state in eliminated}


def bootstrap_block(blocks: pd.DataFrame, resamples: int) -> pd.DataFrame:
    """Return the users and cents that one block contributes to each bootstrap resample of its arm."""
    block = blocks.iloc[0]
    seed = int(block.seed) % 2**64
    draw_counts = _draw_block_counts(block.block_users, block.position, resamples, seed)
    block_rng = np.random.default_rng([seed, block.position, block.position + 1])
    return pd.DataFrame(
        {
            "experiment_id": block.experiment_id,
            "variant": block.variant,
            "resample": np.arange(resamples, dtype=np.int32),
            "users": draw_counts,
            "cents": block_rng.multinomial(draw_counts, block.users / block.users.sum())
            @ block.cents,
        }
    )


def _draw_block_counts(
    block_sizes: np.ndarray, block_idx: int, resamples: int, seed: int
) -> np.ndarray:
    """Return one block's counts from a multinomial draw over all blocks, by binomial splitting.

    All blocks in a range use the same seed to split it, so their counts sum to the arm size.
    """
    low, high = 0, len(block_sizes)
    counts = np.full(resamples, block_sizes.sum())
    while high - low > 1:
        mid = (low + high) // 2
        left_prob = block_sizes[low:mid].sum() / block_sizes[low:high].sum()
        left_counts = np.random.default_rng([seed, low, high]).binomial(
            counts, left_prob
        )
        if block_idx < mid:
            high, counts = mid, left_counts
        else:
            low, counts = mid, counts - left_counts
    return counts
