"""Normal and chi-square distribution functions, which Spark does not provide.

Tail probabilities are computed directly rather than as ``1 - CDF``, so p-values retain about
13 significant digits down to 1e-300.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftframe.functions.columns import ColumnOrName, to_column

_EXPANSION_TERMS = 60
_SERIES_LIMIT = 2.8
_NEWTON_STEPS = 8


def normal_pdf(z: Column) -> Column:
    """Return the standard normal density at ``z``."""
    return F.exp(z * z / -2) / math.sqrt(math.tau)


def two_sided_p_value(z_score: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z_score`` under the standard normal distribution.

    Uses the power series near zero and Laplace's continued fraction in the tails (Abramowitz and
    Stegun 26.2.11 and 26.2.14), each evaluated from the last term to the first.
    """
    z = F.abs(z_score).cast("double")
    term_indices = F.sequence(F.lit(_EXPANSION_TERMS), F.lit(1))
    series = F.aggregate(term_indices, z, lambda acc, k: z + acc * z * z / (2 * k + 1))
    continued_fraction = F.aggregate(term_indices, z, lambda acc, k: z + k / acc)
    twice_pdf = 2 * normal_pdf(z)
    return F.when(z < _SERIES_LIMIT, 1 - twice_pdf * series).otherwise(
        twice_pdf / continued_fraction
    )


def normal_cdf(z_score: ColumnOrName) -> Column:
    """Return the standard normal CDF at ``z_score``."""
    tail = two_sided_p_value(z_score) / 2
    return F.when(to_column(z_score) < 0, tail).otherwise(1 - tail)


def critical_z(alpha: ColumnOrName) -> Column:
    """Return the positive z-score whose two-sided p-value is ``alpha``, for 0 < alpha <= 1.

    The log tail probability is concave, so Newton's method, initialized at the Chernoff bound,
    converges to the root from above without overshooting.
    """
    log_alpha = F.log(alpha)

    def newton_step(z: Column, _: Column) -> Column:
        tail = two_sided_p_value(z)
        return z + (F.log(tail) - log_alpha) * F.try_divide(tail, 2 * normal_pdf(z))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), F.sqrt(-2 * log_alpha), newton_step
    )


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the inverse of :func:`normal_cdf` for a probability strictly between 0 and 1."""
    p = to_column(probability)
    return F.signum(p - 0.5) * critical_z(2 * F.least(p, 1 - p))


def chi_square_p_value(
    statistic: ColumnOrName, dof: ColumnOrName | None = None
) -> Column:
    """Return the upper-tail chi-square p-value with ``dof`` degrees of freedom (default 1).

    Every two additional degrees of freedom add one Poisson-like term to the tail (Abramowitz and
    Stegun 26.4.4 and 26.4.5). Terms are computed in log space because the first may underflow
    while later ones are still significant.
    """
    one_dof_tail = two_sided_p_value(F.sqrt(statistic))
    if dof is None:
        return one_dof_tail
    half_stat = to_column(statistic) / 2
    dof = to_column(dof)
    parity = dof % 2
    initial_state = F.struct(
        F.when(parity == 1, one_dof_tail).otherwise(0.0).alias("tail"),
        (parity * (F.log(half_stat) / 2 - math.lgamma(1.5)) - half_stat).alias(
            "log_term"
        ),
        (parity / 2 + 1).alias("order"),
    )

    def add_term(state: Column, _: Column) -> Column:
        return F.struct(
            (state["tail"] + F.exp(state["log_term"])).alias("tail"),
            (state["log_term"] + F.log(half_stat / state["order"])).alias("log_term"),
            (state["order"] + 1).alias("order"),
        )

    steps = F.array_repeat(F.lit(0), F.floor(dof / 2).cast("int"))
    tail = F.aggregate(steps, initial_state, add_term)["tail"]
    return F.when(half_stat <= 0, 1.0).when(half_stat > 0, F.least(tail, F.lit(1.0)))
