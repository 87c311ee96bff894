"""Column expressions for lifts, test statistics and sample sizes from per-arm counts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftframe.design import CONTROL, DEFAULT_DESIGN, TREATMENT, Design
from liftframe.functions.columns import ColumnOrName, to_column, alias_columns


class TwoProportionComparison:
    """Compares the proportion ``hits / size`` between control and treatment.

    Expects the columns ``control_<hits>``, ``control_<size>`` and their ``treatment_``
    counterparts. Any statistic that depends on an empty arm is null.
    """

    def __init__(self, hits: str = "conversions", size: str = "users") -> None:
        self._xc = F.col(f"{CONTROL}_{hits}")
        self._nc = F.col(f"{CONTROL}_{size}")
        self._xt = F.col(f"{TREATMENT}_{hits}")
        self._nt = F.col(f"{TREATMENT}_{size}")
        self.control = F.try_divide(self._xc, self._nc)
        self.treatment = F.try_divide(self._xt, self._nt)
        self.lift = self.treatment - self.control

    @cached_property
    def relative_lift(self) -> Column:
        """The lift as a fraction of the control rate; 0 if that rate is 0."""
        return divide_or_zero(self.lift, self.control)

    @cached_property
    def z_score(self) -> Column:
        """The lift divided by its pooled standard error; 0 if the pooled rate is 0 or 1."""
        pooled_rate = F.try_divide(self._xc + self._xt, self._nc + self._nt)
        pooled_var = pooled_rate * (1 - pooled_rate)
        std_error = F.sqrt(
            F.try_divide(pooled_var, self._nc) + F.try_divide(pooled_var, self._nt)
        )
        return divide_or_zero(self.lift, std_error)

    @cached_property
    def variance(self) -> Column:
        """The unpooled variance of the lift."""
        return proportion_variance(self.control, self._nc) + proportion_variance(
            self.treatment, self._nt
        )


def proportion_variance(rate: Column, size: ColumnOrName) -> Column:
    """Return the variance of a sample proportion over ``size`` independent users."""
    return F.try_divide(rate * (1 - rate), size)


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 on division by zero and null if the numerator is null."""
    return F.coalesce(
        F.try_divide(numerator, denominator), F.when(F.isnotnull(numerator), 0.0)
    )


def confidence_interval(
    estimate: ColumnOrName, std_error: ColumnOrName, design: Design = DEFAULT_DESIGN
) -> list[Column]:
    """Return the ``ci_low`` and ``ci_high`` columns of a normal confidence interval."""
    estimate = to_column(estimate)
    margin = to_column(std_error) * design.z_interval
    return alias_columns(ci_low=estimate - margin, ci_high=estimate + margin)


def sample_ratio_chi_square(
    control: ColumnOrName, treatment: ColumnOrName, treatment_share: Column
) -> Column:
    """Return Pearson's chi-square statistic for the arm sizes against the planned split."""
    treatment = to_column(treatment)
    expected = (to_column(control) + treatment) * treatment_share
    return F.try_divide((treatment - expected) ** 2, expected * (1 - treatment_share))


def users_per_arm(
    baseline: Column, effect: Column, z_alpha: Column, z_power: Column
) -> Column:
    """Return the sample size per arm needed to detect an absolute ``effect`` over ``baseline``.

    Returns null if the baseline is 0 or ``baseline + effect`` is at least 1.
    """
    target_rate = baseline + effect
    pooled_rate = (baseline + target_rate) / 2
    null_std = F.sqrt(2 * pooled_rate * (1 - pooled_rate))
    alt_std = F.sqrt(baseline * (1 - baseline) + target_rate * (1 - target_rate))
    size = F.try_divide((z_alpha * null_std + z_power * alt_std) ** 2, effect**2)
    return F.when((baseline > 0) & (target_rate < 1), F.ceil(size))


def fraction_or_default(value: ColumnOrName, default: Column | float) -> Column:
    """Return ``value`` if it is strictly between 0 and 1, otherwise ``default``."""
    value = to_column(value)
    return F.when((value > 0) & (value < 1), value).otherwise(default)
