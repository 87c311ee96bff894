"""Experiment design: arm names, funnel steps and statistical thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)

# Event names, in funnel order.
SESSION_START = "session_start"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

# Maps each flag column to its funnel event.
FUNNEL_STEPS = {
    "started_session": SESSION_START,
    "viewed_product": PRODUCT_VIEW,
    "added_to_cart": ADD_TO_CART,
    "purchased": PURCHASE,
}

# Maps each count column to its funnel event.
STEP_COUNTS = {
    "session_starts": SESSION_START,
    "product_views": PRODUCT_VIEW,
    "carts": ADD_TO_CART,
    "purchases": PURCHASE,
}


@dataclass(frozen=True)
class Design:
    """Statistical design parameters of an experiment.

    Attributes:
        treatment_share: planned fraction of users in treatment.
        alpha: two-sided significance level of the conversion test.
        power: probability of detecting a true effect of size ``mde``.
        mde: minimum detectable effect, as an absolute change in conversion rate.
        baseline: expected control conversion rate; the observed rate is used if ``None``.
        srm_alpha: significance level of the sample ratio mismatch (SRM) test.
    """

    treatment_share: float = 0.5
    alpha: float = 0.05
    power: float = 0.80
    mde: float = 0.025
    baseline: float | None = None
    srm_alpha: float = 0.01

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value is not None and not 0 < value < 1:
                raise ValueError(
                    f"{name} must lie strictly between 0 and 1, not {value}"
                )

    @property
    def z_alpha(self) -> float:
        """The two-sided critical z-value for ``alpha``."""
        return -NormalDist().inv_cdf(self.alpha / 2)

    @property
    def z_power(self) -> float:
        """The standard normal quantile at the planned power."""
        return NormalDist().inv_cdf(self.power)

    @property
    def z_interval(self) -> float:
        """The z-value for confidence intervals; the conventional 1.96 when ``alpha`` is 0.05."""
        return 1.96 if self.alpha == 0.05 else self.z_alpha


DEFAULT_DESIGN = Design()
