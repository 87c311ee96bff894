"""Bayesian comparison of two conversion rates under uniform priors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftframe.design import ARMS
from liftframe.functions.columns import alias_columns
from liftframe.operators.frames import arm_column_names, sum_by_arm
from liftframe.operators.inference.decision import filter_comparable

# Each grid cell holds at most 0.5% of the posterior mass, and under 0.01% lies outside the grid.
_GRID_SIZE = 2_000
_GRID_RADIUS_STDDEVS = 9


def bayesian_conversion(counts: DataFrame) -> DataFrame:
    """Compute the probability that treatment beats control and the expected loss of shipping it.

    Each arm's Beta posterior is discretized on a grid scaled to that posterior. Both quantities
    are then integrated in a single pass over the two grids, ordered by rate. No random sampling
    is needed, and neither accuracy nor cost depends on the sample size.
    """
    keys = ["experiment_id", *arm_column_names("mean")]
    posteriors = filter_comparable(counts).withColumns(
        {f"{arm}_mean": _mean(arm) for arm in ARMS}
    )
    grid = sum_by_arm(
        _build_posterior_grid(posteriors), [*keys, "rate"], weight="weight"
    )

    experiment_window = Window.partitionBy("experiment_id")
    masses = grid.withColumns(
        {
            arm: F.col(f"{arm}_weight") / F.sum(f"{arm}_weight").over(experiment_window)
            for arm in ARMS
        }
    )
    cumulative_window = experiment_window.orderBy("rate")
    control_mass = F.col("control")
    treatment_mass = F.col("treatment")
    rate = F.col("rate")
    control_cdf = F.sum(control_mass).over(cumulative_window) - control_mass / 2
    conditional_loss = rate * F.sum(treatment_mass).over(cumulative_window) - F.sum(
        treatment_mass * rate
    ).over(cumulative_window)
    return (
        masses.withColumns(
            {
                "wins": treatment_mass * control_cdf,
                "loss": control_mass * conditional_loss,
            }
        )
        .groupBy(*keys)
        .agg(
            *alias_columns(
                prob_treatment_better=F.least(F.sum("wins"), F.lit(1.0)),
                expected_loss=F.greatest(F.sum("loss"), F.lit(0.0)),
            )
        )
    )


def _mean(arm: str) -> Column:
    return (F.col(f"{arm}_conversions") + 1) / (F.col(f"{arm}_users") + 2)


def _build_posterior_grid(posteriors: DataFrame) -> DataFrame:
    """Return one row per arm and grid cell, with the cell's midpoint ``rate`` and ``weight``.

    The weight is the posterior density at the midpoint relative to the density at the mean.
    """
    arm_structs = [
        F.struct(
            *alias_columns(
                variant=F.lit(arm),
                hits=f"{arm}_conversions",
                trials=f"{arm}_users",
                mean=f"{arm}_mean",
            )
        )
        for arm in ARMS
    ]
    successes = F.col("hits")
    trials = F.col("trials")
    mean = F.col("mean")
    rate = F.col("rate")
    radius = _GRID_RADIUS_STDDEVS * F.sqrt(mean * (1 - mean) / (trials + 3))
    low = F.greatest(mean - radius, F.lit(0.0))
    high = F.least(mean + radius, F.lit(1.0))
    log_density = successes * F.log(rate / mean) + (trials - successes) * F.log(
        (1 - rate) / (1 - mean)
    )
    return (
        posteriors.select("*", F.inline(F.array(*arm_structs)))
        .withColumn("cell", F.explode(F.sequence(F.lit(1), F.lit(_GRID_SIZE))))
        .withColumn("rate", low + (high - low) * (F.col("cell") - 0.5) / _GRID_SIZE)
        .withColumn("weight", F.exp(log_density))
    )
