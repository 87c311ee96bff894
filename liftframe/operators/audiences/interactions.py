"""Interaction tests for experiments that share users."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.design import ARMS
from liftframe.functions.columns import alias_columns, total
from liftframe.functions.estimates import proportion_variance, divide_or_zero
from liftframe.operators.model.outcomes import event_flags
from liftframe.operators.timelines import purchases

# The 2x2 contingency table cells (cc, ct, tc, tt), by arm in the first and second experiment.
_ARM_COMBINATIONS = {
    arm_a[0] + arm_b[0]: (arm_a, arm_b) for arm_a, arm_b in product(ARMS, repeat=2)
}


def count_shared_members(members: DataFrame, events: DataFrame) -> DataFrame:
    """Count ``users`` and ``buyers`` per arm combination for each overlapping experiment pair.

    Users with identical assignments are pre-aggregated. Pairs are then exploded from each
    assignment array, whose length is bounded by the number of experiments.
    """
    combination_counts = (
        members.groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("experiment_id", "variant"))).alias(
                "arms"
            )
        )
        .filter(F.size("arms") > 1)
        .join(event_flags(purchases(events)), "user_id", "left")
        .groupBy("arms")
        .agg(*alias_columns(users=F.count("*"), buyers=total("purchased")))
    )
    remaining_arms = F.slice("arms", F.col("position") + 2, F.size("arms"))
    cell_totals = [
        total(
            F.when(
                (F.col("a.variant") == arm_a) & (F.col("b.variant") == arm_b),
                F.col(metric),
            )
        ).alias(f"{metric}_{cell}")
        for metric in ("users", "buyers")
        for cell, (arm_a, arm_b) in _ARM_COMBINATIONS.items()
    ]
    return (
        combination_counts.select("*", F.posexplode("arms").alias("position", "a"))
        .withColumn("b", F.explode(remaining_arms))
        .groupBy(
            *alias_columns(
                experiment_a="a.experiment_id", experiment_b="b.experiment_id"
            )
        )
        .agg(*cell_totals)
    )


def experiment_interactions(members: DataFrame, events: DataFrame) -> DataFrame:
    """Test each experiment pair for independent assignment and additive treatment effects.

    ``interaction`` is the increase in one treatment's lift among users who also receive the other.
    """
    user_counts = {
        cell: F.col(f"users_{cell}").cast("double") for cell in _ARM_COMBINATIONS
    }
    rates = {
        cell: F.try_divide(f"buyers_{cell}", user_counts[cell])
        for cell in _ARM_COMBINATIONS
    }
    cc, ct, tc, tt = user_counts.values()
    marginal_product = (cc + ct) * (tc + tt) * (cc + tc) * (ct + tt)
    interaction = (rates["tt"] - rates["tc"]) - (rates["ct"] - rates["cc"])
    std_error = F.sqrt(
        sum(
            proportion_variance(rates[cell], user_counts[cell])
            for cell in _ARM_COMBINATIONS
        )
    )
    return count_shared_members(members, events).select(
        "experiment_a",
        "experiment_b",
        *[f"users_{cell}" for cell in _ARM_COMBINATIONS],
        *alias_columns(
            split_chi_square=F.try_divide(
                (cc + ct + tc + tt) * (cc * tt - ct * tc) ** 2, marginal_product
            ),
            interaction=interaction,
            z_score=divide_or_zero(interaction, std_error),
        ),
    )
