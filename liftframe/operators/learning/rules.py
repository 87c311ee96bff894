"""Subgroup discovery: interpretable rules for the segments a treatment helps or harms most."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions.columns import is_true, alias_columns
from liftframe.functions.distributions import normal_cdf
from liftframe.functions.estimates import TwoProportionComparison
from liftframe.operators.frames import (
    arm_column_names,
    sum_across_arms,
    min_across_arms,
)
from liftframe.operators.learning.effects import aggregate_feature_cells
from liftframe.operators.learning.features import MEMBER_FEATURES

_RULE_FEATURES = (*MEMBER_FEATURES, "ordered_before")
_COUNT_COLUMNS = arm_column_names(
    "learn_users", "learn_conversions", "check_users", "check_conversions"
)


def responsive_segments(
    members: DataFrame,
    orders: DataFrame,
    top_n: int = 3,
    min_users: int = 30,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Return each experiment's ``top_n`` rules per lift direction, validated on a holdout set.

    A rule is an equality condition on one or two member features. Users are split evenly into a
    discovery set and a holdout set. On the discovery set, rules with at least ``min_users`` per
    arm and a significant lift are ranked by absolute lift minus a selection bias penalty: the
    expected maximum noise across that many rules. This keeps a small, noisy segment from
    outranking a large, precisely estimated one. The top rules are then tested on the holdout set,
    which is not used for ranking. A rule is ``confirmed`` if its one-sided holdout p-value is
    significant after Bonferroni correction over the experiment's selected rules. It ``stands_out``
    if, by the same criterion, its lift is also stronger than that of the remaining members.
    """
    discovery = TwoProportionComparison("learn_conversions", "learn_users")
    holdout = TwoProportionComparison("check_conversions", "check_users")
    complement = TwoProportionComparison(
        "check_conversions_outside", "check_users_outside"
    )
    num_rules = F.count("*").over(Window.partitionBy("experiment_id"))
    selection_penalty = F.sqrt(2 * F.log(num_rules) * discovery.variance)
    candidates = (
        _rule_counts(
            aggregate_feature_cells(
                _with_order_history(members, orders), _RULE_FEATURES, 0.5
            )
        )
        .filter(min_across_arms("learn_users") >= min_users)
        .withColumns(
            {
                "direction": F.when(discovery.lift > 0, "helps").otherwise("harms"),
                "assured": F.abs(discovery.lift) - selection_penalty,
            }
        )
        .filter(F.abs(discovery.z_score) > design.z_alpha)
    )
    rank_window = Window.partitionBy("experiment_id", "direction").orderBy(
        F.desc("assured"), "rule"
    )
    top_rules = (
        _deduplicate_rules(candidates)
        .withColumn("rule_rank", F.row_number().over(rank_window))
        .filter(F.col("rule_rank") <= top_n)
    )
    lift_sign = F.signum(discovery.lift)
    contrast_z = F.try_divide(
        holdout.lift - complement.lift, F.sqrt(holdout.variance + complement.variance)
    )
    tested_rules = top_rules.withColumns(
        {"z": lift_sign * holdout.z_score, "contrast_z": lift_sign * contrast_z}
    )
    is_confirmed = is_true(F.col("p_value") * num_rules < design.alpha)
    return tested_rules.withColumn("p_value", normal_cdf(-F.col("z"))).select(
        "experiment_id",
        "direction",
        "rule_rank",
        "rule",
        *alias_columns(
            discovery_users=sum_across_arms("learn_users"),
            discovery_lift=discovery.lift,
            held_out_users=sum_across_arms("check_users"),
            held_out_lift=holdout.lift,
            held_out_lift_elsewhere=complement.lift,
            p_value="p_value",
            confirmed=is_confirmed,
            stands_out=is_confirmed
            & is_true(normal_cdf(-F.col("contrast_z")) * num_rules < design.alpha),
        ),
    )


def _with_order_history(members: DataFrame, orders: DataFrame) -> DataFrame:
    first_orders = orders.groupBy("user_id").agg(
        F.min("ordered_at").alias("first_order")
    )
    ordered_before = F.when(
        F.col("first_order") < F.col("assigned_at"), "yes"
    ).otherwise("no")
    return members.join(first_orders, "user_id", "left").withColumn(
        "ordered_before", ordered_before
    )


def _rule_counts(cells: DataFrame) -> DataFrame:
    """Sum the counts for members matching each rule, and for the rest as ``<count>_outside``."""
    conditions = {feature: _format_condition(feature) for feature in _RULE_FEATURES}
    condition_sets = [
        combo for size in (1, 2) for combo in combinations(conditions.values(), size)
    ]
    rules = F.array(*[F.concat_ws(" and ", *combo) for combo in condition_sets])
    # Rules over the same feature set (``shape``) cover every member exactly once.
    feature_set_window = Window.partitionBy("experiment_id", "shape")
    return (
        cells.select(
            "experiment_id", *_COUNT_COLUMNS, F.posexplode(rules).alias("shape", "rule")
        )
        .groupBy("experiment_id", "shape", "rule")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .withColumns(
            {
                f"{name}_outside": F.sum(name).over(feature_set_window) - F.col(name)
                for name in _COUNT_COLUMNS
            }
        )
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep the simplest of the rules with identical counts, as they describe the same members."""
    dedup_window = Window.partitionBy("experiment_id", *_COUNT_COLUMNS).orderBy(
        "shape", "rule"
    )
    ranked_rules = rules.withColumn("wording", F.row_number().over(dedup_window))
    return ranked_rules.filter(F.col("wording") == 1)


def _format_condition(feature: str) -> Column:
    equality_condition = F.concat(F.lit(f"{feature} = "), F.quote(feature))
    return F.coalesce(equality_condition, F.lit(f"{feature} is null"))
