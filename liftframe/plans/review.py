"""Launch review: exclude bots, then check sample ratio, exposures, conversion and guardrails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import CONTROL, DEFAULT_DESIGN, Design
from liftframe.functions.columns import to_indicator, is_true, alias_columns
from liftframe.functions.estimates import TwoProportionComparison
from liftframe.operators.frames import (
    BY_EXPERIMENT,
    sum_across_arms,
    agg_per_arm,
    sum_by_arm,
    union_all,
)
from liftframe.operators.guardrails.bots import (
    DEFAULT_BOT_THRESHOLDS,
    PEAK_COLUMNS,
    build_activity_profile,
)
from liftframe.operators.inference.decision import filter_comparable
from liftframe.operators.inference.randomization import planned_sample_ratio_test
from liftframe.operators.sizing import sized_join
from liftframe.operators.timelines import MEMBER_COLUMNS, purchases
from liftframe.shop import Shop
from liftframe.sources.json_files import write_json
from liftframe.sources.schemas import EXPOSURES, PAGE_LOADS, PLANS, REFUNDS
from liftframe.sources.workspace import write_table

SLOW_MS = 2_000
MAX_CROSSED_SHARE = 0.05
# A guardrail fails only if its rate increases significantly and by more than this share of users.
MAX_GUARDRAIL_INCREASE = 0.025

_OUTCOMES = ("converted", "ordered", "refunded", "measured", "slow")


def review_launches(
    shop: Shop, output_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Replace ``bots``, ``member_outcomes`` and ``verdicts.json`` in a folder; gives the last."""
    bot_profiles = build_activity_profile(shop.events).filter(
        DEFAULT_BOT_THRESHOLDS.exceeded()
    )
    bots = write_table(
        bot_profiles.select("user_id", *PEAK_COLUMNS), output_dir, "bots"
    )
    latest_outcomes = get_latest_outcomes(
        shop.events, shop.orders, shop.read(REFUNDS), shop.read(PAGE_LOADS)
    )
    outcomes = member_outcomes(shop.members, latest_outcomes, shop.read(EXPOSURES))
    non_bot_outcomes = write_table(
        outcomes.join(bots, "user_id", "left_anti"), output_dir, "member_outcomes"
    )
    return write_json(
        verdicts(non_bot_outcomes, shop.read(PLANS), design), output_dir, "verdicts"
    )


def get_latest_outcomes(
    events: DataFrame, orders: DataFrame, refunds: DataFrame, page_loads: DataFrame
) -> DataFrame:
    """Return each user's latest timestamp per outcome, to test if it occurred after any cutoff."""
    refunded_orders = refunds.select(
        "order_id", F.lit(True).alias("paid_back")
    ).distinct()
    latency = F.col("latency_ms")
    loaded_at = F.col("loaded_at")
    outcome_dfs = [
        purchases(events).select("user_id", F.col("event_at").alias("converted")),
        orders.join(refunded_orders, "order_id", "left").select(
            "user_id",
            *alias_columns(
                ordered="ordered_at",
                refunded=F.when(F.col("paid_back"), F.col("ordered_at")),
            ),
        ),
        page_loads.select(
            "user_id",
            F.when(latency >= 0, loaded_at).alias("measured"),
            F.when(latency > SLOW_MS, loaded_at).alias("slow"),
        ),
    ]
    return (
        union_all(outcome_dfs)
        .groupBy("user_id")
        .agg(*[F.max(name).alias(name) for name in _OUTCOMES])
    )


def member_outcomes(
    members: DataFrame, latest_outcomes: DataFrame, exposures: DataFrame
) -> DataFrame:
    """Flag each member's outcomes at or after assignment; ``crossed`` marks other-arm exposure."""
    join_keys = ["experiment_id", "user_id"]
    latest_exposures = exposures.groupBy(*join_keys).agg(
        *agg_per_arm("shown", F.max, "exposed_at")
    )
    other_arm_exposure = F.when(F.col("variant") == CONTROL, F.col("treatment_shown"))
    outcome_times = {name: F.col(name) for name in _OUTCOMES}
    outcome_times["crossed"] = other_arm_exposure.otherwise(F.col("control_shown"))
    flags = [
        to_indicator(time >= F.col("assigned_at")).alias(name)
        for name, time in outcome_times.items()
    ]
    joined_df = sized_join(
        sized_join(members, latest_outcomes, "user_id", "left"),
        latest_exposures,
        join_keys,
        "left",
    )
    return joined_df.select(*MEMBER_COLUMNS, *flags)


def verdicts(
    outcomes: DataFrame, plans: DataFrame, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Return the ``verdict`` and all ``failed_checks`` for each experiment that has both arms."""
    flags = {name: name for name in (*_OUTCOMES, "crossed")}
    counts = filter_comparable(
        sum_by_arm(outcomes, BY_EXPERIMENT, users=F.lit(1), **flags)
    )
    conversion_z = F.zeroifnull(TwoProportionComparison("converted").z_score)
    critical_z = design.z_interval
    refund_test = TwoProportionComparison("refunded", "ordered")
    latency_test = TwoProportionComparison("slow", "measured")

    def breaches_guardrail(comparison: TwoProportionComparison) -> Column:
        return is_true(
            (comparison.z_score > critical_z)
            & (comparison.lift > MAX_GUARDRAIL_INCREASE)
        )

    invalid_conditions = {
        "sample_ratio": ~F.col("srm_passed"),
        "crossed_exposure": sum_across_arms("crossed") / sum_across_arms()
        > MAX_CROSSED_SHARE,
    }
    harmful_conditions = {
        "conversion": conversion_z < -critical_z,
        "refunds": breaches_guardrail(refund_test),
        "latency": breaches_guardrail(latency_test),
    }
    failed_checks = [
        F.when(condition, name)
        for name, condition in (invalid_conditions | harmful_conditions).items()
    ]
    return planned_sample_ratio_test(counts, plans, design).select(
        "experiment_id",
        *alias_columns(
            users=sum_across_arms(),
            srm_passed="srm_passed",
            crossed_users=sum_across_arms("crossed"),
            conversion_z=conversion_z,
            refund_z=F.zeroifnull(refund_test.z_score),
            slow_z=F.zeroifnull(latency_test.z_score),
            verdict=F.when(F.greatest(*invalid_conditions.values()), "invalid")
            .when(F.greatest(*harmful_conditions.values()), "harmful")
            .when(conversion_z > critical_z, "positive")
            .otherwise("inconclusive"),
            failed_checks=F.array_compact(F.array(*failed_checks)),
        ),
    )
