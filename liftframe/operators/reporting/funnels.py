"""Views of a funnel summary that show conversion and drop-off for each arm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.operators.frames import filter_to_arms, agg_per_arm
from liftframe.operators.model.summaries import BY_VARIANT, STEP_STAGES

# Display label for each stage count column, in funnel order.
STAGE_LABELS = {
    "sessions": "Sessions",
    "product_views": "Product views",
    "carts": "Added to cart",
    "purchases": "Purchases",
}


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """Return one row per arm and stage, with its users as a percentage of the first stage."""
    stages = [
        F.struct(
            *alias_columns(
                stage_no=F.lit(stage_no), stage=F.lit(label), users=count_col
            )
        )
        for stage_no, (count_col, label) in enumerate(STAGE_LABELS.items(), start=1)
    ]
    return (
        filter_to_arms(funnel)
        .select(*BY_VARIANT, F.inline(F.array(*stages)), "sessions")
        .withColumn("share_pct", 100 * F.col("users") / F.col("sessions"))
        .drop("sessions")
    )


def funnel_steps(funnel: DataFrame) -> DataFrame:
    """Return one row per arm and step, with its conversion rate and users before and after."""
    steps = [
        F.struct(
            *alias_columns(
                step_no=F.lit(step_no),
                step=F.lit(step),
                step_pct=f"{step}_pct",
                users_before=from_stage,
                users_after=to_stage,
            )
        )
        for step_no, (step, (from_stage, to_stage)) in enumerate(
            STEP_STAGES.items(), start=1
        )
    ]
    return filter_to_arms(funnel).select(*BY_VARIANT, F.inline(F.array(*steps)))


def funnel_step_lift(funnel: DataFrame) -> DataFrame:
    """Compute treatment minus control for each step's reported rate, in percentage points."""
    return (
        funnel_steps(funnel)
        .groupBy("experiment_id", "step")
        .agg(*agg_per_arm("pct", F.max, "step_pct"))
        .withColumn(
            "lift_points", F.round(F.col("treatment_pct") - F.col("control_pct"), 2)
        )
    )


def largest_funnel_drop(funnel: DataFrame) -> DataFrame:
    """Return each arm's step with the lowest reported rate, breaking ties by earliest step."""
    step_details = F.struct("step", "step_pct", "users_before", "users_after")
    return (
        funnel_steps(funnel)
        .filter(F.isnotnull("step_pct"))
        .groupBy(*BY_VARIANT)
        .agg(F.min_by(step_details, F.struct("step_pct", "step_no")).alias("worst"))
        .select(*BY_VARIANT, "worst.*")
    )
