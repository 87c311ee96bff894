"""The five summaries of the outcome model.

Each accepts units, or units pre-aggregated by :func:`aggregate_totals` at any finer grain, and
reports every variant value as stored. Results are unsorted; :func:`ordered` sorts them for output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import FUNNEL_STEPS
from liftframe.functions.columns import alias_columns
from liftframe.functions.display import percentage, rounded_ratio
from liftframe.operators.model.outcomes import assignment_cohorts

BY_VARIANT = ("experiment_id", "variant")

# Maps each funnel transition to the count columns of its (from, to) stages.
STEP_STAGES = {
    "session_to_view": ("sessions", "product_views"),
    "view_to_cart": ("product_views", "carts"),
    "cart_to_purchase": ("carts", "purchases"),
}


def row_weight(units: DataFrame) -> Column:
    """Return the number of units per row: ``users`` if pre-aggregated, otherwise 1."""
    return F.col("users") if "users" in units.columns else F.lit(1)


def aggregate_totals(units: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each group's units as ``users``, and sum their step flags and revenue."""
    measures = [name for name in (*FUNNEL_STEPS, "revenue") if name in units.columns]
    return units.groupBy(*group_cols).agg(
        F.sum(row_weight(units)).alias("users"),
        *[F.sum(name).alias(name) for name in measures],
    )


def summary_totals(units: DataFrame) -> DataFrame:
    """Pre-aggregate units in one pass to the coarsest grain that supports all five summaries."""
    grain = [*BY_VARIANT, "device", "acquisition_channel", "experiment_date"]
    return aggregate_totals(assignment_cohorts(units), grain)


def funnel_summary(units: DataFrame) -> DataFrame:
    """Count the units at each funnel stage, also as a percentage of the previous stage.

    ``sessions`` counts units, not visits. Stages are counted independently of each other, so a
    percentage may exceed 100.
    """
    stage_counts = alias_columns(
        sessions="users",
        product_views="viewed_product",
        carts="added_to_cart",
        purchases="purchased",
    )
    rates = {
        f"{step}_pct": percentage(to_stage, from_stage)
        for step, (from_stage, to_stage) in STEP_STAGES.items()
    }
    return (
        aggregate_totals(units, BY_VARIANT)
        .select(*BY_VARIANT, *stage_counts)
        .withColumns(rates)
    )


def experiment_summary(units: DataFrame) -> DataFrame:
    """Compute conversion and revenue per variant; ``average_order_value`` is revenue per buyer."""
    return aggregate_totals(units, BY_VARIANT).select(
        *BY_VARIANT,
        "users",
        *alias_columns(
            purchasers="purchased",
            conversion_rate=rounded_ratio("purchased", "users", places=4),
            revenue=F.col("revenue").cast("double"),
            revenue_per_user=rounded_ratio("revenue", "users"),
            average_order_value=rounded_ratio("revenue", "purchased"),
        ),
    )


def segment_results(
    units: DataFrame, dimensions: Sequence[str] = ("device",)
) -> DataFrame:
    """Compute conversion and revenue per user for each variant within each segment."""
    group_cols = ["experiment_id", *dimensions, "variant"]
    return aggregate_totals(units, group_cols).select(
        *group_cols,
        "users",
        *alias_columns(
            purchasers="purchased",
            conversion_pct=percentage("purchased", "users"),
            revenue_per_user=rounded_ratio("revenue", "users"),
        ),
    )


def acquisition_results(units: DataFrame) -> DataFrame:
    """Compute :func:`segment_results` by acquisition channel."""
    return segment_results(units, ["acquisition_channel"])


def daily_experiment_results(units: DataFrame) -> DataFrame:
    """Compute :func:`segment_results` by assignment date, using each cohort's all-time outcomes."""
    daily_results = segment_results(assignment_cohorts(units), ["experiment_date"])
    return daily_results.withColumnRenamed("users", "assigned_users")


def ordered(summary: DataFrame) -> DataFrame:
    """Sort a summary by its key columns (up to and including ``variant``), with nulls first."""
    return summary.orderBy(*summary.columns[: summary.columns.index("variant") + 1])


SUMMARY_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "funnel_summary": funnel_summary,
    "experiment_summary": experiment_summary,
    "segment_results": segment_results,
    "acquisition_results": acquisition_results,
    "daily_experiment_results": daily_experiment_results,
}
