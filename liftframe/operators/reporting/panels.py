"""Dashboard panels: headline KPIs, decision gates, scorecard and daily trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.design import ARMS
from liftframe.functions.columns import alias_columns
from liftframe.functions.display import (
    capitalize_first,
    format_currency,
    format_count,
    decimal_ratio,
    format_whole_dollars,
    format_percent,
    percentage,
)
from liftframe.operators.frames import (
    BY_EXPERIMENT,
    arm_column_names,
    arm_difference,
    sum_across_arms,
    min_across_arms,
    sum_by_arm,
)
from liftframe.operators.inference.decision import (
    filter_comparable,
    add_conversion_lift,
    pair_arms,
)
from liftframe.operators.model.outcomes import assignment_cohorts
from liftframe.operators.model.summaries import BY_VARIANT, aggregate_totals, row_weight

# Display label for each decision flag.
GATE_LABELS = {
    "significant": "Statistical significance",
    "srm_passed": "Sample-ratio mismatch",
    "adequately_powered": "Planned power",
}


def headline_kpis(units: DataFrame) -> DataFrame:
    """Compute the headline KPIs for each experiment that has both arms.

    ``revenue_impact`` is the difference in total revenue, not adjusted for arm size.
    """
    arm_totals = sum_by_arm(
        units,
        BY_EXPERIMENT,
        users=row_weight(units),
        conversions="purchased",
        revenue="revenue",
    )
    return add_conversion_lift(filter_comparable(arm_totals)).select(
        "experiment_id",
        sum_across_arms().alias("total_users"),
        min_across_arms().alias("smaller_arm_users"),
        *arm_column_names("rate"),
        "relative_lift",
        arm_difference("revenue").cast("double").alias("revenue_impact"),
    )


def gate_checklist(decisions: DataFrame) -> DataFrame:
    """Return one row per decision and gate, with a PASS or FAIL verdict."""
    verdicts = [
        F.when(F.col(flag_col), "PASS").otherwise("FAIL").alias(label)
        for flag_col, label in GATE_LABELS.items()
    ]
    return decisions.unpivot("experiment_id", verdicts, "gate", "verdict")


def statistical_evidence(decisions: DataFrame) -> DataFrame:
    """Format each decision's statistics for display. Undefined statistics are null."""
    p_value_text = F.regexp_replace(
        F.format_string("%.2e", "p_value"), "e([+-])0", "e$1"
    )
    lift_text = (F.col("relative_lift") * 100).cast("decimal(24,1)").cast("string")
    low, high = (format_percent(F.col(bound) * 100) for bound in ("ci_low", "ci_high"))
    return decisions.select(
        "experiment_id",
        "recommendation",
        *alias_columns(
            relative_lift=F.concat(lift_text, F.lit("%")),
            p_value=F.when(F.isnotnull("p_value"), p_value_text),
            lift_interval=F.concat(low, F.lit(" – "), high),
            required_per_variant=format_count("required_users_per_variant"),
            observed_per_variant=format_count(min_across_arms()),
        ),
    )


def scorecard(units: DataFrame) -> DataFrame:
    """Format each variant's users, conversion and revenue for display."""
    return aggregate_totals(units, BY_VARIANT).select(
        *BY_VARIANT,
        *alias_columns(
            variant_label=capitalize_first("variant"),
            users=format_count("users"),
            purchasers=format_count("purchased"),
            conversion=format_percent(decimal_ratio(F.col("purchased") * 100, "users")),
            revenue=format_whole_dollars("revenue"),
            revenue_per_user=format_currency(decimal_ratio("revenue", "users")),
            average_order_value=format_currency(decimal_ratio("revenue", "purchased")),
        ),
    )


def daily_trend(units: DataFrame) -> DataFrame:
    """Return both arms' conversion rates by assignment date, sorted by experiment and date.

    An arm's rate is null on dates when it has no users.
    """
    keys = ["experiment_id", "experiment_date"]
    cohorts = assignment_cohorts(units).filter(F.isnotnull("experiment_date"))
    rates = [
        percentage(f"{arm}_conversions", f"{arm}_users").alias(f"{arm}_pct")
        for arm in ARMS
    ]
    return (
        pair_arms(cohorts, keys)
        .select(*keys, *arm_column_names("users"), *rates)
        .orderBy(*keys)
    )
