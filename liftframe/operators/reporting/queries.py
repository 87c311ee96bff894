"""Dashboard queries over a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.operators.inference import queries as inference
from liftframe.operators.model import summaries
from liftframe.operators.reporting import drilldown, funnels, panels
from liftframe.shop import Shop


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's headline KPIs: users, rates, lift and revenue impact."""
    return panels.headline_kpis(Shop(spark, data_dir).units_with_revenue)


def gate_checklist(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Return PASS or FAIL for each experiment's significance, sample ratio and power."""
    return panels.gate_checklist(inference.analyze_experiments(spark, data_dir, design))


def statistical_evidence(
    spark: SparkSession, data_dir: str, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Format each decision's lift, p-value, confidence interval and sample sizes for display."""
    return panels.statistical_evidence(
        inference.analyze_experiments(spark, data_dir, design)
    )


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each variant's users, conversion and revenue for display."""
    return panels.scorecard(Shop(spark, data_dir).units_with_revenue)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both arms' conversion rates for each assignment date."""
    return panels.daily_trend(Shop(spark, data_dir).units)


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each arm's funnel stages with the share of its users that reach them."""
    return funnels.funnel_stages(_load_funnel_summary(spark, data_dir))


def funnel_step_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the arms at each step of the funnel, in percentage points."""
    return funnels.funnel_step_lift(_load_funnel_summary(spark, data_dir))


def largest_funnel_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel step with the lowest conversion rate in each arm."""
    return funnels.largest_funnel_drop(_load_funnel_summary(spark, data_dir))


def segment_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled conversion rates by device, by channel and for all users."""
    return drilldown.segment_explorer(Shop(spark, data_dir).units)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each experiment's distinct devices, channels and dates for filters and axes."""
    return drilldown.dimension_values(Shop(spark, data_dir).units)


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each arm by every combination of device, channel and country."""
    return drilldown.segment_cube(Shop(spark, data_dir).units_with_revenue)


def _load_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.funnel_summary(Shop(spark, data_dir).units)
