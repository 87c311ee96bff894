"""Post-assignment guardrail metrics per arm: refunds, page latency and event rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.design import DEFAULT_DESIGN, Design
from liftframe.functions.columns import to_indicator, is_true, alias_columns, total
from liftframe.functions.estimates import TwoProportionComparison
from liftframe.operators.frames import (
    BY_EXPERIMENT,
    arm_column_names,
    sum_by_arm,
    union_all,
)
from liftframe.operators.inference.decision import filter_comparable
from liftframe.operators.model.summaries import BY_VARIANT
from liftframe.operators.ranks import percentile, with_ranks
from liftframe.operators.skew import HotKeys
from liftframe.operators.timelines import MEMBER_COLUMNS, filter_valid_events
from liftframe.sources.workspace import materialize


def refund_guardrail(
    members: DataFrame,
    orders: DataFrame,
    refunds: DataFrame,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute buyers, refunded buyers and net revenue per arm.

    The guardrail is ``breached`` if the refund rate is significantly higher in treatment.
    """
    refund_totals = (
        refunds.select("refund_id", "order_id", "amount")
        .distinct()
        .groupBy("order_id")
        .agg(total("amount").alias("refunded"))
    )
    orders_with_refunds = orders.dropDuplicates(["order_id"]).join(
        refund_totals, "order_id", "left"
    )
    buyers = (
        HotKeys.of(orders, "user_id")
        .join(orders_with_refunds, members)
        .filter(F.col("ordered_at") >= F.col("assigned_at"))
        .groupBy(*MEMBER_COLUMNS)
        .agg(
            *alias_columns(
                buyers=F.lit(1),
                refunders=to_indicator(F.count("refunded") > 0),
                net_revenue=total("revenue") - total("refunded"),
            )
        )
    )
    # Union in the members to retain experiments with no buyers; they do not affect the sums.
    counts = sum_by_arm(
        union_all([buyers, members]),
        BY_EXPERIMENT,
        buyers="buyers",
        refunders="refunders",
        net_revenue="net_revenue",
    )
    revenue_casts = {
        name: F.col(name).cast("double") for name in arm_column_names("net_revenue")
    }
    return counts.withColumns(
        {
            **revenue_casts,
            "z_score": TwoProportionComparison("refunders", "buyers").z_score,
        }
    ).withColumn("breached", is_true(F.col("z_score") > design.z_interval))


def filter_valid_page_loads(page_loads: DataFrame) -> DataFrame:
    """Keep page loads with a timestamp and a non-negative latency (-1 means not measured)."""
    return page_loads.filter(F.isnotnull("loaded_at") & (F.col("latency_ms") >= 0))


def latency_guardrail(
    members: DataFrame, page_loads: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute nearest-rank latency percentiles per arm and page type.

    The percentiles are exact. Latencies are integer milliseconds, so their histogram stays small.
    """
    valid_loads = filter_valid_page_loads(page_loads).drop("user_agent")
    keys = [*BY_VARIANT, "page_type"]
    hot_users = HotKeys.of(valid_loads, "user_id")
    histogram = materialize(
        hot_users.join(valid_loads, members, distinct=True)
        .filter(F.col("loaded_at") >= F.col("assigned_at"))
        .groupBy(*keys, "latency_ms")
        .agg(F.count("*").alias("loads"))
    )
    percentile_exprs = {
        f"p{pct}_ms": percentile("latency_ms", pct) for pct in percentiles
    }
    return (
        with_ranks(histogram, keys, "latency_ms", "loads")
        .groupBy(*keys)
        .agg(
            *alias_columns(
                loads=F.sum("loads"), **percentile_exprs, max_ms=F.max("latency_ms")
            )
        )
    )


def event_guardrails(
    members: DataFrame, events: DataFrame, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """For each event name, test whether treatment changes the share of members who trigger it."""
    latest_events = (
        filter_valid_events(events)
        .filter(F.isnotnull("event_name"))
        .groupBy("user_id", "event_name")
        .agg(F.max("event_at").alias("event_at"))
    )
    affected = members.join(latest_events, "user_id").filter(
        F.col("event_at") >= F.col("assigned_at")
    )
    arm_sizes = filter_comparable(sum_by_arm(members, BY_EXPERIMENT, users=F.lit(1)))
    keys = ["experiment_id", "event_name"]
    rates = TwoProportionComparison("affected")
    z_score = F.col("z_score")
    direction = (
        F.when(z_score > design.z_interval, "up")
        .when(z_score < -design.z_interval, "down")
        .otherwise("flat")
    )
    return (
        sum_by_arm(affected, keys, affected=F.lit(1))
        .join(arm_sizes, "experiment_id")
        .select(
            *keys,
            *arm_column_names("affected"),
            *alias_columns(
                control_rate=rates.control,
                treatment_rate=rates.treatment,
                z_score=rates.z_score,
            ),
        )
        .withColumn("direction", direction)
    )
