"""Bot detection rules and the impact of bots on conversion tests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import STEP_COUNTS
from liftframe.functions.clock import DAY, MINUTE, period_no
from liftframe.functions.columns import to_indicator, is_true, alias_columns
from liftframe.functions.estimates import TwoProportionComparison
from liftframe.operators.frames import BY_EXPERIMENT, arm_column_names, sum_by_arm
from liftframe.operators.inference.decision import filter_comparable
from liftframe.operators.model.outcomes import build_units, step_counts
from liftframe.operators.sizing import sized_join
from liftframe.operators.skew import HotKeys

# Matches user agents that self-identify as bots (ASCII case-insensitive).
BOT_USER_AGENT_PATTERN = "(?i)bot|crawler"

PEAK_COLUMNS = ("peak_per_minute", "peak_per_day")


@dataclass(frozen=True)
class BotThresholds:
    """Maximum plausible event counts for a human user, per clock minute and per UTC date."""

    per_minute: int = 20
    per_day: int = 100

    def exceeded(self) -> Column:
        """Return true for :func:`build_activity_profile` rows that exceed either threshold."""
        per_minute, per_day = (F.col(name) for name in PEAK_COLUMNS)
        return is_true((per_minute > self.per_minute) | (per_day > self.per_day))


DEFAULT_BOT_THRESHOLDS = BotThresholds()


def is_bot_user_agent() -> Column:
    """Return true for page loads whose user agent identifies as a bot or crawler."""
    return F.col("user_agent").rlike(BOT_USER_AGENT_PATTERN)


def build_activity_profile(events: DataFrame) -> DataFrame:
    """Count each user's distinct ``events`` in total, per funnel step and at peak activity.

    Peaks are the maximum counts per clock minute and per UTC date. Both the peaks and
    ``active_days`` exclude events with a null timestamp.
    """
    user_events = events.filter(F.isnotnull("user_id")).select(
        "event_id",
        "user_id",
        "event_name",
        period_no("event_at", MINUTE).alias("minute"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("events", *STEP_COUNTS)]

    def peak_count(count_column: str) -> Column:
        return F.max(F.when(F.isnotnull("day"), F.col(count_column)).otherwise(0))

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy("user_id", "minute")
            .agg(F.count("*").alias("events"), *step_counts())
            .groupBy("user_id", F.floor(F.col("minute") / (DAY // MINUTE)).alias("day"))
            .agg(*sum_exprs, F.max("events").alias("busiest_minute"))
            .groupBy("user_id")
            .agg(
                *sum_exprs,
                *alias_columns(
                    peak_per_minute=peak_count("busiest_minute"),
                    peak_per_day=peak_count("events"),
                    active_days=F.count("day"),
                ),
            )
        )

    return HotKeys.of(user_events, "user_id").reduce(user_events, aggregate_by_user)


def bot_users(
    events: DataFrame,
    page_loads: DataFrame,
    thresholds: BotThresholds = DEFAULT_BOT_THRESHOLDS,
) -> DataFrame:
    """Return users who exceed the rate thresholds or have a bot user agent (``declared``)."""
    declared_bots = (
        page_loads.filter(F.isnotnull("user_id") & is_bot_user_agent())
        .select("user_id", F.lit(True).alias("declared"))
        .distinct()
    )
    return (
        sized_join(
            build_activity_profile(events).select("user_id", *PEAK_COLUMNS),
            declared_bots,
            "user_id",
            "full",
        )
        .fillna({**dict.fromkeys(PEAK_COLUMNS, 0), "declared": False})
        .filter(thresholds.exceeded() | F.col("declared"))
    )


def bot_filtered_lift(
    users: DataFrame,
    assignments: DataFrame,
    events: DataFrame,
    thresholds: BotThresholds = DEFAULT_BOT_THRESHOLDS,
) -> DataFrame:
    """Compute each experiment's lift and z-score with and without units over the thresholds."""
    activity = build_activity_profile(events).withColumn(
        "purchased", to_indicator(F.col("purchases") > 0)
    )
    is_bot = to_indicator(thresholds.exceeded())
    counts = sum_by_arm(
        build_units(users, assignments, activity),
        BY_EXPERIMENT,
        bots=is_bot,
        users=F.lit(1),
        conversions="purchased",
        humans=1 - is_bot,
        human_conversions=(1 - is_bot) * F.col("purchased"),
    )
    overall_rates = TwoProportionComparison()
    human_rates = TwoProportionComparison("human_conversions", "humans")
    return filter_comparable(counts).select(
        "experiment_id",
        *arm_column_names("bots"),
        *alias_columns(
            lift_all=overall_rates.lift,
            z_all=overall_rates.z_score,
            lift_human=human_rates.lift,
            z_human=human_rates.z_score,
        ),
    )
