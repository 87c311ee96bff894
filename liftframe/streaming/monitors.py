"""Streaming windowed aggregations and alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftframe.design import ARMS, DEFAULT_DESIGN, STEP_COUNTS, Design
from liftframe.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    truncate_to_period,
    add_interval,
)
from liftframe.functions.columns import to_indicator, is_true, alias_columns
from liftframe.incremental.user_outcomes import get_event_log
from liftframe.operators.frames import arm_column_names, filter_to_arms, sum_by_arm
from liftframe.operators.guardrails.side_effects import filter_valid_page_loads
from liftframe.operators.inference.randomization import planned_sample_ratio_test
from liftframe.operators.model.outcomes import (
    assignment_cohorts,
    get_user_profiles,
    step_counts,
    with_device,
)
from liftframe.operators.sizing import repartition_by_key, estimate_partition_count
from liftframe.operators.skew import HotKeys
from liftframe.sources.schemas import ASSIGNMENTS, EVENTS
from liftframe.sources.state_tables import KeyedTable, AppendOnlyTable
from liftframe.sources.workspace import materialized, run_concurrently
from liftframe.streaming.job import StreamJob

_HOURLY_FUNNEL_SCHEMA = (
    "hour_start timestamp, device string, event_count long, "
    + ", ".join(f"{step} long" for step in STEP_COUNTS)
)
_DEVICES_SCHEMA = "user_id string, device string"
_PAGE_LOADS_SCHEMA = (
    "load_id long, page_type string, loaded_at timestamp, latency_ms int"
)
_LATENCY_WINDOWS_SCHEMA = """
    window_start timestamp, page_type string, loads long, slow_loads long, total_ms long,
    mean_ms double, alert boolean
"""
_SAMPLE_RATIO_SCHEMA = """
    experiment_id string, experiment_date date, control_new long, treatment_new long,
    control_users long, treatment_users long, chi_square double, alert boolean
"""


class HourlyFunnel(StreamJob):
    """Counts funnel events per hour and device.

    An event is counted if its event time is between ``max_delay`` before and ``max_lead`` after
    its received time. All other events are stored in ``untimely``. The user-to-device lookup table
    is built by the first batch, and again whenever the job is opened with a new ``users_version``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        users: DataFrame,
        max_delay: timedelta = DAY,
        max_lead: timedelta = 5 * MINUTE,
        users_version: str = "first",
    ) -> None:
        super().__init__(spark, state_dir)
        self._users = users
        earliest = add_interval("received_at", -max_delay)
        latest = add_interval("received_at", max_lead)
        self._is_timely = is_true(F.col("event_at").between(earliest, latest))
        self.events = get_event_log(self.store)
        # Upper bound on the distinct event hours of the on-time events in one period of the log.
        self._hours_per_period = (max_delay + self.events.period + max_lead) // HOUR + 2
        self.untimely = AppendOnlyTable(
            self.store, "untimely", EVENTS.schema.toDDL(), "received_at"
        )
        self.hours = KeyedTable(
            self.store,
            "hours",
            _HOURLY_FUNNEL_SCHEMA,
            ["hour_start", "device"],
            period=WEEK,
        )
        self.devices = KeyedTable(
            self.store, f"devices/{users_version}", _DEVICES_SCHEMA, ["user_id"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.withColumn("timely", self._is_timely)

    def merge(self, events: DataFrame) -> None:
        new_events, _ = run_concurrently(
            self.store.spark,
            lambda: self.events.admit(events.filter("timely"), "event_id"),
            lambda: self.untimely.admit(events.filter(~F.col("timely")), "event_id"),
        )
        if self.devices.is_empty:
            self.devices.upsert(get_user_profiles(self._users, "device"))
        hour_start = truncate_to_period("event_at", HOUR).alias("hour_start")
        counts = [F.count("*").alias("event_count"), *step_counts()]
        max_hours_per_user = (
            len(self.store.partitions(self.events.name)) * self._hours_per_period
        )
        with materialized(
            new_events.groupBy("user_id", hour_start).agg(*counts)
        ) as user_hours:
            users = self.devices.matching(
                user_hours.select("user_id").distinct(), exact=False
            )
            hot_users = HotKeys.of(user_hours, "user_id", at_most=max_hours_per_user)
            if num_partitions := estimate_partition_count(new_events, users):
                user_hours = repartition_by_key(user_hours, ["user_id"], num_partitions)
                users = repartition_by_key(users, ["user_id"], num_partitions)
            self.hours.merge(with_device(user_hours, users, hot_users).drop("user_id"))

    def result(self) -> DataFrame:
        return self.hours.read()


class LatencyAlerts(StreamJob):
    """Monitors latency per page type over one-hour windows that slide every 15 minutes.

    A window alerts when the number of page loads slower than ``slow_ms`` is at least
    ``min_slow_loads`` and their share of all loads exceeds ``1 / slow_ratio_denominator``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        slow_ms: int = 2_000,
        min_slow_loads: int = 3,
        slow_ratio_denominator: int = 5,
    ) -> None:
        super().__init__(spark, state_dir)
        slow_loads = F.col("slow_loads")
        self._is_slow = F.col("latency_ms") > slow_ms
        self._alerts = (slow_loads >= min_slow_loads) & (
            slow_loads * slow_ratio_denominator > F.col("loads")
        )
        self.loads = AppendOnlyTable(
            self.store, "loads", _PAGE_LOADS_SCHEMA, "loaded_at"
        )
        keys = ["window_start", "page_type"]
        self.windows = KeyedTable(
            self.store, "windows", _LATENCY_WINDOWS_SCHEMA, keys, period=WEEK
        )

    def prepare(self, page_loads: DataFrame) -> DataFrame:
        return filter_valid_page_loads(page_loads).drop("user_id", "user_agent")

    def merge(self, page_loads: DataFrame) -> None:
        increments = self.loads.admit(page_loads, "load_id").select(
            F.window("loaded_at", "60 minutes", "15 minutes")["start"].alias(
                "window_start"
            ),
            "page_type",
            *alias_columns(
                loads=F.lit(1),
                slow_loads=to_indicator(self._is_slow),
                total_ms="latency_ms",
            ),
        )
        derived_columns = {
            "mean_ms": F.col("total_ms") / F.col("loads"),
            "alert": self._alerts,
        }
        self.windows.merge(
            increments, derive=lambda windows: windows.withColumns(derived_columns)
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("total_ms")


class SampleRatioMonitor(StreamJob):
    """Tests cumulative assignments for sample ratio mismatch (SRM) per experiment and day."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        plans: DataFrame,
        defaults: Design = DEFAULT_DESIGN,
    ) -> None:
        super().__init__(spark, state_dir)
        self._plans, self._defaults = plans, defaults
        self.assignments = AppendOnlyTable(
            self.store, "assignments", ASSIGNMENTS.schema.toDDL(), "assigned_at"
        )
        self.days = KeyedTable(
            self.store,
            "days",
            _SAMPLE_RATIO_SCHEMA,
            ["experiment_id", "experiment_date"],
        )

    def prepare(self, assignments: DataFrame) -> DataFrame:
        return filter_to_arms(assignments).filter(F.isnotnull("assigned_at"))

    def merge(self, assignments: DataFrame) -> None:
        new_assignments = self.assignments.admit(assignments, *ASSIGNMENTS.schema.names)
        increments = sum_by_arm(
            assignment_cohorts(new_assignments), self.days.keys, new=F.lit(1)
        )
        # A late row also changes all later days, so each affected experiment is fully recomputed.
        self.days.merge(increments, on=["experiment_id"], derive=self._tested)

    def result(self) -> DataFrame:
        return self.days.read().drop(*arm_column_names("new"))

    def _tested(self, daily_counts: DataFrame) -> DataFrame:
        cumulative_window = Window.partitionBy("experiment_id").orderBy(
            "experiment_date"
        )
        arm_sizes = {
            f"{arm}_users": F.sum(f"{arm}_new").over(cumulative_window) for arm in ARMS
        }
        srm_results = planned_sample_ratio_test(
            daily_counts.withColumns(arm_sizes), self._plans, self._defaults
        )
        derived_columns = {
            "chi_square": F.col("srm_chi_square"),
            "alert": ~F.col("srm_passed"),
        }
        return srm_results.withColumns(derived_columns)
