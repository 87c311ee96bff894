"""Published daily results that are restated when late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.functions.columns import alias_columns
from liftframe.incremental.job import IncrementalJob
from liftframe.operators.frames import join_null_safe, union_all
from liftframe.operators.model.outcomes import (
    assignment_cohorts,
    build_units,
    event_flags,
)
from liftframe.operators.model.summaries import aggregate_totals
from liftframe.sources.state_tables import KeyedTable, AppendOnlyTable
from liftframe.sources.workspace import materialized

_KEY_COLUMNS = ["experiment_id", "experiment_date", "variant"]
_OLD_COLUMN_NAMES = {"assigned_users": "old_users", "purchasers": "old_purchasers"}
_DAILY_SCHEMA = """
    experiment_id string, experiment_date date, variant string, assigned_users long, purchasers long
"""
_CHANGES_SCHEMA = f"""
    {_DAILY_SCHEMA}, old_users long, old_purchasers long, outcome string,
    delivery_no int, restated_at timestamp
"""


def diff_daily_results(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two daily tables, labelling each row as inserted, deleted, updated or unchanged."""
    change_type = (
        F.when(F.isnull("old_users"), "inserted")
        .when(F.isnull("assigned_users"), "deleted")
        .when(
            F.array(*_OLD_COLUMN_NAMES) != F.array(*_OLD_COLUMN_NAMES.values()),
            "updated",
        )
        .otherwise("unchanged")
    )
    return (
        union_all([new_df, old_df.withColumnsRenamed(_OLD_COLUMN_NAMES)])
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *[
                F.max(name).alias(name)
                for name in (*_OLD_COLUMN_NAMES, *_OLD_COLUMN_NAMES.values())
            ]
        )
        .withColumn("outcome", change_type)
    )


class DailyResults(IncrementalJob):
    """Maintains counts of assigned users and purchasers per assignment date.

    Each batch consists of users, assignments and events. Users and assignments must be full
    snapshots. Events can be incremental, since earlier ones are stored as one flag per user. Only
    changed rows are written, and they are logged in ``changes``.

    If users and assignments are unchanged, pass ``recount=False`` to aggregate only the users
    whose flag changed and read only the affected dates.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        activity_schema = "user_id string, purchased int"
        self.activity = KeyedTable(self.store, "activity", activity_schema, ["user_id"])
        self.daily = KeyedTable(
            self.store, "daily", _DAILY_SCHEMA, _KEY_COLUMNS, by=["experiment_date"]
        )
        self.changes = AppendOnlyTable(
            self.store, "changes", _CHANGES_SCHEMA, "restated_at"
        )

    def merge(
        self,
        users: DataFrame,
        assignments: DataFrame,
        events: DataFrame,
        recount: bool = True,
    ) -> None:
        new_flags_df = self.activity.merge(event_flags(events), purchased=F.max)
        if recount:
            self._restate(
                self.daily.read(),
                _compute_daily_counts(users, assignments, self.activity.read()),
            )
            return
        old_flags_df = self.activity.matching(new_flags_df, committed=True)
        signed_dfs = [
            flags_df.withColumns(
                {"users": F.lit(sign), "purchased": F.col("purchased") * sign}
            )
            for flags_df, sign in ((new_flags_df, 1), (old_flags_df, -1))
        ]
        affected_dfs = [
            df.join(new_flags_df, "user_id", "left_semi") for df in (users, assignments)
        ]
        with materialized(
            _compute_daily_counts(*affected_dfs, union_all(signed_dfs))
        ) as delta_df:
            old_df = self.daily.matching(delta_df)
            sum_exprs = [F.sum(name).alias(name) for name in _OLD_COLUMN_NAMES]
            self._restate(
                old_df,
                union_all([old_df, delta_df]).groupBy(*_KEY_COLUMNS).agg(*sum_exprs),
            )

    def result(self) -> DataFrame:
        return self.daily.read()

    def since_first_delivery(self) -> DataFrame:
        """Return the current rows with their counts from the first batch and their change type."""
        initial_df = (
            self.changes.read()
            .filter(F.col("delivery_no") == 1)
            .select(*_KEY_COLUMNS, *_OLD_COLUMN_NAMES)
        )
        return diff_daily_results(initial_df, self.result()).filter(
            F.col("outcome") != "deleted"
        )

    def last_restatement(self) -> DataFrame:
        """Return the current rows with their counts before the last batch and their change type."""
        last_changes_df = self.changes.read().filter(
            F.col("delivery_no") == len(self.store.deliveries)
        )
        previous_df = last_changes_df.select(
            *_KEY_COLUMNS, "old_users", "old_purchasers", "outcome"
        )
        is_unchanged = F.isnull("outcome")
        old_count_exprs = {
            old: F.when(is_unchanged, F.col(new)).otherwise(F.col(old))
            for new, old in _OLD_COLUMN_NAMES.items()
        }
        joined_df = join_null_safe(self.result(), previous_df, _KEY_COLUMNS, "left")
        return joined_df.withColumns(old_count_exprs).fillna("unchanged", "outcome")

    def _restate(self, old_df: DataFrame, new_df: DataFrame) -> None:
        change_type = F.col("outcome")
        changes_df = self.changes.append(
            diff_daily_results(old_df, new_df)
            .filter(change_type != "unchanged")
            .withColumn("delivery_no", F.lit(len(self.store.deliveries) + 1))
            .withColumn("restated_at", F.current_timestamp())
        )
        self.daily.upsert(
            changes_df.filter(change_type != "deleted"),
            changes_df.filter(change_type == "deleted"),
        )


def _compute_daily_counts(
    users: DataFrame, assignments: DataFrame, activity: DataFrame
) -> DataFrame:
    units_df = assignment_cohorts(build_units(users, assignments, activity))
    count_cols = alias_columns(assigned_users="users", purchasers="purchased")
    return aggregate_totals(units_df, _KEY_COLUMNS).select(*_KEY_COLUMNS, *count_cols)
