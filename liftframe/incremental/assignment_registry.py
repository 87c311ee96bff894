"""Incrementally maintained table of assignments, deduplicated by experiment and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.incremental.job import IncrementalJob
from liftframe.operators.model.assignment import (
    first_assignment_per_arm,
    resolve_first_assignment,
    is_valid_assignment,
)
from liftframe.sources.schemas import ASSIGNMENTS
from liftframe.sources.state_tables import KeyedTable, AppendOnlyTable
from liftframe.sources.workspace import run_concurrently

_REGISTRY_SCHEMA = (
    "experiment_id string, user_id string, control_at timestamp, treatment_at timestamp"
)


class AssignmentRegistry(IncrementalJob):
    """Keeps each user's earliest valid assignment and writes invalid rows to ``quarantine``.

    The state is the minimum timestamp per arm, so duplicate rows and out-of-order batches do not
    affect the result.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        quarantine_schema = f"{ASSIGNMENTS.schema.toDDL()}, reason string"
        self.quarantine = AppendOnlyTable(
            self.store, "quarantine", quarantine_schema, "assigned_at"
        )
        self.registry = KeyedTable(
            self.store, "registry", _REGISTRY_SCHEMA, ["user_id", "experiment_id"]
        )

    def merge(self, assignments: DataFrame) -> None:
        reason = (
            F.when(F.isnull("user_id"), "no_user")
            .when(F.isnull("assigned_at"), "no_time")
            .otherwise("invalid_variant")
        )
        invalid_df = assignments.filter(~is_valid_assignment()).withColumn(
            "reason", reason
        )
        earliest_df = first_assignment_per_arm(assignments)
        run_concurrently(
            self.store.spark,
            lambda: self.quarantine.admit(invalid_df, *ASSIGNMENTS.schema.names),
            lambda: self.registry.merge(
                earliest_df, control_at=F.min, treatment_at=F.min
            ),
        )

    def result(self) -> DataFrame:
        return resolve_first_assignment(self.registry.read())
