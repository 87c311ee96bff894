"""Warehouse storage for the base tables and models, which analysts query by name.

Events are partitioned by UTC date and the model by experiment. Queries that filter on a date range
or an experiment can therefore skip other files using Parquet footer statistics, while
:func:`read_events_between` and :func:`read_experiment_units` use partition pruning to avoid opening
them at all. Events with extreme clock skew go to the null partition, along with those that have no
timestamp; otherwise they would create tiny partitions spanning many years.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.errors import DataQualityError
from liftframe.functions.clock import DAY, to_micros, micros_between, to_utc_date
from liftframe.functions.columns import is_true
from liftframe.operators.model import outcomes
from liftframe.operators.model.summaries import (
    SUMMARY_BUILDERS,
    ordered,
    summary_totals,
)
from liftframe.operators.quality.checks import assignment_violations
from liftframe.operators.sizing import sized_stages, max_split_bytes
from liftframe.sources.relations import read_relation, write_relation
from liftframe.sources.schemas import BASE_TABLES
from liftframe.sources.workspace import materialize, write_all, write_table

MODEL_TABLE = "user_funnel"
RELATIONS = (*BASE_TABLES, MODEL_TABLE, *SUMMARY_BUILDERS)

_EVENT_DATE = "event_date"
_MAX_CLOCK_SKEW = 31 * DAY
# Partition by a hash because an experiment ID may be empty or too long for a directory name.
_EXPERIMENT_HASH = "experiment_hash"


def model_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the unit-level model from the base tables, with revenue in exact cents."""
    flags = outcomes.event_flags(tables["events"])
    units = outcomes.build_units(
        tables["users"], tables["assignments"], flags, tables["orders"]
    )
    return units.select(outcomes.user_funnel(units).columns)


def write_model(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the result of :func:`model_rows` and read it back."""
    return write_table(model_rows(tables), folder, MODEL_TABLE)


def build_summaries(model: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Pre-aggregate the model in one scan; return the totals and the five derived summaries."""
    totals = materialize(summary_totals(model))
    return totals, {name: builder(totals) for name, builder in SUMMARY_BUILDERS.items()}


def store_warehouse(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the base tables as is, then build and write the model and summaries from them."""
    spark = tables["events"].sparkSession
    stored_tables = write_all(
        tables, folder, partial(_store, row_group_bytes=max_split_bytes(spark))
    )
    with sized_stages(*stored_tables.values()):
        stored_tables[MODEL_TABLE] = _store(
            model_rows(stored_tables), folder, MODEL_TABLE
        )
    _, summaries = build_summaries(stored_tables[MODEL_TABLE])
    return stored_tables | write_all(summaries, folder, _store)


def build_warehouse(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the deduplicated base tables and the six models, and register them as temp views."""
    deduplicated_tables = {name: df.distinct() for name, df in tables.items()}
    return _register_views(store_warehouse(deduplicated_tables, folder))


def open_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Register each relation of an existing warehouse as a temp view with the same name."""
    stored_tables = {
        name: read_relation(spark, f"{folder}/{name}") for name in RELATIONS
    }
    return _register_views(
        {name: _drop_partition_columns(df) for name, df in stored_tables.items()}
    )


def read_events_between(
    spark: SparkSession, folder: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the stored events with a UTC date from ``start_date`` to ``end_date``, inclusive."""
    events = read_relation(spark, f"{folder}/events")
    partition_filter = F.col(_EVENT_DATE).between(start_date, end_date) | F.isnull(
        _EVENT_DATE
    )
    start_time = datetime.combine(start_date, time.min, timezone.utc)
    end_time = datetime.combine(end_date, time.max, timezone.utc)
    return _drop_partition_columns(
        events.filter(
            partition_filter & F.col("event_at").between(start_time, end_time)
        )
    )


def read_experiment_units(
    spark: SparkSession, folder: str, experiment_id: str
) -> DataFrame:
    """Read the stored model rows for one experiment."""
    partition_filter = F.col(_EXPERIMENT_HASH) == F.xxhash64(F.lit(experiment_id))
    model = read_relation(spark, f"{folder}/{MODEL_TABLE}")
    return outcomes.user_funnel(
        model.filter(partition_filter & (F.col("experiment_id") == experiment_id))
    )


def write_assignments(
    assignments: DataFrame, users: DataFrame, folder: str
) -> DataFrame:
    """Write a new experiment's assignments and verify that every user appears exactly once."""
    stored_df = write_table(assignments, folder, "new_assignments")
    if not assignment_violations(users, stored_df).isEmpty():
        raise DataQualityError(
            "The stored assignments do not hold every user exactly once"
        )
    return stored_df


def _store(
    rows: DataFrame, folder: str, name: str, row_group_bytes: int | None = None
) -> DataFrame:
    partition_cols = _partition_columns(rows, name)
    return _drop_partition_columns(
        write_relation(rows, f"{folder}/{name}", partition_cols, row_group_bytes)
    )


def _partition_columns(rows: DataFrame, name: str) -> dict[str, Column]:
    if name == "events":
        return {_EVENT_DATE: _validated_event_date(rows)}
    return (
        {_EXPERIMENT_HASH: F.xxhash64("experiment_id")} if name == MODEL_TABLE else {}
    )


def _validated_event_date(events: DataFrame) -> Column:
    """Return the event's UTC date, or null if its clock skew against ``received_at`` is too large.

    Raw feeds have no ``received_at`` column, so their dates are not validated.
    """
    if "received_at" not in events.columns:
        return to_utc_date("event_at")
    clock_skew = F.abs(micros_between("event_at", "received_at"))
    return F.when(
        ~is_true(clock_skew > to_micros(_MAX_CLOCK_SKEW)), to_utc_date("event_at")
    )


def _drop_partition_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(_EVENT_DATE, _EXPERIMENT_HASH)


def _register_views(stored_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    relations = {name: stored_tables[name] for name in RELATIONS}
    relations[MODEL_TABLE] = outcomes.user_funnel(stored_tables[MODEL_TABLE])
    relations.update({name: ordered(stored_tables[name]) for name in SUMMARY_BUILDERS})
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return {name: df.sparkSession.table(name) for name, df in relations.items()}
