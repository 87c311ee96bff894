"""Entry points that run the incremental jobs against a directory of shop tables.

Each job stores its state in ``output_dir``, which defaults to a new shared directory. Given the
directory of a previous run, it resumes from that state and merges only new or replaced input files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftframe.functions.clock import WEEK
from liftframe.incremental.arrivals import FileBatch
from liftframe.incremental.assignment_registry import AssignmentRegistry
from liftframe.incremental.daily_results import DailyResults
from liftframe.incremental.job import deliveries
from liftframe.incremental.order_book import OrderCdcJob
from liftframe.incremental.readout_history import ReadoutHistory
from liftframe.incremental.user_outcomes import UserOutcomes
from liftframe.shop import REPORTING_TIME, Shop
from liftframe.sources.schemas import ASSIGNMENTS, EVENTS, ORDER_CHANGES, ORDERS, USERS
from liftframe.sources.workspace import new_output_dir

DEFAULT_BATCH_CUTOFFS = (REPORTING_TIME - 5 * WEEK, REPORTING_TIME - 2 * WEEK)


def user_outcomes_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert events and orders, one period at a time, into a table with one outcome row per user."""
    shop = Shop(spark, data_dir)
    job = UserOutcomes(spark, output_dir or new_output_dir(spark, "user_outcomes"))
    if batch := FileBatch(job.store, shop, EVENTS, ORDERS):
        orders_by_period = deliveries(batch.rows(ORDERS), "ordered_at", cutoffs)
        for period, events in deliveries(
            batch.rows(EVENTS), "received_at", cutoffs
        ).items():
            job.deliver(f"{period} of {batch.name}", events, orders_by_period[period])
        batch.mark_read()
    return job.result()


def first_assignment_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert assignments, one period at a time, into a registry of each user's first arm."""
    shop = Shop(spark, data_dir)
    job = AssignmentRegistry(
        spark, output_dir or new_output_dir(spark, "assignment_registry")
    )
    if batch := FileBatch(job.store, shop, ASSIGNMENTS):
        for period, assignments in deliveries(
            batch.rows(ASSIGNMENTS), "assigned_at", cutoffs
        ).items():
            job.deliver(f"{period} of {batch.name}", assignments)
        batch.mark_read()
    return job.result()


def order_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the base orders, then apply their CDC inserts, updates and deletes."""
    shop = Shop(spark, data_dir)
    job = OrderCdcJob(spark, output_dir or new_output_dir(spark, "order_book"))
    for table, apply_batch in ((ORDERS, job.load), (ORDER_CHANGES, job.deliver)):
        if batch := FileBatch(job.store, shop, table):
            apply_batch(batch.name, batch.rows(table))
            batch.mark_read()
    return job.result()


def daily_results_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = REPORTING_TIME - WEEK,
) -> DataFrame:
    """Publish daily results as of a cutoff, then backfill later events and report the restatements."""
    shop = Shop(spark, data_dir)
    job = DailyResults(spark, output_dir or new_output_dir(spark, "daily_results"))
    if batch := FileBatch(job.store, shop, USERS, ASSIGNMENTS, EVENTS):
        needs_recount = batch.has(USERS) or batch.has(ASSIGNMENTS)
        for period, events in deliveries(
            batch.rows(EVENTS), "received_at", [cutoff]
        ).items():
            batch_name = f"{period} of {batch.name}"
            job.deliver(
                batch_name, shop.users, shop.assignments, events, recount=needs_recount
            )
            needs_recount = False
        batch.mark_read()
    return job.since_first_delivery()


def readout_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot each arm's end-of-day counts for every date on which events were received."""
    shop = Shop(spark, data_dir)
    job = ReadoutHistory(spark, output_dir or new_output_dir(spark, "readout_history"))
    job.deliver(
        shop.version(USERS, ASSIGNMENTS, EVENTS),
        shop.users,
        shop.assignments,
        shop.events,
    )
    return job.result()
