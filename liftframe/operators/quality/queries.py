"""Data quality checks and audits over a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftframe.operators.frames import union_all
from liftframe.operators.quality import audits, checks
from liftframe.shop import Shop
from liftframe.sources.schemas import EVENTS, EXPOSURES, ORDERS, USERS


def invalid_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignment rows whose variant is neither control nor treatment."""
    return checks.invalid_variants(Shop(spark, data_dir).assignments)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated user, event and order ids."""
    shop = Shop(spark, data_dir)
    return union_all(
        checks.duplicate_keys(shop.read(table), table)
        for table in (USERS, EVENTS, ORDERS)
    )


def assignment_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users assigned more than once within an experiment, or never assigned."""
    shop = Shop(spark, data_dir)
    return checks.assignment_violations(shop.users, shop.assignments)


def missing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arms that have no units to analyse."""
    shop = Shop(spark, data_dir)
    return checks.missing_variants(shop.users, shop.assignments, shop.events)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each base table's rows, distinct rows and rows without a known user."""
    return checks.table_counts(Shop(spark, data_dir).base_tables)


def population_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each variant's analysed assignments and those excluded at each step."""
    shop = Shop(spark, data_dir)
    return audits.population_attrition(shop.users, shop.assignments, shop.events)


def purchase_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase events and orders that have no counterpart within five minutes."""
    shop = Shop(spark, data_dir)
    return audits.purchase_order_reconciliation(shop.events, shop.orders)


def event_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by ingestion delay, per received date and device."""
    shop = Shop(spark, data_dir)
    return audits.event_delay_audit(shop.users, shop.events)


def exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users whose exposures are missing, mismatched, early or without an assignment."""
    shop = Shop(spark, data_dir)
    return audits.exposure_audit(shop.assignments, shop.read(EXPOSURES))
