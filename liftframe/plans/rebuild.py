"""Atomic rebuild of the warehouse from raw CSV files.

Each accepted batch is written as a release in a new directory, and a single commit then makes it
the current release. Readers therefore always see the four tables and six models of one batch, and
are unaffected by a rejected or interrupted run. The files are parsed once for validation and, if
accepted, again for writing, so no staging copy is needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.errors import DataQualityError
from liftframe.functions.columns import to_indicator, alias_columns, total
from liftframe.operators.frames import union_all
from liftframe.plans.warehouse import open_warehouse, store_warehouse
from liftframe.sources.csv_files import read_csv
from liftframe.sources.files import SharedPath
from liftframe.sources.schemas import BASE_TABLES, FEED_SCHEMAS, TEXT
from liftframe.sources.store import StateStore
from liftframe.sources.workspace import materialize


def rebuild_warehouse(spark: SparkSession, raw_dir: str, folder: str) -> DataFrame:
    """Run :func:`attempt_rebuild` and raise an error naming any feeds with duplicate keys."""
    audit = attempt_rebuild(spark, raw_dir, folder)
    if failed_feeds := audit.filter(F.col("duplicate_keys") > 0).collect():
        details = ", ".join(
            f"{row.feed} ({row.duplicate_keys})" for row in sorted(failed_feeds)
        )
        raise DataQualityError(
            f"Nothing was published, as keys are repeated in: {details}"
        )
    return audit


def attempt_rebuild(spark: SparkSession, raw_dir: str, folder: str) -> DataFrame:
    """Publish ``users.csv``, ``assignments.csv``, ``events.csv`` and ``orders.csv`` as a release.

    Returns each feed's ``records``, ``multiline_records`` and ``duplicate_keys``, plus a
    ``published`` flag. The batch is published only if it has no duplicate keys. A mismatched header
    or malformed value raises an error.
    """
    paths = {feed: f"{raw_dir}/{feed}.csv" for feed in FEED_SCHEMAS}
    tables = {
        feed: read_csv(spark, path, FEED_SCHEMAS[feed]) for feed, path in paths.items()
    }
    fingerprints = {
        path: SharedPath(spark, path).fingerprint() for path in paths.values()
    }
    audit = materialize(union_all(_audit_feed(feed, df) for feed, df in tables.items()))
    if is_valid := audit.filter(F.col("duplicate_keys") > 0).isEmpty():
        store = StateStore(spark, folder)
        release = f"release-{store.version:08d}-{uuid.uuid4().hex[:8]}"
        with store.commit(release):
            store_warehouse(tables, f"{store.folder}/{release}")
            _require_unchanged(spark, fingerprints)
    return audit.drop("parsed_values").withColumn("published", F.lit(is_valid))


def open_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Register and return the current release's relations as temp views; empty if there is none."""
    release = StateStore(spark, folder).last_delivery
    return open_warehouse(spark, f"{folder}/{release}") if release else {}


def _audit_feed(feed: str, rows: DataFrame) -> DataFrame:
    string_cols = [field.name for field in rows.schema if field.dataType == TEXT]
    key_cols = [key] if (key := BASE_TABLES[feed].key) else []
    # Spark skips parsing pruned columns, so count the non-string values to force their validation.
    non_null_count = sum(
        to_indicator(F.isnotnull(name))
        for name in rows.columns
        if name not in string_cols
    )
    counts_by_key = rows.groupBy(*key_cols).agg(
        *alias_columns(
            copies=F.count("*"),
            multiline=F.count_if(F.concat_ws("", *string_cols).rlike("[\r\n]")),
            parsed_values=F.sum(non_null_count),
        )
    )
    return counts_by_key.agg(
        *alias_columns(
            feed=F.lit(feed),
            records=total("copies"),
            multiline_records=total("multiline"),
            duplicate_keys=F.count_if((F.col("copies") > 1) & F.lit(bool(key_cols))),
            parsed_values=total("parsed_values"),
        )
    )


def _require_unchanged(spark: SparkSession, fingerprints: dict[str, str]) -> None:
    for path, fingerprint in fingerprints.items():
        if SharedPath(spark, path).fingerprint() != fingerprint:
            raise DataQualityError(
                f"Nothing was published, as {path} changed after it was checked"
            )
