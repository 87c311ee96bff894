"""State store table types: append-only tables and keyed tables with one row per key.

Lookup cost scales with the batch size, not the table size. A lookup reads only the partitions that
the batch touches, and filters them by the batch's keys before any stored row is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftframe.functions.clock import (
    WEEK,
    to_micros,
    truncate_to_period,
    add_interval,
    to_utc_date,
)
from liftframe.functions.columns import ColumnOrName
from liftframe.operators.frames import join_null_safe, union_all
from liftframe.sources.files import SharedPath
from liftframe.sources.store import StateStore
from liftframe.sources.workspace import materialized

# A keyed table partition is compacted once it has more than this many change sets.
MAX_CHANGE_SETS = 16

# Larger batches use a shuffle join with the stored rows instead of broadcasting their keys.
MAX_BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table, partitioned by period on the timestamp column named by ``clock``."""

    store: StateStore
    name: str
    schema: str
    clock: str
    period: timedelta = WEEK
    partition: str = "period"

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.store.read(self.store.parts(self.name), self.schema)

    def around(
        self,
        rows: DataFrame,
        at: str,
        reach: timedelta = timedelta(0),
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Return the stored rows that may match ``rows`` by time range and join key.

        The result includes at least every stored row that matches an input row on the ``on`` columns
        and is within ``reach`` of its ``at`` timestamp. ``reach`` must not exceed one period.
        """
        if not (partitions := self.store.partitions(self.name)):
            return self.read()
        offsets = {-reach, timedelta(0), reach}
        labels = F.array(
            *[
                _period_label(add_interval(at, offset), self.period)
                for offset in offsets
            ]
        )
        partition_stats = (
            rows.select(F.explode(labels).alias("label"), F.unix_micros(at).alias("at"))
            .groupBy("label")
            .agg(
                F.min("at") - to_micros(reach),
                F.max("at") + to_micros(reach),
                F.count("*"),
            )
            .collect()
        )
        time_predicates = [
            (
                f"{self.clock} IS NULL"
                if start is None
                else f"{self.clock} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            )
            for label, start, end, _ in partition_stats
            if partitions[label]
        ]
        parts = [part for stats in partition_stats for part in partitions[stats.label]]
        candidates = self.store.read(parts, self.schema).filter(
            " OR ".join(["false", *time_predicates])
        )
        if on and sum(
            count for *_, count in partition_stats
        ) <= MAX_BROADCAST_ROWS * len(offsets):
            return join_null_safe(
                candidates, F.broadcast(rows.select(*on)), on, "left_semi"
            )
        return candidates

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows and read them back from storage to avoid recomputing them."""
        return self.store.read(self._write(rows), self.schema)

    def admit(self, rows: DataFrame, *key: str) -> DataFrame:
        """Deduplicate the rows, then append and return those whose key is not yet in the table.

        A duplicate has the same timestamp as its original however late it arrives, so only the
        batch's time range needs to be scanned.
        """
        deduplicated = rows.select(_cast_to_schema(self.schema)).distinct()
        existing_keys = self.around(rows, self.clock, on=key).select(*key)
        return self.append(
            join_null_safe(deduplicated, existing_keys, key, "left_anti")
        )

    def compact(self) -> None:
        """Compact each partition written by multiple deliveries into a single directory."""
        if fragmented_parts := _parts_to_compact(self.store, self.name):
            self._write(
                self.store.read(fragmented_parts, self.schema), fragmented_parts
            )

    def _write(self, rows: DataFrame, replaced_parts: Sequence[str] = ()) -> list[str]:
        label = _period_label(self.clock, self.period).alias(self.partition)
        labelled = rows.select(*_cast_to_schema(self.schema), label)
        return self.store.write(self.name, labelled, self.partition, replaced_parts)


@dataclass(frozen=True)
class KeyedTable:
    """A last-write-wins table with one row per key, updated at most once per commit.

    It is hash-partitioned on the ``by`` columns (default: the first key column) or, if ``period``
    is set, partitioned by the period of its first key column.
    """

    store: StateStore
    name: str
    schema: str
    keys: Sequence[str]
    by: Sequence[str] | None = None
    period: timedelta | None = None

    @property
    def is_empty(self) -> bool:
        """Whether no rows have been written yet."""
        return not self.store.parts(self.name)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return _drop_tombstones(
            self._latest(self._versions(self.store.parts(self.name)))
        )

    def matching(
        self,
        rows: DataFrame,
        on: Sequence[str] | None = None,
        committed: bool = False,
        exact: bool = True,
    ) -> DataFrame:
        """Return the stored rows matching ``rows`` on the key, or on a subset that includes ``by``.

        If ``committed`` is true, changes made in the open commit are ignored.
        If ``exact`` is false and there are too many keys to broadcast, their entire partitions are
        returned. This avoids a shuffle when the caller joins on those keys anyway.
        """
        if not (partitions := self.store.partitions(self.name)):
            return self.read()
        on = list(on or self.keys)
        lookup_keys = rows.select(_cast_to_schema(self.schema, on))
        partition_counts = dict(lookup_keys.groupBy(self._label).count().collect())
        versions = self._versions(
            [part for label in partition_counts for part in partitions[label]]
        )
        if committed:
            versions = versions.filter(F.col("_version") < self.store.version)
        if sum(partition_counts.values()) <= MAX_BROADCAST_ROWS:
            versions = join_null_safe(
                versions, F.broadcast(lookup_keys), on, "left_semi"
            )
        elif exact:
            versions = join_null_safe(versions, lookup_keys, on, "left_semi")
        return _drop_tombstones(self._latest(versions))

    def upsert(self, rows: DataFrame, delete: DataFrame | None = None) -> DataFrame:
        """Delete the keys in ``delete``, upsert ``rows``, and return the upserted rows as stored."""
        self._tidy()
        changes = [
            rows.select(*_cast_to_schema(self.schema), F.lit(False).alias("_deleted"))
        ]
        if delete is not None:
            changes.append(delete.select(*self.keys, F.lit(True).alias("_deleted")))
        versioned = union_all(changes).withColumn("_version", F.lit(self.store.version))
        return _drop_tombstones(self._versions(self._write(versioned)))

    def merge(
        self,
        rows: DataFrame,
        on: Sequence[str] | None = None,
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
        **agg_funcs: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate the rows with their :meth:`matching` stored rows, and upsert those that change.

        Non-key columns are summed unless ``agg_funcs`` specifies another aggregate function.
        ``derive`` adds any remaining columns of the table.
        """
        value_cols = [name for name in rows.columns if name not in self.keys]
        aggregates = [
            agg_funcs.get(name, F.sum)(name).alias(name) for name in value_cols
        ]
        batch_aggregates = rows.groupBy(*self.keys).agg(*aggregates)
        if self.is_empty:
            return self.upsert(derive(batch_aggregates))
        row_struct = F.struct(*_cast_to_schema(self.schema))
        with materialized(batch_aggregates) as staged:
            combined = union_all(
                [staged, self.matching(staged, on).withColumn("_before", row_struct)]
            )
            merged = combined.groupBy(*self.keys).agg(
                *aggregates, F.max("_before").alias("_before")
            )
            return self.upsert(
                derive(merged).filter(~row_struct.eqNullSafe(F.col("_before")))
            )

    def compact(self) -> None:
        """Rewrite each partition that has multiple change sets, keeping only its current rows."""
        if fragmented_parts := _parts_to_compact(self.store, self.name):
            self._write(
                self._latest(self._versions(fragmented_parts)).filter("NOT _deleted"),
                fragmented_parts,
            )

    def _tidy(self) -> None:
        """Run size-tiered compaction on partitions with more than ``MAX_CHANGE_SETS`` change sets.

        The oldest change sets are skipped while they are larger than all newer ones combined, so a
        row is rewritten only when its part at least doubles in size, or to limit the part count.
        """
        parts_to_merge = []
        for parts in self.store.partitions(self.name).values():
            if len(parts) > MAX_CHANGE_SETS:
                paths = [
                    SharedPath(self.store.spark, f"{self.store.folder}/{p}")
                    for p in parts
                ]
                sizes = [path.size() for path in paths]
                num_skipped = 0
                while num_skipped < MAX_CHANGE_SETS // 2 and sizes[num_skipped] > sum(
                    sizes[num_skipped + 1 :]
                ):
                    num_skipped += 1
                parts_to_merge += parts[num_skipped:]
        if parts_to_merge:
            self._write(self._latest(self._versions(parts_to_merge)), parts_to_merge)

    @property
    def _label(self) -> Column:
        if self.period:
            return _period_label(self.keys[0], self.period)
        bucket_cols = self.keys[:1] if self.by is None else self.by
        return F.pmod(
            F.xxhash64(F.lit(0), *bucket_cols), F.lit(self.store.buckets)
        ).cast("string")

    def _write(
        self, versions: DataFrame, replaced_parts: Sequence[str] = ()
    ) -> list[str]:
        labelled = versions.withColumn("bucket", self._label)
        return self.store.write(self.name, labelled, "bucket", replaced_parts)

    def _versions(self, parts: Sequence[str]) -> DataFrame:
        return self.store.read(parts, f"{self.schema}, _deleted boolean, _version int")

    def _latest(self, versions: DataFrame) -> DataFrame:
        if not _parts_to_compact(self.store, self.name):
            return versions
        newest_first = Window.partitionBy(*self.keys).orderBy(
            F.desc("_version"), "_deleted"
        )
        ranked = versions.withColumn("_age", F.row_number().over(newest_first))
        return ranked.filter(F.col("_age") == 1).drop("_age")


def _parts_to_compact(store: StateStore, table: str) -> list[str]:
    """Return the parts of every partition that has more than one part."""
    return [
        part
        for parts in store.partitions(table).values()
        if len(parts) > 1
        for part in parts
    ]


def _drop_tombstones(versions: DataFrame) -> DataFrame:
    return versions.filter("NOT _deleted").drop("_deleted", "_version")


def _cast_to_schema(schema: str, names: Sequence[str] | None = None) -> list[Column]:
    fields = StructType.fromDDL(schema)
    return [
        F.col(name).cast(fields[name].dataType).alias(name)
        for name in names or fields.names
    ]


def _period_label(timestamp: ColumnOrName, period: timedelta) -> Column:
    start_date = to_utc_date(truncate_to_period(timestamp, period)).cast("string")
    return F.coalesce(start_date, F.lit("undated"))
