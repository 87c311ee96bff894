"""Parquet tables that a job updates in one atomic commit per delivery.

Plain Parquet supports neither MERGE nor transactions, so every write goes to a new directory and a
small commit file lists the directories (parts) that make up each table. A failed job leaves only
unreferenced directories, and readers never see a partially applied delivery. Nothing is
overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from liftframe.sources.files import SharedPath

# Number of hash buckets for the keyed tables of a new store.
BUCKETS_CONFIG_KEY = "spark.liftframe.stateBuckets"
DEFAULT_BUCKETS = 16

_COMMIT_NUMBERS = range(1, 10**8)


class StateStore:
    """A directory of partitioned tables with a commit log of the applied deliveries."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._records: list[dict] = []
        self._load()

    @contextmanager
    def commit(
        self, delivery: str | None = None, files: Sequence[str] = ()
    ) -> Iterator[None]:
        """Atomically commit all writes in the ``with`` block, or roll back if it fails."""
        try:
            yield
            self.last_delivery = delivery or self.last_delivery
            state = {"last_delivery": self.last_delivery, "buckets": self.buckets}
            state |= {
                "parts": self._parts,
                "record": {"delivery": delivery, "files": list(files)},
            }
            self._commit_file(self.version).create_text(json.dumps(state))
        except BaseException:
            self._load()
            raise
        self.version += 1

    @property
    def deliveries(self) -> list[str]:
        """The names of all applied deliveries, in commit order."""
        return [record["delivery"] for record in self._history() if record["delivery"]]

    @property
    def files(self) -> set[str]:
        """The input files recorded as processed in the commit log."""
        return {file for record in self._history() for file in record["files"]}

    def parts(self, table: str) -> list[str]:
        """Return a table's data directories, relative to the store root."""
        return self._parts.get(table, [])

    def partitions(self, table: str) -> dict[str, list[str]]:
        """Return a table's parts grouped by partition value, oldest first."""
        parts_by_partition = defaultdict(list)
        for part in self.parts(table):
            parts_by_partition[part.rpartition("=")[2]].append(part)
        return parts_by_partition

    def read(self, parts: Sequence[str], schema: str) -> DataFrame:
        """Read the given parts as a snapshot that is unaffected by later commits."""
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.folder}/{part}" for part in parts]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        replaced_parts: Sequence[str] = (),
    ) -> list[str]:
        """Write rows in place of ``replaced_parts`` within a commit, and return the new parts."""
        write_dir = f"{table}/{self.version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{write_dir}"
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        df.hint("rebalance", partition_col).write.parquet(
            path, "errorifexists", partition_col
        )
        names = SharedPath(self.spark, path).names()
        removed = set(replaced_parts)
        added = [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{partition_col}=")
        ]
        self._parts[table] = [
            *(part for part in self.parts(table) if part not in removed),
            *added,
        ]
        return added

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/_commits/{version:08d}.json")

    def _history(self) -> list[dict]:
        """Return the commit records. They are loaded lazily, as streaming jobs never need them."""
        for version in range(len(self._records) + 1, self.version):
            self._records.append(
                json.loads(self._commit_file(version).read_text())["record"]
            )
        return self._records

    def _load(self) -> None:
        # Commit numbers are contiguous, so binary search finds the latest without listing them all.
        latest_version = bisect_left(
            _COMMIT_NUMBERS,
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )
        buckets = int(self.spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS)))
        state = {"last_delivery": None, "buckets": buckets, "parts": {}}
        if latest_version:
            state = json.loads(self._commit_file(latest_version).read_text())
        self.version: int = latest_version + 1
        self.last_delivery: str | None = state["last_delivery"]
        self.buckets: int = state["buckets"]
        self._parts: dict[str, list[str]] = state["parts"]
