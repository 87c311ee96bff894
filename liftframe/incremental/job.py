"""Base class for incremental jobs, which apply each batch exactly once."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftframe.sources.state_tables import KeyedTable, AppendOnlyTable
from liftframe.sources.store import StateStore

logger = logging.getLogger(__name__)


class IncrementalJob(ABC):
    """A job that stores all its state in ``state_dir``. Reuse the same directory to resume it."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.store = StateStore(spark, state_dir)

    def deliver(self, batch_id: str, *rows: DataFrame, **options: bool) -> bool:
        """Merge a batch atomically. Return ``False`` if ``batch_id`` was already applied."""
        if self._has(batch_id):
            logger.info(
                "Skipping %s, which %s has already", batch_id, self.store.folder
            )
            return False
        with self.store.commit(batch_id):
            self.merge(*rows, **options)
        logger.info("Merged %s into %s", batch_id, self.store.folder)
        return True

    def compact(self) -> None:
        """Compact the small files written by successive batches, without changing any rows."""
        with self.store.commit():
            for table in vars(self).values():
                if isinstance(table, (AppendOnlyTable, KeyedTable)):
                    table.compact()

    @abstractmethod
    def merge(self, *rows: DataFrame) -> None:
        """Write the changes for one batch. Called by :meth:`deliver` inside a commit."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last batch."""

    def _has(self, batch_id: str) -> bool:
        return batch_id in self.store.deliveries


def deliveries(
    rows: DataFrame, timestamp_col: str, cutoffs: Sequence[datetime]
) -> dict[str, DataFrame]:
    """Split rows into named batches at the cutoffs; null timestamps go in the last batch."""
    timestamp, cutoffs = F.col(timestamp_col), sorted(cutoffs)
    return {
        f"../{cutoffs[0].isoformat()}": rows.filter(timestamp < cutoffs[0]),
        **{
            f"{start.isoformat()}/{end.isoformat()}": rows.filter(
                (timestamp >= start) & (timestamp < end)
            )
            for start, end in pairwise(cutoffs)
        },
        f"{cutoffs[-1].isoformat()}/..": rows.filter(
            (timestamp >= cutoffs[-1]) | timestamp.isNull()
        ),
    }
