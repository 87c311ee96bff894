"""Base class for running incremental jobs on Structured Streaming."""

from __future__ import annotations

from abc import abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from liftframe.incremental.job import IncrementalJob

BATCHES_PER_COMPACTION = 200


class StreamJob(IncrementalJob):
    """An incremental job that processes streaming micro-batches.

    The stream checkpoint is stored in the job's state directory. On restart, Spark replays the
    unfinished batch with the same batch ID, and the job skips it if it was already committed.
    """

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the streams into the input rows for :meth:`merge`."""

    def start(self, *streams: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start the streaming query in the background, with optional Spark trigger options.

        To read the last committed result while it runs, create a second instance of the job on
        the same state directory.
        """
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.store.folder}/_stream")
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def _has(self, batch_name: str) -> bool:
        # Only the last batch is ever replayed, so there is no need to read earlier batch names.
        return batch_name == self.store.last_delivery

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.deliver(f"batch-{batch_id}", batch_df)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.compact()
