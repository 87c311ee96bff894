"""Temporary tables in the shared directory that checkpoint the phases of a long job.

After an executor loss, only tasks from the current phase are recomputed. Shuffle files from earlier
phases can also be deleted, so peak disk usage is that of the largest phase rather than the sum of
all phases.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from liftframe.sources.workspace import materialize, materialized

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TempTables(ExitStack):
    """A context manager that drops its temporary tables on exit."""

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a temporary table and read it back."""
        with _enable_shuffle_cleanup(df.sparkSession):
            return self.enter_context(materialized(df))


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a table that remains available until the application ends."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
