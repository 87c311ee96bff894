"""Access to a directory of shop tables and the analysis populations derived from them."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from liftframe.errors import DataQualityError
from liftframe.operators.model import assignment, outcomes
from liftframe.sources import schemas
from liftframe.sources.csv_files import read_csv
from liftframe.sources.files import SharedPath
from liftframe.sources.schemas import TableSpec

# Default as-of timestamp for reports; jobs can override it.
REPORTING_TIME = datetime(2025, 4, 28, tzinfo=timezone.utc)

# By default, a file stream ignores files more than a week older than the newest one, which could
# skip restored or moved files.
_MAX_FILE_AGE = "100000d"


class Shop:
    """Reader for tables stored as ``<table>.parquet`` or ``<table>.csv`` files or directories.

    Tables are opened lazily, so ``folder`` only needs to contain those that a job reads.
    A table is rejected if its first file is missing a column. With ``strict``, every file is
    validated, which requires reading each Parquet footer sequentially.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        strict: bool = False,
    ) -> None:
        if file_format not in ("parquet", "csv"):
            raise ValueError(f"Tables are read from parquet or csv, not {file_format}")
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self.strict = strict

    def path(self, table: TableSpec) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table.name}.{self.file_format}"

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table as stored, without deduplication."""
        if self.file_format == "csv":
            return read_csv(self.spark, self.path(table), table.schema)
        self._require_columns(table)
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def version(self, *tables: TableSpec) -> str:
        """Return a combined fingerprint of the given tables' current files."""
        return "+".join(
            SharedPath(self.spark, self.path(table)).fingerprint() for table in tables
        )

    def stream(self, table: TableSpec, files_per_batch: int = 1_000) -> DataFrame:
        """Read a Parquet table as a stream of existing and new files, regardless of file age."""
        self._require_columns(table)
        # Spark treats a plain path as a directory, whereas a glob can also match a single file.
        glob_pattern = f"{self.folder}/{{{table.name}.parquet}}"
        reader = self.spark.readStream.schema(table.schema)
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
        return reader.options(**options).parquet(glob_pattern)

    def _require_columns(self, table: TableSpec) -> None:
        """Raise if a file is missing a column, which Spark would silently fill with nulls."""
        file_columns = SharedPath(self.spark, self.path(table)).parquet_columns()
        for file, columns in file_columns if self.strict else islice(file_columns, 1):
            actual_cols = {name.lower() for name in columns}
            if missing_cols := [
                name for name in table.schema.names if name not in actual_cols
            ]:
                raise DataQualityError(
                    f"{file} lacks the columns: {', '.join(missing_cols)}"
                )

    @cached_property
    def users(self) -> DataFrame:
        """User accounts and their attributes."""
        return self.read(schemas.USERS)

    @cached_property
    def assignments(self) -> DataFrame:
        """Assignments of users to experiment variants."""
        return self.read(schemas.ASSIGNMENTS)

    @cached_property
    def events(self) -> DataFrame:
        """User activity events."""
        return self.read(schemas.EVENTS)

    @cached_property
    def orders(self) -> DataFrame:
        """Orders and their amounts."""
        return self.read(schemas.ORDERS)

    @property
    def base_tables(self) -> dict[str, DataFrame]:
        """The users, assignments, events and orders tables, keyed by name."""
        return {feed: getattr(self, feed) for feed in schemas.BASE_TABLES}

    @cached_property
    def experiments(self) -> DataFrame:
        """One row per experiment with at least one assignment."""
        return assignment.distinct_experiment_ids(self.assignments)

    @cached_property
    def units(self) -> DataFrame:
        """The distinct assignments of known, active users, with attributes and funnel flags."""
        return outcomes.build_units(
            self.users, self.assignments, outcomes.event_flags(self.events)
        )

    @cached_property
    def units_with_revenue(self) -> DataFrame:
        """:attr:`units` with per-user order totals."""
        flags = outcomes.event_flags(self.events)
        return outcomes.build_units(self.users, self.assignments, flags, self.orders)

    @cached_property
    def members(self) -> DataFrame:
        """Each experiment's users, in the arm of their earliest valid assignment."""
        return assignment.members(self.assignments)
