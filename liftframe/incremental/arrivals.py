"""Detection of input files that an incremental job has not processed yet."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.shop import Shop
from liftframe.sources.schemas import TableSpec
from liftframe.sources.store import StateStore


class FileBatch:
    """New or modified table files not yet recorded in the state store; truthy if there are any."""

    def __init__(self, store: StateStore, shop: Shop, *tables: TableSpec) -> None:
        self._store = store
        self._shop = shop
        self._read = store.files
        self._new = {
            table.name: sorted(self._listed(table) - self._read) for table in tables
        }
        self.files = [file for files in self._new.values() for file in files]
        self.name = sha256("\n".join(self.files).encode()).hexdigest()[:16]

    def __bool__(self) -> bool:
        return bool(self.files)

    def has(self, table: TableSpec) -> bool:
        """Return whether the table has any new files."""
        return bool(self._new[table.name])

    def rows(self, table: TableSpec) -> DataFrame:
        """Read the table's new files. Spark prunes the other files from the scan."""
        df = self._shop.read(table)
        return (
            df.filter(_file_fingerprint().isin(self._new[table.name]))
            if self._read
            else df
        )

    def mark_read(self) -> None:
        """Record the files as processed. Call this only after all their rows are merged."""
        with self._store.commit(files=self.files):
            pass

    def _listed(self, table: TableSpec) -> set[str]:
        files_df = self._shop.spark.read.format("binaryFile").load(
            self._shop.path(table)
        )
        return {
            fingerprint
            for (fingerprint,) in files_df.select(_file_fingerprint()).collect()
        }


def _file_fingerprint() -> Column:
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    return F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_ms)
