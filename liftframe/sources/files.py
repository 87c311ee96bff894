"""Small-file I/O and directory listing on any file system accessible to Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from io import BytesIO

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

# A Parquet file ends with its footer, a 4-byte footer length and a 4-byte magic number.
_PARQUET_TRAILER_BYTES = 8


class SharedPath:
    """A path on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when files at or under this path are added, removed or replaced."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()}-{summary.getLength()}-{modified_at}"

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def parquet_columns(self) -> Iterator[tuple[str, list[str]]]:
        """Yield the path and column names of each Parquet file at or under this path.

        Only the footers are read, which is much faster than running a Spark job.
        """
        if not self.exists():
            return
        depth = self._system.makeQualified(self._path).depth()
        files = self._system.listFiles(self._path, True)
        while files.hasNext():
            status = files.next()
            path, size = status.getPath(), status.getLen()
            relative_segments = path.toUri().getPath().split("/")[depth + 1 :]
            if size and not any(
                name.startswith(("_", ".")) for name in relative_segments
            ):
                with closing(self._system.open(path)) as stream:
                    stream.seek(size - _PARQUET_TRAILER_BYTES)
                    length = (
                        int.from_bytes(stream.readNBytes(4), "little")
                        + _PARQUET_TRAILER_BYTES
                    )
                    stream.seek(size - length)
                    footer = BytesIO(stream.readNBytes(length))
                yield path.toString(), pq.read_schema(footer).names

    def create_text(self, text: str) -> None:
        """Atomically create a UTF-8 file, failing if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def delete(self) -> None:
        """Recursively delete a directory created by this run."""
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Mark a directory created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
