"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. A missing directory lists as empty; other errors propagate."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The directory's fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory exists and contains an entry with this name."""
        return self._system.exists(self._new_path(self._path, name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._entries(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.address}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _entries(self, pattern: str) -> Sequence[Any]:
        if not self.exists():
            return []
        if not self._system.getFileStatus(self._path).isDirectory():
            raise NotADirectoryError(self.address)
        return self._system.listStatus(
            self._path, getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )
