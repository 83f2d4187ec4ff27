"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        location = self._to_path(str(path))
        self._fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString()

    def file_names(self) -> list[str]:
        """Return the sorted names of the files directly in this folder."""
        return sorted(
            entry.getPath().getName() for entry in self._entries() if entry.isFile()
        )

    def folder_names(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match by name, if any. Only that name is fetched from the JVM."""
        matches = self._fs.globStatus(
            self._to_path(f"{literal_path(self.path)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _entries(self) -> list:
        return (
            list(self._fs.listStatus(self._location))
            if self._fs.exists(self._location)
            else []
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._to_path(self._location, f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._to_path(self._location, name)
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder immediately instead of on exit."""
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)
