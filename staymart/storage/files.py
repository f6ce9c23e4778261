"""Minimal file operations for committing versions on any file system that Spark can write to."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object store directory. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._files.makeQualified(self._hadoop_path(self.location)).toString()

    def names_in(self, path: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        directory = self._resolve(path)
        if not self._files.exists(directory):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(directory)
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._resolve(path))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._resolve(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists.

        On HDFS, only one of two concurrent calls succeeds. On a local disk or an object store, both may succeed.
        """
        temp_path = self._resolve(f"{path}.{uuid4().hex}.pending")
        target_path = self._resolve(path)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{path}")

    def _resolve(self, path: str):
        return self._hadoop_path(f"{self.location}/{path}")
