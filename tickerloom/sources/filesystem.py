"""File operations for any Hadoop-compatible file system accessible to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def last_match(self) -> str | None:
        """Treat the path as a glob and return the last matching file name in sort order, if any."""
        matches = self._system.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def move_to(self, path: str) -> None:
        """Rename the file or folder. The destination must not already exist."""
        target = HadoopPath(self._spark, path)
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"{self._path.toString()} could not be moved to {path}"
            )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Never overwrites."""
        parent = self._path.getParent().toString()
        temp_path = HadoopPath(self._spark, f"{parent}/.{uuid.uuid4().hex}.draft")._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path.toString()} was written by another job")


class ManagedFolder(HadoopPath):
    """A uniquely named temporary folder. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/tickerloom-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
