"""Path operations on any file system accessible through the session's Hadoop configuration."""

import json
from collections.abc import Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A path to a directory or a small marker file. Table data never passes through this class."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def usage(self) -> tuple[int, int]:
        """Return the number of files under this path and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def glob(self, pattern: str) -> Iterator[str]:
        """Return the paths under this directory that match the glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return (status.getPath().toString() for status in statuses)

    def write_json(self, content: Any) -> None:
        """Atomically create a JSON marker file."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not create {self}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class OwnFolder(StoragePath):
    """A newly created, uniquely named directory. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self.make_folder()

    def remove(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the file named ``first`` if given."""
        if first:
            self._fs.delete((self / first)._path, False)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
