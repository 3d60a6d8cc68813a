"""Basic file operations for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def _matches(self, pattern: str):
        """Return the file statuses that match a glob pattern. Hadoop sorts them by path."""
        return self._system.globStatus(self._child(pattern)) or []

    def uri(self) -> str:
        return self._root.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def is_file(self) -> bool:
        return self._system.isFile(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory, recursively."""
        return (
            self._system.getContentSummary(self._root).getLength()
            if self.exists()
            else 0
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [_relative_path(status, pattern) for status in self._matches(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last matching relative path in sort order, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return _relative_path(matches[-1], pattern) if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._system.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._system.delete(child, True)

    def _new_child(self, prefix: str):
        child = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(child)
        return child


def _relative_path(status, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
