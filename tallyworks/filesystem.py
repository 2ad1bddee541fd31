"""Lightweight file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(jvm_path)
        self._text = self._path.toString()

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> HadoopPath:
        """Create a path from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. Use only on a directory the caller just created."""
        self._system.delete(self._path, True)

    def names(self, pattern: str) -> list[str]:
        """Return the child names that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last child name in sort order that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def move_to(self, target: HadoopPath) -> bool:
        """Rename this path unless the target exists. Return whether the rename succeeded."""
        return not target.exists() and self._system.rename(self._path, target._path)

    def read_bytes(self, limit: int | None = None) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def write_new(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []
