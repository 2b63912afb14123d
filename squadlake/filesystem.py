"""Minimal file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A path to a file or directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme even if the path omitted it."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def create(self, content: str | bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the directory's files that end in ``old_suffix`` to end in ``new_suffix``."""
        for name in self.names():
            if name.endswith(old_suffix):
                self._child(name).move_to(
                    self._child(name.removesuffix(old_suffix) + new_suffix)
                )

    def _child(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._path.toString()}/{name}")

    def move_to(self, target: StoragePath) -> None:
        """Move the file or directory to ``target`` on the same file system."""
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri()} to {target.uri()}")
