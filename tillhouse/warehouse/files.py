"""Hadoop file system operations that PySpark does not expose."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and directories that match a glob."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, without treating its path as a glob."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file, raising `OSError` on failure."""
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}.")

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_whole(self, directory: str, name: str, text: str) -> bool:
        """Create a small file atomically by renaming a temporary file. Return False if the target already exists."""
        temp_path = self._path(f"{directory}/.{uuid.uuid4().hex}")
        target_path = self._path(f"{directory}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
