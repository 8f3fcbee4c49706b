"""Utilities for folders and small files on the cluster's shared storage."""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, folder: str, file_name: str, content: str) -> bool:
        """Create ``folder`` with one file if it does not exist; return whether this call created it.

        The folder is written to a temporary path and renamed, so it appears atomically. A rename
        never overwrites a non-empty folder, so exactly one of several concurrent calls succeeds.
        """
        temp_folder = f"{folder}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(f"{temp_folder}/{file_name}"))
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        self._fs.rename(self._path(temp_folder), self._path(folder))
        return self.read_text(f"{folder}/{file_name}") == content

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Callers must pass only folders they created themselves."""
        self._fs.delete(self._path(folder), True)
