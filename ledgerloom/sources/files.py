"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any process."""
        return self._system.makeQualified(self._new_path(self.path)).toUri().toString()

    def _at(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each path that matches a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._at(pattern)) or ()
        ]

    def read(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._at(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder inside ``parent``, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/ledgerloom-{uuid.uuid4().hex}")
        self._own = self._new_path(self.path)
        self._system.mkdirs(self._own)
        self._system.deleteOnExit(self._own)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._own)
        self._system.delete(self._own, True)
