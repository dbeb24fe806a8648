"""Lightweight Hadoop FileSystem operations that use the same URI schemes and credentials as Spark's readers."""

import time
from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A folder in shared storage. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(path)
        self._filesystem = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._filesystem.makeQualified(input_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._filesystem.exists(self._location)

    def size_bytes(self) -> int:
        return self._filesystem.getContentSummary(self._location).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries matching ``pattern``."""
        statuses = self._filesystem.globStatus(
            self._hadoop_path(self._location, pattern)
        )
        if not statuses:
            return []
        # Listings can span years of date folders. Fetch one "{first,second}" string to avoid Py4J calls per path.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{listing[1:-1]}".split(f",{self.path.rstrip('/')}/")[1:])

    def read_text(self, name: str) -> str:
        stream = self._filesystem.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._hadoop_path(self._location, f".{name}.draft")
        stream = self._filesystem.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._hadoop_path(self._location, name))

    def _rename(self, source: object, target: object) -> None:
        if not self._filesystem.rename(source, target):
            raise OSError(f"Could not create {target}")

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)


class ManagedFolder(Folder):
    """A folder created by this run under ``parent``. Only managed folders support deletion and file reordering."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self._filesystem.mkdirs(self._location)

    def date_in_order(self, file_names: Sequence[str]) -> None:
        """Set increasing modification times on the files, in the order of ``file_names``."""
        for mtime_ms, name in enumerate(file_names, time.time_ns() // 1_000_000):
            file_path = self._hadoop_path(self._location, name)
            self._filesystem.setTimes(file_path, mtime_ms, -1)
            if (
                self._filesystem.getFileStatus(file_path).getModificationTime()
                != mtime_ms
            ):
                # Object stores ignore setTimes, but renaming a file sets its modification time to the current time.
                self._rename(
                    file_path, self._hadoop_path(self._location, f"{mtime_ms}-{name}")
                )

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._location)
