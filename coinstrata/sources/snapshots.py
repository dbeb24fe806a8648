"""Versioned storage for data that is fully replaced on each write, such as running totals and trained models.

Each version has its own folder, and readers use the latest committed one. They therefore never see
a partial write, and an interrupted write leaves the previous version current.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coinstrata.sources.scratch import create_local_df
from coinstrata.sources.storage import Folder, ManagedFolder

_COMMIT_MARKER = "_READY"
_RETAINED_VERSIONS = 3


class VersionedFolder:
    """Manages numbered versions under ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: list[ManagedFolder] = []

    def version(self) -> int | None:
        """Return the latest committed version number, or None if nothing has been committed."""
        return max(self._complete_versions(), default=None)

    def newest_path(self) -> str | None:
        """Return the path of the latest committed version, or None if nothing has been committed."""
        versions = self._complete_versions()
        return f"{self.path}/{versions[max(versions)]}" if versions else None

    def note(self) -> str:
        """Return the note stored with the latest committed version."""
        path = self.newest_path()
        return Folder(self.spark, path).read_text(_COMMIT_MARKER) if path else ""

    @contextmanager
    def new_version(self, version: int | None = None, note: str = "") -> Iterator[str]:
        """Yield an empty folder's path and commit it on success as ``version`` (the next number by default).

        Old versions beyond the retention limit are deleted only if this instance wrote them.
        """
        if version is None:
            version = (self.version() or 0) + 1
        folder = ManagedFolder(Folder(self.spark, self.path), f"v{version}")
        yield folder.path
        folder.create_text(_COMMIT_MARKER, note)
        self._written.append(folder)
        if len(self._written) > _RETAINED_VERSIONS:
            self._written.pop(0).remove()

    def _complete_versions(self) -> dict[int, str]:
        names = [
            marker.partition("/")[0]
            for marker in Folder(self.spark, self.path).glob(f"v*/{_COMMIT_MARKER}")
        ]
        return {int(name[1:].rpartition("-")[0]): name for name in names}


class SnapshotTable(VersionedFolder):
    """An unpartitioned Parquet table where every write creates a new version."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if the table has never been written."""
        path = self.newest_path()
        return (
            self.spark.read.schema(self.schema).parquet(path)
            if path
            else create_local_df(self.spark, [], self.schema)
        )

    def publish(
        self, df: DataFrame, version: int | None = None, note: str = ""
    ) -> None:
        with self.new_version(version, note) as path:
            df.select(*StructType.fromDDL(self.schema).names).write.mode(
                "append"
            ).parquet(path)
