"""Merge-on-read tables that streaming jobs update by appending only changed rows.

Each new row version is appended alongside the old one, and the table's ``combine`` function resolves them at read
time. It must be insensitive to row order and duplicates so that replaying a micro-batch is idempotent. Periodic
calls to ``compact`` persist the merged result. Until then, other Parquet readers may see multiple versions of a row.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from coinstrata.sources.scratch import materialized
from coinstrata.sources.snapshots import SnapshotTable
from coinstrata.sources.tables import (
    CalendarPartitionedTable,
    DatePartitionedTable,
    Transform,
)

_UNMERGED = "_UNMERGED"


class MergeOnReadTable(DatePartitionedTable):
    """A date-partitioned merge-on-read table.

    A marker file flags partitions that may hold multiple row versions. Other partitions are read without merging.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str,
        combine: Transform,
    ):
        super().__init__(spark, path, schema, date_column)
        self.combine = combine

    def add_changes(self, df: DataFrame) -> list[date]:
        """Append changed rows without reading existing data, and return the affected partition dates.

        ``df`` must have one row per key and is evaluated only once.
        """
        self.recover()
        observation = Observation()
        with materialized(
            df.observe(observation, self._date_set()), self.spark
        ) as changes_df:
            dates = [] if changes_df.isEmpty() else sorted(observation.get["dates"])
            for day in self._stored_dates(dates) - self._unmerged_dates():
                self._folder(day).create_text(_UNMERGED, "")
            if dates:
                self.append(changes_df)
        return dates

    def compact(self) -> None:
        if dates := self._unmerged_dates():
            self.rewrite(dates, lambda merged_df: merged_df)

    def _read(self, dates: Collection[date]) -> DataFrame:
        unmerged_dates = self._unmerged_dates().intersection(dates)
        df = super()._read(set(dates) - unmerged_dates)
        return (
            df.union(self.combine(super()._read(unmerged_dates)).select(*self.columns))
            if unmerged_dates
            else df
        )

    def _unmerged_dates(self) -> set[date]:
        return self._dates_with(f"{self._folder_pattern()}/{_UNMERGED}")


class MergeOnReadCalendarTable(MergeOnReadTable, CalendarPartitionedTable):
    """A merge-on-read table partitioned by year, month and day."""


class MergeOnReadSnapshotTable(SnapshotTable):
    """An unpartitioned merge-on-read table.

    Changes are appended to the latest snapshot, and compaction publishes a new one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Transform):
        super().__init__(spark, path, schema)
        self.combine = combine

    def read(self) -> DataFrame:
        snapshot_df = super().read()
        return self.combine(snapshot_df).select(*snapshot_df.columns)

    def add_changes(self, df: DataFrame) -> None:
        changes_df = df.select(*StructType.fromDDL(self.schema).names)
        with materialized(changes_df, self.spark) as materialized_df:
            if not (path := self.newest_path()):
                self.publish(materialized_df.hint("rebalance"))
            elif not materialized_df.isEmpty():
                materialized_df.hint("rebalance").write.mode("append").parquet(path)

    def compact(self) -> None:
        self.publish(self.read())
