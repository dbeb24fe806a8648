"""Date-partitioned Parquet tables that can be rewritten repeatedly without duplicating or losing rows.

A table supports a single writer at a time and can be read by any Parquet reader.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata.operators.layout import pack_by_date, rebalance_by_date
from coinstrata.sources.files import compute_folder_digests, list_files
from coinstrata.sources.scratch import create_local_df
from coinstrata.sources.storage import Folder, ManagedFolder

Transform = Callable[[DataFrame], DataFrame]

_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_LABEL = "_LABEL"
_SINK_METADATA_FOLDER = "_spark_metadata"


class DatePartitionedTable:
    """A table with one folder per date, like ``report_date=2026-03-07``.

    ``few_rows`` marks tables whose rows per date are bounded, such as top-ten lists. Each of their
    dates is written by one task. Dates of other tables are split among tasks by size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str,
        few_rows: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self.date_column = date_column
        self.few_rows = few_rows

    @property
    def schema(self) -> str:
        return self._schema

    @property
    def columns(self) -> list[str]:
        return [*StructType.fromDDL(self.schema).names, self.date_column]

    def dates(self, start: date | None = None, end: date | None = None) -> list[date]:
        """Return the existing and pending partition dates from ``start`` to ``end``, both inclusive and optional."""
        all_dates = self._dates_with(self._folder_pattern()) | self.unsettled_dates()
        return sorted(
            day for day in all_dates if (start or date.min) <= day <= (end or date.max)
        )

    def digests(self, end: date | None = None) -> dict[date, str]:
        """Return a digest of the data file names in each partition up to ``end``. Files are listed on executors.

        Every write generates new file names, so a change by any writer alters the partition's digest.
        """
        folders = [self._folder_name(day) for day in self.dates(end=end)]
        digests = compute_folder_digests(self.spark, self.path, folders)
        staged = {
            day: stage
            for stage, dates in self._pending_stages().items()
            for day in dates
        }
        return {
            day: staged.get(day, digests[folder])
            for folder, day in zip(folders, map(_parse_partition_date, folders))
        }

    def list_data_files(self) -> DataFrame:
        """List the Parquet files in all partitions. The listing runs on executors."""
        files_df = list_files(
            self.spark, self.path, [self._folder_name(day) for day in self.dates()]
        )
        return files_df.filter(
            F.col("path").rlike(r"/[^/._][^/]*\.parquet\z")
            & ~F.col("path").contains("/_")
        )

    def unsettled_dates(self) -> set[date]:
        """Return the dates with an interrupted or in-progress rewrite. Their files may be incomplete."""
        return set().union(*self._pending_stages().values())

    def label(self, day: date, text: str) -> None:
        """Attach a label to a newly written partition. Overwriting the partition removes the label."""
        self._folder(day).create_text(_LABEL, text)

    def label_of(self, day: date) -> str | None:
        folder = self._folder(day)
        return folder.read_text(_LABEL) if folder.glob(_LABEL) else None

    def read(self) -> DataFrame:
        """Read the whole table, which is empty if it was never written. Date filters prune partitions."""
        if Folder(self.spark, f"{self.path}/{_SINK_METADATA_FOLDER}").exists():
            # Spark only uses the file sink's commit log to skip files of failed batches when scanning the table root.
            return self._scan([self.path])
        return self._read(self.dates())

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the given dates without listing files in other partitions."""
        return self._read(self._stored_dates(dates))

    def read_between(self, start: date | None, end: date | None) -> DataFrame:
        """Read from ``start`` to ``end``, both inclusive and optional, without listing files in other partitions."""
        return self._read(self.dates(start, end))

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        self.recover()
        return self._write(df, "append")["rows"]

    def append_new(
        self, df: DataFrame, keys: Sequence[str], dates: Collection[date]
    ) -> int:
        """Idempotently append rows for the given dates, skipping keys that already exist in those partitions."""
        self.recover()
        if folders := self._stored_folders(dates):
            # Spark broadcasts the keys of a small input, so a large partition is scanned but not shuffled.
            existing_keys_df = (
                self._scan(folders)
                .select(*keys)
                .join(df.select(*keys), list(keys), "left_semi")
            )
            df = df.join(existing_keys_df.distinct(), list(keys), "left_anti")
        return self._write(df, "append")["rows"]

    def replace(self, df: DataFrame, dates: Collection[date] = ()) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written.

        Partitions in ``dates`` that receive no rows are truncated; a dynamic overwrite alone would leave them stale.
        """
        self.recover()
        return self._overwrite(df, dates)

    def rewrite(
        self,
        dates: Collection[date],
        transform: Transform,
        validate: Callable[[DataFrame], None] | None = None,
        min_file_bytes: int | None = None,
    ) -> int:
        """Overwrite the given partitions with a transform of their rows and return the number of rows written.

        An overwrite deletes a partition before moving its replacement in, and here that partition is the only
        copy of the input. The output is therefore staged in full first and passed to ``validate``, which may
        raise. If the overwrite is interrupted, ``recover`` retries it from staging, and until then this class
        reads the staged rows. With ``min_file_bytes``, a partition is only split into files of at least that size.
        """
        self.recover()
        existing_dates = self._stored_dates(dates)
        df = transform(self._read(existing_dates))
        if not existing_dates:
            return self._overwrite(df, ())
        staging_folder = ManagedFolder(self._staging, "rewrite")
        try:
            df.write.mode("append").parquet(staging_folder.path)
            staged_df = self.spark.read.schema(df.schema).parquet(staging_folder.path)
            if validate:
                validate(staged_df)
        except Exception:
            staging_folder.remove()
            raise
        staging_folder.create_text(_READY, " ".join(day.isoformat() for day in dates))
        layout = None
        if min_file_bytes:
            layout = partial(
                pack_by_date,
                date_column=self.date_column,
                file_count=staging_folder.size_bytes() / min_file_bytes,
            )
        row_count = self._publish(staging_folder, staged_df, dates, layout)
        staging_folder.remove()
        return row_count

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[date]:
        """Rewrite the affected partitions as ``combine(existing_df, changes_df)`` and return their dates."""
        self.recover()
        if not self.dates():
            # With no existing rows to look up, collect the dates during the write to save a pass over the changes.
            merged_df = combine(self._scan([]), changes_df)
            return sorted(
                self._write(merged_df, "overwrite", self._date_set())["dates"]
            )
        dates = sorted(changes_df.agg(self._date_set()).first().dates)
        if dates:
            self.rewrite(dates, lambda existing_df: combine(existing_df, changes_df))
        return dates

    def recover(self) -> None:
        """Complete any interrupted rewrite. Called before every write."""
        for name, dates in self._pending_stages().items():
            staging_folder = self._staging / name
            self._publish(staging_folder, self._read_stage(staging_folder), dates)

    @property
    def _staging(self) -> Folder:
        parent, _, name = self.path.rpartition("/")
        return Folder(self.spark, f"{parent}/_staging/{name}")

    def _pending_stages(self) -> dict[str, set[date]]:
        """Map the name of each complete but unpublished staging folder to the dates it replaces."""
        staging_root = self._staging
        return {
            name: set(
                map(
                    date.fromisoformat,
                    staging_root.read_text(f"{name}/{_READY}").split(),
                )
            )
            for name in (
                marker.removesuffix(f"/{_READY}")
                for marker in staging_root.glob(f"*/{_READY}")
            )
            if not staging_root.glob(f"{name}/{_PUBLISHED}")
        }

    def _read(self, dates: Collection[date]) -> DataFrame:
        """Read known dates. Partitions being rewritten may be partially deleted, so they are read from staging."""
        pending = self._pending_stages()
        df = self._scan(self._folders(set(dates).difference(*pending.values())))
        for name, staged_dates in pending.items():
            staged_df = self._read_stage(self._staging / name)
            df = df.union(
                staged_df.filter(
                    F.col(self.date_column).isin(staged_dates.intersection(dates))
                )
            )
        return df

    def _read_stage(self, staging_folder: Folder) -> DataFrame:
        return self.spark.read.schema(
            f"{self.schema}, {self.date_column} date"
        ).parquet(staging_folder.path)

    def _publish(
        self,
        staging_folder: Folder,
        staged_df: DataFrame,
        dates: Collection[date],
        layout: Transform | None = None,
    ) -> int:
        row_count = self._overwrite(staged_df, dates, layout)
        staging_folder.create_text(_PUBLISHED, "")
        return row_count

    def _overwrite(
        self, df: DataFrame, dates: Collection[date], layout: Transform | None = None
    ) -> int:
        existing_dates = (
            self._dates_with(self._folder_pattern()).intersection(dates)
            if dates
            else set()
        )
        if not existing_dates:
            return self._write(df, "overwrite", layout=layout)["rows"]
        metrics = self._write(df, "overwrite", self._date_set(), layout=layout)
        for folder in self._folders(existing_dates.difference(metrics["dates"])):
            create_local_df(self.spark, [], self.schema).write.mode(
                "overwrite"
            ).parquet(folder)
        return metrics["rows"]

    def _write(
        self,
        df: DataFrame,
        mode: str,
        *metrics: Column,
        layout: Transform | None = None,
    ) -> dict:
        """Write ``df`` partitioned by date and return the row count as ``rows``, plus any extra ``metrics``."""
        df = self._conform(df)
        if layout:
            df = layout(df)
        elif self.few_rows:
            # AQE would coalesce this little data into a single task, which would then write every partition.
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism,
                F.unix_date(self.date_column),
            )
        else:
            df = rebalance_by_date(df, self.date_column)
        observation = Observation()
        partitions = self._partition_values()
        (
            df.observe(observation, F.count("*").alias("rows"), *metrics)
            .select(
                *df.columns[:-1],
                *(value.alias(name) for name, value in partitions.items()),
            )
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partitions)
            .parquet(self.path)
        )
        return observation.get

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns)

    def _date_set(self) -> Column:
        return F.collect_set(self.date_column).alias("dates")

    def _folder_pattern(self) -> str:
        return "/".join(f"{name}=[0-9]*" for name in self._partition_types())

    def _dates_with(self, pattern: str) -> set[date]:
        """Return the dates of the partition folders or marker files matching a glob pattern."""
        return set(
            map(_parse_partition_date, Folder(self.spark, self.path).glob(pattern))
        )

    def _folder(self, day: date) -> Folder:
        return Folder(self.spark, f"{self.path}/{self._folder_name(day)}")

    def _stored_dates(self, dates: Collection[date]) -> set[date]:
        return set(dates).intersection(self.dates()) if dates else set()

    def _stored_folders(self, dates: Collection[date]) -> list[str]:
        return self._folders(self._stored_dates(dates))

    def _folders(self, dates: Collection[date]) -> list[str]:
        return [f"{self.path}/{self._folder_name(day)}" for day in sorted(dates)]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(
                self.spark, [], f"{self.schema}, {self.date_column} date"
            )
        partition_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self._partition_types().items()
        )
        df = (
            self.spark.read.schema(f"{self.schema}, {partition_ddl}")
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.select(
            *self.columns[:-1], self._date_of_partition().alias(self.date_column)
        )

    # Mapping between dates and partition folders

    def _folder_name(self, day: date) -> str:
        return f"{self.date_column}={day.isoformat()}"

    def _partition_types(self) -> dict[str, str]:
        return {self.date_column: "date"}

    def _partition_values(self) -> dict[str, Column]:
        return {self.date_column: F.col(self.date_column)}

    def _date_of_partition(self) -> Column:
        return F.col(self.date_column)


class CalendarPartitionedTable(DatePartitionedTable):
    """A dated table whose folders are ``year=2026/month=03/day=07``."""

    def _folder_name(self, day: date) -> str:
        return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"

    def _partition_types(self) -> dict[str, str]:
        return {"year": "int", "month": "int", "day": "int"}

    def _partition_values(self) -> dict[str, Column]:
        date_parts = {"year": (F.year, 4), "month": (F.month, 2), "day": (F.day, 2)}
        return {
            name: F.lpad(extract(self.date_column), width, "0")
            for name, (extract, width) in date_parts.items()
        }

    def _date_of_partition(self) -> Column:
        return F.make_date("year", "month", "day")


def compute_cumulative_fingerprints(digests: Mapping[date, str]) -> dict[date, str]:
    """Return a running hash of the digests by date. A change affects that date's fingerprint and all later ones."""
    hasher = hashlib.blake2b(digest_size=16)
    fingerprints = {}
    for day in sorted(digests):
        hasher.update(f"{day}/{digests[day]}\n".encode())
        fingerprints[day] = hasher.hexdigest()
    return fingerprints


def _parse_partition_date(folder: str) -> date:
    return date(*map(int, re.findall(r"[=-](\d+)", folder)))
