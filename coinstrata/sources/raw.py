"""Bronze layer: whole JSON files under ``raw/YYYY/MM/DD/``, exposed as rows of path, landing time and body."""

from collections.abc import Collection
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.functions.paths import relative_path
from coinstrata.sources.files import list_files, read_text_files, write_text_files
from coinstrata.sources.scratch import create_local_df
from coinstrata.sources.storage import Folder

_RAW_PREFIX = "raw/"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"


class RawFileStore:
    """Reads and writes the raw files in the fully qualified landing ``folder``.

    The ``path`` column starts with ``raw/`` regardless of the folder name, so tables stay valid if it is renamed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def dates(self) -> list[date]:
        """Return the dates that have a folder, skipping folders whose names are not valid dates."""
        dates = []
        for folder in Folder(self.spark, self.folder).glob(_DATE_FOLDER_GLOB):
            with suppress(ValueError):
                dates.append(date(*map(int, folder.split("/"))))
        return dates

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the ``.json`` files for the given dates."""
        return self._read(
            [format_date_folder(day) for day in self.dates() if day in dates], ".json"
        )

    def read_all(self) -> DataFrame:
        """Read every file in the landing folder, including files that do not match the expected layout."""
        return self._read(
            [""] if Folder(self.spark, self.folder).exists() else [],
            "",
            levels_above_dates=3,
        )

    def list_passed_over(self, dates: Collection[date]) -> DataFrame:
        """List the empty and hidden ``.json`` files that ``stream`` skips for the given dates."""
        return self._list_passed_over(
            [format_date_folder(day) for day in dates], ".json"
        )

    def read_listed(self, listing_df: DataFrame) -> DataFrame:
        return read_text_files(self.folder, listing_df).withColumn(
            "path", F.concat(F.lit(_RAW_PREFIX), "path")
        )

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Stream ``.json`` files from all date folders as they land, excluding empty and hidden files.

        An empty heartbeat source forces a micro-batch on every trigger, so a job can check for the skipped files.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        files_df = self._as_raw_files(
            reader.load(f"{self.folder}/{_DATE_FOLDER_GLOB}", pathGlobFilter="*.json")
        )
        heartbeat_df = self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return files_df.unionByName(
            heartbeat_df.filter(F.col("value") < 0).select(), allowMissingColumns=True
        )

    def write(self, files_df: DataFrame) -> int:
        """Write each row's ``body`` to its relative ``path`` and return the number of files written.

        Each file is written atomically, and task retries are idempotent.
        """
        path = F.col("path")
        is_valid_path = path.startswith(_RAW_PREFIX) & ~F.array_contains(
            F.split(path, "/"), ".."
        )
        path_error = F.raise_error(
            F.concat(F.lit("Refusing to write outside the raw folder: "), path)
        )
        subpath = F.when(
            is_valid_path, F.substr(path, F.lit(len(_RAW_PREFIX) + 1))
        ).otherwise(path_error)
        return write_text_files(self.folder, files_df.withColumn("path", subpath))

    def _read(
        self, folders: list[str], suffix: str, levels_above_dates: int = 0
    ) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schemas.RAW_FILES)
        scanned_df = self.spark.read.format("binaryFile").load(
            [f"{self.folder}/{folder}" for folder in folders],
            recursiveFileLookup="true",
            pathGlobFilter=f"*{suffix}",
        )
        skipped_df = self.read_listed(
            self._list_passed_over(folders, suffix, levels_above_dates)
        )
        return self._as_raw_files(scanned_df).unionByName(skipped_df)

    def _list_passed_over(
        self, folders: list[str], suffix: str, levels_above_dates: int = 0
    ) -> DataFrame:
        """List files that Spark scans skip: zero-byte files (failed uploads to report) and hidden JSON files."""
        file_name = F.substring_index("path", "/", -1)
        is_hidden_json = F.substring(file_name, 1, 1).isin(
            "_", "."
        ) & file_name.endswith(".json")
        listing_df = list_files(
            self.spark, self.folder, folders, levels_above_dates
        ).filter(file_name.endswith(suffix))
        return listing_df.filter((F.col("size_bytes") == 0) | is_hidden_json)

    def _as_raw_files(self, files_df: DataFrame) -> DataFrame:
        return files_df.select(
            F.concat(F.lit(_RAW_PREFIX), relative_path("path", self.folder)).alias(
                "path"
            ),
            F.col("modificationTime").alias("landed_at"),
            F.col("content").cast("string").alias("body"),
        )


def format_date_folder(day: date) -> str:
    return f"{day:%Y/%m/%d}"
