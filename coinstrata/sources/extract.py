"""Input sources for the built-in queries: either a lake or an extract folder with one Parquet table per lake input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstrata import schemas
from coinstrata.errors import NoDataError
from coinstrata.operators.calendar import DATE_PARTS
from coinstrata.operators.layout import repartition_small_scan
from coinstrata.sources.lake import Lake
from coinstrata.sources.storage import Folder

_STORED_HISTORY_SCHEMA = f"{schemas.PRICES}, year int, month int, day int"


class Extract:
    """Reads tables from ``<folder>/<table>.parquet`` (a file or a folder) using explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def quotes(self) -> DataFrame:
        """Read the quotes returned by each poll of the market feed."""
        return self._read("market_quotes", schemas.MARKET_QUOTES)

    def raw_files(self) -> DataFrame:
        """Read the landed raw files, one row per file."""
        return repartition_small_scan(
            self._read("bronze_files", schemas.RAW_FILES), "path"
        )

    def history(self) -> DataFrame:
        """Read the silver history as appended, with year, month and day combined into ``snapshot_date``."""
        return self.prunable_history().drop(*DATE_PARTS)

    def prunable_history(self) -> DataFrame:
        """Read the silver history, keeping the stored date columns so that jobs can prune by date."""
        return _with_snapshot_date(self._read("silver_prices", _STORED_HISTORY_SCHEMA))

    def revisions(self) -> DataFrame:
        """Read the corrected daily records."""
        return self._read("price_revisions", schemas.PRICE_REVISIONS)

    def ticks(self) -> DataFrame:
        """Read the real-time quote updates."""
        return self._read("price_ticks", schemas.PRICE_TICKS)

    def store_objects(self) -> DataFrame:
        """Read the object store listing."""
        return self._read("store_objects", schemas.STORE_OBJECTS)

    def catalog_partitions(self) -> DataFrame:
        """Read the list of gold partitions registered in the SQL catalog."""
        return self._read("catalog_partitions", schemas.CATALOG_PARTITIONS)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))


class LakeExtract(Extract):
    """Exposes a lake through the ``Extract`` interface, so reports can query its tables without copying them."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._lake = Lake(spark, self.folder)

    def path(self, table: str) -> str:
        raise NoDataError(
            f"This query needs the table {table} of an extract, but {self.folder} is a lake"
        )

    def raw_files(self) -> DataFrame:
        return self._lake.raw.read_all()

    def prunable_history(self) -> DataFrame:
        return self._lake.prices.read()

    def ticks(self) -> DataFrame:
        return self._lake.ticks.read().drop("tick_date")

    def store_objects(self) -> DataFrame:
        return self._lake.list_objects()


def open_extract(spark: SparkSession, folder: str) -> Extract:
    """Open a folder as a lake root if it contains a silver layer, otherwise as an extract."""
    is_lake = Folder(spark, f"{folder}/silver").exists()
    return LakeExtract(spark, folder) if is_lake else Extract(spark, folder)


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of polled quotes. Fields outside the declared schema are kept so that they reach the raw files."""
    declared_schema = StructType.fromDDL(schemas.MARKET_QUOTES)
    extra_fields = [
        field
        for field in spark.read.parquet(path).schema
        if field.name not in declared_schema.names
    ]
    return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
        path
    )


def read_external_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a silver table written by another loader, with year, month and day as partition or data columns.

    Null ``source_file`` and ``record_no`` values fall back to the Parquet file name and row position.
    This preserves the stored order and makes "first" and "last" deterministic across runs.
    """
    df = spark.read.schema(_STORED_HISTORY_SCHEMA).parquet(path)
    lineage_columns = {
        "source_file": F.coalesce("source_file", "_metadata.file_name"),
        "record_no": F.coalesce(
            "record_no", (F.col("_metadata.row_index") + 1).cast("int")
        ),
    }
    return _with_snapshot_date(df.withColumns(lineage_columns)).drop(*DATE_PARTS)


def _with_snapshot_date(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_date", F.make_date(*DATE_PARTS))
