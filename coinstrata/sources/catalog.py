"""Registration of gold directories as external tables in the SQL catalog."""

import re
from collections.abc import Collection, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from coinstrata.errors import CatalogError
from coinstrata.sources.scratch import scratch_root
from coinstrata.sources.storage import Folder
from coinstrata.sources.tables import DatePartitionedTable


class GoldCatalog:
    """Registers the gold tables and their partitions. Only modifies metadata, never data."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        tables: Mapping[str, DatePartitionedTable],
    ):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"Not a valid database name: {database!r}")
        self.spark = spark
        self.database = database
        self.location = location
        self.tables = tables

    def register(self, name: str) -> None:
        """Create the external table if it does not exist. Queries return no rows until partitions are added."""
        table = self.tables[name]
        if not Folder(self.spark, table.path).exists():
            raise CatalogError(f"{table.path} has not been written")
        self._create(name, table.path, table.schema, "report_date date")

    def expose(
        self, name: str, path: str, schema: str, partition_column: str
    ) -> DataFrame:
        """Register an additional Parquet directory and all its partitions as an external table, and read it."""
        self._create(name, path, schema, partition_column)
        self.spark.sql(f"MSCK REPAIR TABLE {self._qualified(name)}")
        return self.spark.table(self._qualified(name))

    def partitions(self, name: str) -> list[date]:
        """Return the sorted report dates of the table's registered partitions."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._qualified(name)}"
        ).collect()
        return sorted(
            date.fromisoformat(row.partition.removeprefix("report_date="))
            for row in partition_rows
        )

    def add_partitions(self, name: str, dates: Collection[date]) -> None:
        """Register partitions for the given report dates without listing storage."""
        if dates:
            partition_specs = " ".join(
                f"PARTITION (report_date = '{day.isoformat()}')" for day in dates
            )
            self.spark.sql(
                f"ALTER TABLE {self._qualified(name)} ADD IF NOT EXISTS {partition_specs}"
            )

    def repair(self, names: Collection[str] | None = None) -> dict[str, list[date]]:
        """Register all partitions found in storage, and return the added dates per table. Defaults to all tables."""
        added_dates = {}
        for name in names or self.tables:
            try:
                self.register(name)
                registered_dates = set(self.partitions(name))
                self.spark.sql(f"MSCK REPAIR TABLE {self._qualified(name)}")
                added_dates[name] = [
                    day for day in self.partitions(name) if day not in registered_dates
                ]
            except PySparkException as error:
                raise CatalogError(
                    f"Could not repair {self._qualified(name)}"
                ) from error
        return added_dates

    def attach(self) -> None:
        """Register and repair tables missing from the catalog, e.g. in a new session without a metastore."""
        if missing := [
            name
            for name in self.tables
            if not self.spark.catalog.tableExists(self._qualified(name))
        ]:
            self.repair(missing)

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a SQL query with table placeholders such as ``{market_leaders}`` and named parameters such as ``:name``.

        Tables referenced by placeholder are refreshed, since a rerun may have made the cached file listing stale.
        """
        for name in self.tables:
            if f"{{{name}}}" in query:
                self.spark.catalog.refreshTable(self._qualified(name))
                query = query.replace(f"{{{name}}}", self._qualified(name))
        return self.spark.sql(query, args=parameters)

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _create(self, name: str, path: str, schema: str, partition_column: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.location)}"
        )
        self._release_name(name, path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(name)} ({schema}) "
            f"USING parquet PARTITIONED BY ({partition_column}) LOCATION {_quote_sql_string(path)}"
        )

    def _release_name(self, name: str, path: str) -> None:
        """Drop a conflicting table if it belongs to a temporary lake. Raise ``CatalogError`` for any other conflict."""
        qualified_name = self._qualified(name)
        if not self.spark.catalog.tableExists(qualified_name):
            return
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {qualified_name}"
        ).collect()
        uri = next(
            (row.data_type for row in metadata_rows if row.col_name == "Location"), None
        )
        if uri is None:
            raise CatalogError(f"{qualified_name} exists and is not a stored table")
        location = Folder(self.spark, unquote(uri)).path
        if location == path:
            return
        if not location.startswith(f"{scratch_root(self.spark).path}/"):
            raise CatalogError(f"{qualified_name} already points at {location}")
        self.spark.sql(f"DROP TABLE {qualified_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
