"""Governance jobs that publish column statistics and data lineage."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from coinstrata import schemas
from coinstrata.operators import metadata
from coinstrata.operators.layout import stack
from coinstrata.plans import gold
from coinstrata.sources.lake import Lake

COLUMN_STATS = "column_stats"


def write_column_stats(lake: Lake, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write column statistics for ``tables``, overwriting only their partitions; return all stored statistics.

    The result is registered as ``column_stats`` in the lake's database.
    """
    path = lake.path(f"monitoring/{COLUMN_STATS}")
    stats = stack(
        {name: metadata.column_stats(table) for name, table in tables.items()},
        "table_name",
    )
    writer = stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("table_name").parquet(path)
    return lake.catalog.expose(
        COLUMN_STATS, path, schemas.COLUMN_STATS, "table_name string"
    )


def write_gold_lineage(
    lake: Lake,
    run_date: date,
    history: DataFrame | None = None,
    objects: DataFrame | None = None,
) -> int:
    """Write the raw file lineage of a date's gold rows, overwriting only that partition; return the row count.

    ``objects`` is an object store listing and defaults to the lake's own. An inventory also provides storage classes.
    """
    objects = lake.list_objects() if objects is None else objects
    lineage = metadata.gold_lineage(
        gold.read_source(lake, history, end=run_date), objects, run_date
    )
    return lake.gold_lineage.replace(lineage, [run_date])
