"""Helpers for unioning and repartitioning DataFrames and controlling output file layout."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target data file size, used by both compaction and audits.
TARGET_FILE_BYTES = 128 * 2**20

_MIN_DATE_BUCKETS = 256


def stack(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames by name, storing each one's mapping key in ``label_column``. Missing columns are null."""
    labelled = (df.withColumn(label_column, F.lit(name)) for name, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the scan has fewer partitions than cores. Larger scans are not shuffled.

    Input splits are based on size on disk, but even a few megabytes of compressed JSON are expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def rebalance_by_date(rows: DataFrame, date_column: str) -> DataFrame:
    """Rebalance rows for a date-partitioned write, coalescing small partitions and splitting large ones.

    Hashing dates into too few partitions causes skew, so start with many and let AQE coalesce them evenly.
    """
    num_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MIN_DATE_BUCKETS,
    )
    return rows.hint("rebalance", num_partitions, date_column)


def pack_by_date(rows: DataFrame, date_column: str, file_count: float) -> DataFrame:
    """Repartition stored rows so each output file holds at least ``1 / file_count`` of them, or an entire date."""
    counts = rows.groupBy(date_column).count()
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    file_plan = counts.select(
        date_column,
        F.greatest(F.floor(share * file_count), F.lit(1)).alias("files_of_date"),
    )
    file_index = F.pmod(F.xxhash64(*rows.columns), F.col("files_of_date"))
    num_partitions = int(file_count) + rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.join(F.broadcast(file_plan), date_column)
        .repartition(num_partitions, date_column, file_index)
        .select(*rows.columns)
    )
