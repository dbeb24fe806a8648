"""Data lake metadata: column profiling and lineage from gold rows to raw source files."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from coinstrata.functions.numbers import finite_or_null
from coinstrata.functions.times import DAY, SECOND
from coinstrata.operators import leaders
from coinstrata.operators.history import HISTORY_ORDER, drop_null_coin_ids
from coinstrata.operators.selection import latest_per_key
from coinstrata.operators.trends import SERIES_KEY
from coinstrata.sources.scratch import materialize

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def column_stats(df: DataFrame) -> DataFrame:
    """Profile all columns in one pass, returning one row each with type, null/non-finite/distinct counts and min/max.

    Distinct counts are approximate. Min/max use lengths for strings and epoch seconds for dates and timestamps.
    """
    stats = df.agg(F.array(*map(_build_column_stats, df.schema)).alias("columns"))
    return stats.select(F.inline("columns"))


def gold_lineage(
    history: DataFrame, inventory: DataFrame, report_date: date
) -> DataFrame:
    """Trace each gold row for ``report_date`` to its raw files, with source row counts and file storage status.

    ``history`` must end at ``report_date``. A ranking row derives from one source row, a trend from its entire series.
    ``is_latest`` flags the latest row's file. Corrections and ticks have no source file, so their status is null.
    """
    valid_df = drop_null_coin_ids(history)
    series_key = F.struct(*SERIES_KEY).alias("series")
    file_stats = materialize(
        valid_df.groupBy(series_key, "source_file").agg(
            F.count("*").alias("row_count"),
            F.max(F.struct(*HISTORY_ORDER)).alias("last"),
        )
    )
    latest_files = materialize(
        latest_per_key(file_stats, ["series"], ["last"], ["source_file"]).toDF(
            "series", "last_file"
        )
    )
    trend_lineage = file_stats.join(latest_files, "series").withColumns(
        {
            "table_name": F.lit("coin_trends"),
            "is_latest": F.col("source_file").eqNullSafe(F.col("last_file")),
        }
    )
    # A ranked coin's row for the report date is also the latest row in its series.
    rankings = leaders.both_lists(
        valid_df.filter(F.col("snapshot_date") == report_date)
    ).select("table_name", series_key)
    ranking_lineage = latest_files.join(F.broadcast(rankings), "series").withColumns(
        {
            "source_file": F.col("last_file"),
            "row_count": F.lit(1),
            "is_latest": F.lit(True),
        }
    )

    status = F.when(F.col("storage_class") == "archive", "archived").otherwise("online")
    file_statuses = inventory.select(
        F.col("object_key").alias("source_file"), status.alias("file_status")
    )
    lineage = trend_lineage.unionByName(ranking_lineage, allowMissingColumns=True).join(
        file_statuses, "source_file", "left"
    )
    return lineage.select(
        "table_name",
        F.lit(report_date).alias("report_date"),
        "series.*",
        "source_file",
        "row_count",
        "is_latest",
        F.coalesce(
            "file_status", F.when(F.col("source_file").isNotNull(), "missing")
        ).alias("file_status"),
    )


def _build_column_stats(field: StructField) -> Column:
    column = F.col(f"`{field.name}`")
    cleaned = (
        finite_or_null(column) if isinstance(field.dataType, FractionalType) else column
    )
    sketch = F.hll_sketch_agg(
        F.when(cleaned.isNotNull(), F.xxhash64(cleaned)), _SKETCH_BITS
    )
    measure = _to_numeric_measure(cleaned, field.dataType).cast("double")
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        F.count_if(column.isNull()).alias("null_count"),
        (F.count(column) - F.count(cleaned)).alias("nonfinite_count"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        F.min(measure).alias("min_value"),
        F.max(measure).alias("max_value"),
    )


def _to_numeric_measure(column: Column, data_type: DataType) -> Column:
    match data_type:
        case NumericType():
            return column
        case StringType():
            return F.length(column)
        case TimestampType():
            return F.unix_micros(column) / SECOND
        case DateType():
            return F.unix_date(column) * (DAY / SECOND)
        case _:
            return F.lit(None)
