"""Audit an object store listing (``object_key``, ``size_bytes``, ``modified_at``, ``storage_class``)."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from coinstrata.functions.paths import (
    GOLD_PARTITION_PATTERN,
    RAW_DATE_PATTERN,
    SILVER_PARTITION_PATTERN,
    extract_path_date,
)
from coinstrata.functions.times import DAY, MINUTE, micros_between
from coinstrata.operators.calendar import global_date_window
from coinstrata.operators.history import drop_null_coin_ids
from coinstrata.operators.layout import TARGET_FILE_BYTES
from coinstrata.schemas import GOLD_TABLES

# Each dataset's key prefix and the date partition pattern that follows it.
_DATASETS = {
    "bronze": ("raw/", RAW_DATE_PATTERN),
    "silver": ("silver/prices/", SILVER_PARTITION_PATTERN),
    **{table: (f"gold/{table}/", GOLD_PARTITION_PATTERN) for table in GOLD_TABLES},
}
_LAYERS = {"bronze": "raw/", "silver": "silver/", "gold": "gold/"}
_STAGING_DIR_PATTERN = r"\A(.*/)?_staging/[^/]+/rewrite-[^/]+/"
# Staging directories of table rewrites, Spark's temporary write directories, and suffixes of incomplete uploads.
_ORPHAN_FILE_PATTERNS = {
    "dead_stage": _STAGING_DIR_PATTERN,
    "stopped_write": r"(^|/)(_temporary|\.(spark-)?staging-[^/]*)/",
    "stopped_upload": r"\.(tmp|draft)\z",
}


def compute_usage_by_partition(objects: DataFrame) -> DataFrame:
    """Aggregate object counts and sizes by dataset and partition date. Marker and orphan files have a null date."""
    return _group_by_partition(objects).agg(
        F.count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("largest_bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_count"),
        F.max("modified_at").alias("last_modified_at"),
    )


def detect_partition_drift(
    objects: DataFrame, catalog_partitions: DataFrame
) -> DataFrame:
    """Classify gold partitions as ``unregistered`` (not in the catalog), ``dangling`` (no data files) or ``ok``."""
    key = F.col("object_key")
    stored = (
        objects.filter(key.startswith("gold/"))
        .groupBy(
            F.split_part(key, F.lit("/"), F.lit(2)).alias("table_name"),
            extract_path_date(
                key, rf"\Agold/[^/]+/{GOLD_PARTITION_PATTERN}[^/]*\.parquet\z"
            ).alias("report_date"),
        )
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
        .dropna(subset="report_date")
    )
    registered = catalog_partitions.withColumn("is_registered", F.lit(True))
    status = (
        F.when(F.col("is_registered").isNull(), "unregistered")
        .when(F.col("file_count").isNull(), "dangling")
        .otherwise("ok")
    )
    return (
        stored.join(registered, ["table_name", "report_date"], "full")
        .select(
            "table_name",
            "report_date",
            status.alias("status"),
            "file_count",
            "total_bytes",
            "registered_at",
        )
        .fillna(0)
    )


def trace_file_lineage(objects: DataFrame, history: DataFrame) -> DataFrame:
    """Report the load status of every raw file that is in the listing or referenced by silver rows."""
    key = F.col("object_key")
    raw_files = objects.filter(key.startswith("raw/") & key.endswith(".json")).select(
        key.alias("path"), "size_bytes"
    )
    load_stats = history.groupBy(F.col("source_file").alias("path")).agg(
        F.count("*").alias("row_count"),
        F.count("coin_id").alias("coin_rows"),
        F.count_distinct("processed_at").alias("load_count"),
        F.count_distinct("record_no").alias("record_count"),
        F.min("processed_at").alias("first_loaded_at"),
    )
    status = (
        F.when(F.col("row_count").isNull(), "not_loaded")
        .when(F.col("size_bytes").isNull(), "source_missing")
        .when(F.col("coin_rows") == 0, "no_coins")
        .when(F.col("load_count") > 1, "loaded_repeatedly")
        .otherwise("loaded_once")
    )
    count_columns = ["row_count", "load_count", "record_count"]
    return (
        raw_files.join(load_stats, "path", "full")
        .select(
            "path",
            "size_bytes",
            *count_columns,
            "first_loaded_at",
            status.alias("status"),
        )
        .fillna(0, count_columns)
    )


def plan_archival(objects: DataFrame, min_age_days: int = 30) -> DataFrame:
    """List data files old enough for cold storage, without moving them.

    Age is measured relative to the latest modification time in the listing.
    """
    key = F.col("object_key")
    layer = F.coalesce(
        *(F.when(key.startswith(prefix), name) for name, prefix in _LAYERS.items())
    )
    is_data_file = _is_data_file(".json") | _is_data_file(".parquet")
    return (
        objects.filter(is_data_file & ~F.col("storage_class").eqNullSafe("archive"))
        .select("object_key", layer.alias("layer"), "size_bytes", _age_days(objects))
        .filter(F.col("layer").isNotNull() & (F.col("age_days") >= min_age_days))
    )


def find_orphan_files(objects: DataFrame, min_age_days: int = 1) -> DataFrame:
    """List orphan files from interrupted writes and uploads, without deleting them.

    Files newer than ``min_age_days`` are skipped because they may still be in use. A staging directory is
    orphaned if it was published or never completed. One that is pending recovery may hold the only copy
    of its rows, so it is never listed.
    """
    key = F.col("object_key")
    staging_dir = F.regexp_extract(key, _STAGING_DIR_PATTERN, 0)
    is_ready, is_published = (
        F.bool_or(key == F.concat(staging_dir, F.lit(marker)))
        for marker in ("_READY", "_PUBLISHED")
    )
    staging_status = (
        objects.filter(staging_dir != "")
        .groupBy(staging_dir.alias("stage"))
        .agg((is_ready & ~is_published).alias("is_needed"))
    )
    # Join only staged objects to avoid skew: all other objects would share the same join key.
    staged_orphans = objects.filter(staging_dir != "").join(
        staging_status.filter("is_needed"), staging_dir == F.col("stage"), "left_anti"
    )
    orphan_kind = F.coalesce(
        *(
            F.when(key.rlike(pattern), name)
            for name, pattern in _ORPHAN_FILE_PATTERNS.items()
        )
    )
    candidates = objects.filter(staging_dir == "").union(staged_orphans)
    return candidates.select(
        "object_key", orphan_kind.alias("kind"), "size_bytes", _age_days(objects)
    ).filter(F.col("kind").isNotNull() & (F.col("age_days") >= min_age_days))


def plan_compaction(
    objects: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """List silver and gold partitions with at least twice the target file count for their size."""
    return (
        _group_by_partition(objects.filter(_is_data_file(".parquet")))
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
        .withColumn(
            "target_file_count",
            F.greatest(F.ceil(F.col("total_bytes") / target_file_bytes), F.lit(1)),
        )
        .filter(F.col("partition_date").isNotNull() & (F.col("dataset") != "bronze"))
        .filter(F.col("file_count") >= 2 * F.col("target_file_count"))
    )


def plan_rebuild(objects: DataFrame, history: DataFrame) -> DataFrame:
    """List gold partitions that are ``missing``, or ``stale`` because silver rows were loaded after publication.

    A top-N partition depends only on its own date. A trends partition depends on all dates up to its own,
    so late-arriving data invalidates every trends partition already published for that date or later.
    """
    loads_by_date = drop_null_coin_ids(history).groupBy(
        F.col("snapshot_date").alias("report_date")
    )
    last_load = F.col("last_load")
    cumulative_last_load = F.max("last_load").over(global_date_window("report_date"))
    expected = (
        loads_by_date.agg(F.max("processed_at").alias("last_load"))
        .withColumns(
            {
                table: cumulative_last_load if table == "coin_trends" else last_load
                for table in GOLD_TABLES
            }
        )
        .unpivot("report_date", list(GOLD_TABLES), "table_name", "loaded_at")
    )
    published = (
        _group_by_partition(objects.filter(_is_data_file(".parquet")))
        .agg(F.max("modified_at"))
        .toDF("table_name", "report_date", "published_at")
    )
    published_at = F.col("published_at")
    reason = F.when(published_at.isNull(), "missing").when(
        published_at < F.col("loaded_at"), "stale"
    )
    return (
        expected.join(published, ["table_name", "report_date"], "left")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )


def compute_stage_lags(objects: DataFrame) -> DataFrame:
    """Compute the bronze-to-silver and silver-to-gold latency for each date.

    Reports when the data first reached bronze and silver, and when it was available in all gold tables.
    Values are null for layers the date has not reached. Gold files are overwritten, so their timestamp
    reflects the latest publication.
    """
    write_times = _group_by_partition(
        objects.filter(_is_data_file(".json") | _is_data_file(".parquet"))
    ).agg(F.min("modified_at").alias("first_at"), F.max("modified_at").alias("last_at"))
    dataset = F.col("dataset")
    gold_written_at = F.when(dataset.isin(*GOLD_TABLES), F.col("last_at"))
    return (
        write_times.dropna(subset="partition_date")
        .groupBy(F.col("partition_date").alias("snapshot_date"))
        .agg(
            F.min(F.when(dataset == "bronze", F.col("first_at"))).alias("landed_at"),
            F.min(F.when(dataset == "silver", F.col("first_at"))).alias("loaded_at"),
            F.when(
                F.count(gold_written_at) == len(GOLD_TABLES), F.max(gold_written_at)
            ).alias("published_at"),
        )
        .withColumn(
            "minutes_to_load", micros_between("landed_at", "loaded_at") / MINUTE
        )
        .withColumn(
            "minutes_to_publish", micros_between("loaded_at", "published_at") / MINUTE
        )
    )


def _age_days(objects: DataFrame) -> Column:
    as_of = objects.agg(F.max("modified_at")).scalar()
    return (
        F.call_function("div", micros_between("modified_at", as_of), F.lit(DAY))
        .cast("int")
        .alias("age_days")
    )


def _is_data_file(extension: str) -> Column:
    key = F.col("object_key")
    return key.endswith(extension) & ~key.contains("/_") & ~key.contains("/.")


def _group_by_partition(objects: DataFrame) -> GroupedData:
    key = F.col("object_key")

    def match_partition(dataset: str, prefix: str, date_pattern: str) -> Column:
        partition_date = extract_path_date(key, rf"\A{prefix}{date_pattern}").alias(
            "partition_date"
        )
        return F.when(
            key.startswith(prefix),
            F.struct(F.lit(dataset).alias("dataset"), partition_date),
        )

    matches = (
        match_partition(dataset, *layout) for dataset, layout in _DATASETS.items()
    )
    dataset = F.coalesce("place.dataset", F.lit("other")).alias("dataset")
    return objects.withColumn("place", F.coalesce(*matches)).groupBy(
        dataset, "place.partition_date"
    )
