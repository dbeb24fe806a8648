"""Queries that load, clean, correct and compact the silver layer."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators import cleaning, versions
from coinstrata.operators.calendar import get_latest_timestamp
from coinstrata.operators.history import DAILY_KEY
from coinstrata.plans import corrections, maintenance, silver
from coinstrata.queries.staging import (
    create_lake_for_files,
    create_lake_with_history,
    land_latest_files,
)
from coinstrata.schemas import METRIC_COLUMNS, RECORD_COLUMNS
from coinstrata.sources.extract import Extract, open_extract
from coinstrata.sources.lake import Lake
from coinstrata.sources.scratch import create_local_df

# Lookback period for the time-travel queries, relative to the latest load.
LOOK_BACK = timedelta(days=14)


def bronze_to_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all records from the latest date's raw files to silver, typed but not cleaned."""
    files_df = open_extract(spark, data_dir).raw_files()
    lake = Lake.temporary(spark)
    silver.append_day(
        lake,
        land_latest_files(lake, files_df),
        get_latest_timestamp(files_df, "landed_at"),
    )
    return lake.prices.read().select(
        "coin_id",
        *RECORD_COLUMNS,
        "processed_at",
        F.year("snapshot_date").alias("year"),
        F.month("snapshot_date").alias("month"),
        F.day("snapshot_date").alias("day"),
        "source_file",
        "record_no",
    )


def bronze_to_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and impute the latest date's raw records, and return the new silver partition."""
    extract = open_extract(spark, data_dir)
    lake = Lake.temporary(spark)
    run_date = land_latest_files(lake, extract.raw_files())
    silver.load_day(lake, run_date, history=extract.prunable_history())
    return lake.prices.read_dates([run_date]).select(
        *DAILY_KEY, *RECORD_COLUMNS, "source_file"
    )


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all dates that were landed but never loaded, and return their silver rows."""
    extract = open_extract(spark, data_dir)
    files_df = extract.raw_files()
    lake = create_lake_for_files(extract.history(), files_df)
    report = silver.backfill(lake, files=files_df)
    return lake.prices.read_dates(report.dates).select(
        "snapshot_date", "coin_id", *RECORD_COLUMNS, "source_file"
    )


def silver_late_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving files into already loaded partitions, and return each row with its merge outcome."""
    extract = open_extract(spark, data_dir)
    files_df = extract.raw_files()
    merged_df, _ = silver.merge_late_files(
        create_lake_for_files(extract.history(), files_df), files_df
    )
    return merged_df.select(
        "snapshot_date", "coin_id", "symbol", *METRIC_COLUMNS, "source_file", "outcome"
    )


def silver_upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily table, upsert all revisions into it, and return it with each record's outcome."""
    extract = open_extract(spark, data_dir)
    lake = Lake.temporary(spark)
    corrections.upsert_loads(lake, extract.history())
    corrections.upsert_revisions(lake, extract.revisions())
    daily_df = lake.daily_prices.read()
    return daily_df.select(
        *DAILY_KEY, *RECORD_COLUMNS, "version_at", versions.outcome().alias("outcome")
    )


def silver_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all loads and revisions to the version log, and read it as of two weeks before the latest load."""
    extract = open_extract(spark, data_dir)
    lake = Lake.temporary(spark)
    corrections.append_versions(lake, _all_versions(extract))
    return corrections.read_as_of(lake, _get_lookback_timestamp(extract)).drop("name")


def silver_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily records inserted or updated since two weeks before the latest load."""
    extract = open_extract(spark, data_dir)
    return versions.get_changes_since(
        _all_versions(extract), _get_lookback_timestamp(extract)
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver, and return per-date row counts before and after, plus coin, load and file counts."""
    lake = create_lake_with_history(open_extract(spark, data_dir).history())
    row_counts = maintenance.compact_prices(lake)
    before_df = create_local_df(
        spark, list(row_counts.items()), "snapshot_date date, rows_before bigint"
    )
    after_df = (
        lake.prices.read()
        .withColumn("file", F.input_file_name())
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("coin_id").alias("coin_count"),
            F.count_distinct("processed_at").alias("load_count"),
            F.count_distinct("file").alias("file_count"),
        )
    )
    return before_df.join(after_df, "snapshot_date")


def silver_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily snapshots with missing prices set to 0 and missing volumes forward-filled."""
    return cleaning.fill_missing_in_history(open_extract(spark, data_dir).history())


def silver_dedupe_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver rows by coin and load timestamp."""
    return cleaning.dedupe_by_timestamp(open_extract(spark, data_dir).history())


def silver_daily_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest silver row per coin and date, dropping duplicates from repeated loads."""
    lake = Lake.temporary(spark)
    maintenance.write_daily_latest(lake, open_extract(spark, data_dir).history())
    return lake.daily_latest.read().select(
        *DAILY_KEY, *RECORD_COLUMNS, "processed_at", "copies", "observations"
    )


def _all_versions(extract: Extract) -> DataFrame:
    return versions.from_loads(extract.history()).unionByName(
        versions.from_revisions(extract.revisions())
    )


def _get_lookback_timestamp(extract: Extract) -> datetime:
    return get_latest_timestamp(extract.history(), "processed_at") - LOOK_BACK
