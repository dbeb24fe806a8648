"""Audits of storage, lineage, freshness and data quality."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.operators import (
    polls,
    quality,
    storage_audit,
    symbols,
    ticks,
    trends,
    versions,
)
from coinstrata.operators.history import get_daily_closes
from coinstrata.plans import monitoring
from coinstrata.sources.extract import open_extract
from coinstrata.sources.lake import Lake


def layer_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return object counts and sizes per dataset and partition date."""
    return storage_audit.compute_usage_by_partition(
        open_extract(spark, data_dir).store_objects()
    )


def catalog_partition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold partitions in storage with those registered in the catalog."""
    extract = open_extract(spark, data_dir)
    return storage_audit.detect_partition_drift(
        extract.store_objects(), extract.catalog_partitions()
    )


def file_load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace raw file lineage into silver, flagging unloaded, repeatedly loaded, unreadable and missing files."""
    extract = open_extract(spark, data_dir)
    return storage_audit.trace_file_lineage(extract.store_objects(), extract.history())


def storage_archive_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data files that are at least 30 days old and not yet in cold storage."""
    return storage_audit.plan_archival(open_extract(spark, data_dir).store_objects())


def storage_compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silver and gold partitions that have too many small files."""
    return storage_audit.plan_compaction(open_extract(spark, data_dir).store_objects())


def storage_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan files from interrupted writes and uploads that are at least a day old and only add storage cost."""
    return storage_audit.find_orphan_files(
        open_extract(spark, data_dir).store_objects()
    )


def layer_stage_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bronze-to-silver and silver-to-gold latency per date to identify slow or stalled runs."""
    return storage_audit.compute_stage_lags(
        open_extract(spark, data_dir).store_objects()
    )


def gold_rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gold partitions that are missing or older than their upstream silver rows."""
    extract = open_extract(spark, data_dir)
    return storage_audit.plan_rebuild(extract.store_objects(), extract.history())


def layer_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze and silver counts for every calendar date."""
    extract = open_extract(spark, data_dir)
    return quality.compute_daily_counts(extract.raw_files(), extract.history())


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each layer against the 24-hour freshness threshold and count past breaches."""
    extract = open_extract(spark, data_dir)
    return quality.compute_freshness(
        {
            "market_quotes": extract.quotes().select("polled_at"),
            "bronze_files": extract.raw_files().select("landed_at"),
            "silver_prices": extract.history().select("processed_at"),
            "price_ticks": extract.ticks().select("received_at"),
        }
    )


def poll_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate and stale quotes per poll to detect feed problems before ingestion."""
    return polls.poll_quality(open_extract(spark, data_dir).quotes())


def revision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's revisions by outcome, showing how many were applied and why the rest were skipped."""
    extract = open_extract(spark, data_dir)
    return versions.summarise_revision_outcomes(extract.history(), extract.revisions())


def silver_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rates of missing values, invalid values and duplicates per date."""
    lake = Lake.temporary(spark)
    monitoring.write_quality_metrics(lake, open_extract(spark, data_dir).history())
    metrics = lake.quality_metrics.read()
    return metrics.select(
        "snapshot_date", "check_name", "failed_rows", "total_rows", "failed_share"
    )


def silver_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a quality check's failure rate was well above its trailing baseline."""
    return quality.detect_quality_alerts(
        quality.quality_metrics(open_extract(spark, data_dir).history())
    )


def coin_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a coin was missing from the snapshots."""
    return quality.find_coverage_gaps(open_extract(spark, data_dir).history())


def price_spike_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily closes that differ from the centred 7-day median by more than a factor of five."""
    return quality.detect_price_spikes(
        get_daily_closes(open_extract(spark, data_dir).history())
    )


def symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's symbol and name history with validity dates (SCD Type 2)."""
    return symbols.build_symbol_history(open_extract(spark, data_dir).history())


def symbol_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins connected by shared symbols, which a chart keyed by symbol would conflate."""
    return symbols.group_coins_by_shared_symbols(
        open_extract(spark, data_dir).history()
    )


def trends_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how deduplication and zero-filling affect the trend metrics of each series."""
    return trends.compute_cleaning_impact(open_extract(spark, data_dir).history())


def snapshot_tick_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily close with the latest tick as of its load time."""
    extract = open_extract(spark, data_dir)
    return ticks.reconcile_closes(extract.history(), extract.ticks())
