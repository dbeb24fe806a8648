"""Queries that run a streaming job over an entire extract and then read its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coinstrata import schemas
from coinstrata.operators.history import DAILY_KEY
from coinstrata.plans import corrections
from coinstrata.schemas import METRIC_COLUMNS, RECORD_COLUMNS
from coinstrata.sources.extract import open_extract
from coinstrata.sources.lake import Lake
from coinstrata.streaming import aggregates, feed, landing, monitors
from coinstrata.streaming.runner import await_all


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into silver, writing each valid record exactly once."""
    lake = Lake.temporary(spark)
    files_df = feed.read_parquet_stream(
        spark, open_extract(spark, data_dir).path("bronze_files"), schemas.RAW_FILES
    )
    await_all(landing.load_raw_files(lake, files_df))
    return lake.prices.read().select(
        "source_file", "record_no", "snapshot_date", "coin_id", *RECORD_COLUMNS
    )


def stream_tick_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and land valid, on-time ticks, and quarantine the rest."""
    lake = _replay_ticks(spark, data_dir, landing.land_ticks, landing.quarantine_ticks)
    return lake.ticks.read().drop("received_at")


def stream_tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks rejected during ingestion, deduplicated, with their rejection reasons."""
    rejected_df = _replay_ticks(
        spark, data_dir, landing.quarantine_ticks
    ).rejected_ticks.read()
    return rejected_df.select(
        "tick_id", "reason", "coin_id", "price_usd", "quoted_at", "received_at"
    )


def stream_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks into the daily table, keeping the latest quote per coin and date."""
    extract = open_extract(spark, data_dir)
    lake = Lake.temporary(spark)
    corrections.upsert_loads(lake, extract.history())
    feed.replay(lake, extract.path("price_ticks"), landing.upsert_daily_prices)
    return lake.daily_prices.read().select(
        *DAILY_KEY, "symbol", *METRIC_COLUMNS, "version_at", "origin"
    )


def stream_late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late, early, undated and redelivered ticks per hour."""
    return (
        _replay_ticks(spark, data_dir, aggregates.feed_audit)
        .feed_audit.read()
        .drop("start_date")
    )


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC candles per coin."""
    return (
        _replay_ticks(spark, data_dir, aggregates.hourly_candles)
        .hourly_candles.read()
        .drop("start_date")
    )


def stream_sliding_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and liquidity statistics per coin over 24-hour windows that slide every six hours."""
    return (
        _replay_ticks(spark, data_dir, aggregates.sliding_stats)
        .sliding_stats.read()
        .drop("start_date")
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each coin's ticks, starting a new session after a gap of more than 30 minutes."""
    return aggregates.read_sessions(
        _replay_ticks(spark, data_dir, aggregates.feed_bursts)
    )


def stream_coin_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, latest and average live price per coin and symbol."""
    return _replay_ticks(spark, data_dir, aggregates.coin_trends).live_trends.read()


def stream_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten coins by market cap, using each coin's last tick of the day."""
    leaders_df = _replay_ticks(
        spark, data_dir, monitors.market_leaders
    ).live_leaders.read()
    return leaders_df.select(
        "report_date", "rank", "coin_id", "symbol", "price_usd", "market_cap_usd"
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first tick per coin, day and direction that deviates at least 10% from the previous daily close."""
    job = partial(
        monitors.price_alerts, history=open_extract(spark, data_dir).history()
    )
    alerts_df = _replay_ticks(spark, data_dir, job).price_alerts.read()
    return alerts_df.select(
        "coin_id",
        "alert_date",
        "direction",
        "tick_id",
        "quoted_at",
        "price_usd",
        "base_price",
    )


def stream_stale_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gaps of at least 24 hours in each coin's ticks, including ongoing gaps."""
    return monitors.read_feed_gaps(_replay_ticks(spark, data_dir, monitors.stale_coins))


def _replay_ticks(spark: SparkSession, data_dir: str, *jobs: feed.TickJob) -> Lake:
    lake = Lake.temporary(spark)
    feed.replay(lake, open_extract(spark, data_dir).path("price_ticks"), *jobs)
    return lake
