"""Streaming ingestion into the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstrata.functions.times import utc_date
from coinstrata.operators import versions
from coinstrata.operators.history import nullify_non_finite
from coinstrata.operators.ticks import filter_valid_ticks
from coinstrata.plans import silver
from coinstrata.sources.lake import Lake
from coinstrata.sources.scratch import materialized
from coinstrata.streaming import feed
from coinstrata.streaming.runner import (
    FILES_PER_DATE,
    start_append_stream,
    start_upsert_stream,
    start_merge_stream,
)


def load_raw_files(
    lake: Lake, files_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid records from incoming raw files to silver exactly once, and quarantine the rest.

    Spark's file source skips empty and hidden files, so each micro-batch also scans the lake for them.
    """

    def load_batch(batch_df: DataFrame) -> None:
        if not batch_df.isEmpty():
            silver.append_new_records(lake, batch_df)
        if dates := lake.raw.dates():
            _load_unswept_files(lake, lake.raw.list_passed_over(dates))

    return start_merge_stream(lake, "raw_files", files_df, load_batch, interval)


def land_ticks(
    lake: Lake,
    ticks: DataFrame,
    interval: str | None = None,
    files_per_date: int = FILES_PER_DATE,
) -> StreamingQuery:
    """Deduplicate valid, on-time ticks and append them to the tick table."""
    valid_df = nullify_non_finite(feed.once(feed.valid(ticks))).withColumn(
        "tick_date", utc_date("quoted_at")
    )
    return start_append_stream(
        lake, "ticks", valid_df, lake.ticks, interval, files_per_date
    )


def quarantine_ticks(
    lake: Lake,
    ticks: DataFrame,
    interval: str | None = None,
    files_per_date: int = FILES_PER_DATE,
) -> StreamingQuery:
    """Deduplicate the ticks that ``land_ticks`` rejects and quarantine them with the rejection reason."""
    rejected_df = ticks.withColumn("reason", feed.rejection_reason()).filter(
        F.col("reason").isNotNull()
    )
    deduplicated_df = feed.once(rejected_df, "received_at").withColumn(
        "received_date", utc_date("received_at")
    )
    return start_append_stream(
        lake,
        "rejected_ticks",
        deduplicated_df,
        lake.rejected_ticks,
        interval,
        files_per_date,
    )


def upsert_daily_prices(
    lake: Lake, ticks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest quote per coin and date. The daily table holds the state, so there is no lateness limit."""

    def upsert_batch(batch_df: DataFrame) -> None:
        lake.daily_prices.add_changes(versions.newest(batch_df))

    versions_df = versions.from_ticks(filter_valid_ticks(ticks))
    return start_upsert_stream(
        lake, "daily_prices", versions_df, lake.daily_prices, interval, upsert_batch
    )


def _load_unswept_files(lake: Lake, listing_df: DataFrame) -> None:
    unprocessed_df = listing_df.join(
        lake.swept_files.read(), ["path", "size_bytes"], "left_anti"
    )
    with materialized(unprocessed_df, lake.spark) as files_df:
        if not files_df.isEmpty():
            silver.append_new_records(lake, lake.raw.read_listed(files_df))
            lake.swept_files.append(
                files_df.withColumn("landed_date", utc_date("modified_at"))
            )
