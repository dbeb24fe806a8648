"""Streaming source and validation rules for the tick feed.

A feed delivers ticks in ``received_at`` order. Lateness is determined by a tick's event and arrival
timestamps, never by a watermark, so results do not depend on micro-batch boundaries. Watermarks are only
used for state eviction.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstrata import schemas
from coinstrata.functions.numbers import positive_or_null
from coinstrata.functions.times import HOUR
from coinstrata.operators.ticks import delay
from coinstrata.sources.lake import Lake
from coinstrata.sources.scratch import create_scratch_folder
from coinstrata.streaming.runner import await_all

MAX_DELAY = HOUR
# Longer than ``MAX_DELAY`` so that a valid tick never falls behind the watermark.
STATE_RETENTION = "2 hours"
# Default micro-batch input limit per state partition, since all tick IDs in a batch are held in state.
BYTES_PER_PARTITION = 16 * 2**20
# A file cannot be split across micro-batches, so replay files are capped at roughly ``BYTES_PER_PARTITION``.
TICKS_PER_FILE = 500_000

TickJob = Callable[[Lake, DataFrame], StreamingQuery]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet file or folder at ``path`` in size-limited micro-batches, oldest file first."""
    max_bytes = max_bytes_per_batch or BYTES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    # The file source treats a plain path as a directory, so use a glob to support single files.
    return reader.parquet(re.sub(r"\.parquet$", ".{parquet}", path))


def read_ticks(
    spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream ticks from a broker connector's landing folder."""
    return read_parquet_stream(spark, path, schemas.PRICE_TICKS, max_bytes_per_batch)


def rejection_reason() -> Column:
    """Return the reason a tick fails validation, or null if it is valid."""
    return (
        F.when(F.col("coin_id").isNull(), "missing_coin")
        .when(positive_or_null("price_usd").isNull(), "bad_price")
        .otherwise(F.nullif(classify_timeliness(), F.lit("on_time")))
    )


def classify_timeliness() -> Column:
    """Classify a tick as ``undated``, ``early``, ``on_time`` or ``late`` based on its arrival delay."""
    return (
        F.when(F.col("quoted_at").isNull(), "undated")
        .when(delay() < 0, "early")
        .when(delay() <= MAX_DELAY, "on_time")
        .otherwise("late")
    )


def valid(ticks: DataFrame) -> DataFrame:
    """Filter to valid ticks without deduplicating. Sufficient for jobs that select a first or last tick."""
    return ticks.filter(rejection_reason().isNull())


def once(ticks: DataFrame, time_column: str = "quoted_at") -> DataFrame:
    """Deduplicate ticks. Duplicates share both timestamps with the original, so either can be the watermark column."""
    return ticks.withWatermark(time_column, STATE_RETENTION).dropDuplicates(
        ["tick_id", time_column]
    )


def replay(
    lake: Lake, archive: str, *jobs: TickJob, max_bytes_per_batch: int | None = None
) -> None:
    """Replay a full tick archive, which may be unsorted, running each job as a separate streaming query."""
    ticks = read_ticks(
        lake.spark, stage_in_arrival_order(lake.spark, archive), max_bytes_per_batch
    )
    await_all(*(job(lake, ticks) for job in jobs))


def stage_in_arrival_order(spark: SparkSession, archive: str) -> str:
    """Stage archived ticks in a scratch folder, with file modification times in arrival order, and return its path."""
    folder = create_scratch_folder(spark, "ticks")
    sort_columns = ("received_at", "tick_id")
    ticks = (
        spark.read.schema(schemas.PRICE_TICKS)
        .parquet(archive)
        .repartitionByRange(*sort_columns)
    )
    writer = ticks.sortWithinPartitions(*sort_columns).write.mode("append")
    writer.option("maxRecordsPerFile", TICKS_PER_FILE).parquet(folder.path)
    folder.date_in_order(
        sorted(folder.glob("*.parquet"), key=_parse_task_and_file_number)
    )
    return folder.path


def _parse_task_and_file_number(name: str) -> tuple[int, ...]:
    return tuple(map(int, re.match(r"part-(\d+)-.*-c(\d+)\.", name).groups()))
