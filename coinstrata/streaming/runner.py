"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coinstrata.errors import DeliveryOrderError
from coinstrata.sources.changes import MergeOnReadSnapshotTable, MergeOnReadTable
from coinstrata.sources.lake import Lake
from coinstrata.sources.tables import DatePartitionedTable

MergeFunction = Callable[[DataFrame], object]

BATCHES_PER_COMPACTION = 100
FILES_PER_DATE = 4

_WATCH_SECONDS = 15


def start_merge_stream(
    lake: Lake,
    name: str,
    rows: DataFrame,
    merge_fn: MergeFunction,
    interval: str | None,
) -> StreamingQuery:
    """Call ``merge_fn`` on each micro-batch. It must be idempotent because interrupted batches are retried."""
    writer = _build_stream_writer(lake, name, rows, interval).outputMode("update")
    return writer.foreachBatch(lambda batch_df, _batch_id: merge_fn(batch_df)).start()


def start_upsert_stream(
    lake: Lake,
    name: str,
    rows: DataFrame,
    table: MergeOnReadTable | MergeOnReadSnapshotTable,
    interval: str | None,
    upsert_fn: MergeFunction | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into a table, directly or via ``upsert_fn``, and compact the table periodically."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        (upsert_fn or table.add_changes)(batch_df)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            table.compact()

    return (
        _build_stream_writer(lake, name, rows, interval)
        .outputMode("update")
        .foreachBatch(write_batch)
        .start()
    )


def start_append_stream(
    lake: Lake,
    name: str,
    rows: DataFrame,
    table: DatePartitionedTable,
    interval: str | None,
    files_per_date: int,
) -> StreamingQuery:
    """Append a stream to a table, relying on the file sink's commit log for exactly-once writes.

    Each micro-batch writes at most ``files_per_date`` files per date, regardless of the number of state partitions.
    """
    file_bucket = F.pmod(F.hash(*table.columns), F.lit(files_per_date))
    writer = _build_stream_writer(
        lake,
        name,
        rows.select(*table.columns).repartition(table.date_column, file_bucket),
        interval,
    )
    return writer.format("parquet").partitionBy(table.date_column).start(table.path)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or its watermark drops rows, stop them all and raise.

    Queries are polled round-robin so that one running indefinitely cannot mask another's failure.
    """
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not _has_terminated(query)
            ]
    finally:
        for query in queries:
            query.stop()


def _has_terminated(query: StreamingQuery) -> bool:
    terminated = query.awaitTermination(_WATCH_SECONDS)
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in operators
    ):
        raise DeliveryOrderError(
            f"{dropped_count} rows arrived behind the watermark; replay them in order"
        )
    return terminated


def _build_stream_writer(
    lake: Lake, name: str, rows: DataFrame, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval`` (e.g. "1 minute") or, if unset, catches up and stops."""
    writer = rows.writeStream.option(
        "checkpointLocation", lake.path(f"_checkpoints/{name}")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
