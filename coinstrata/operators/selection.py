"""Per-key deduplication and ranking. Operators prune before shuffling, so no task receives all rows of a hot key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions import ColumnOrName
from coinstrata.sources.scratch import materialize


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order``, with ``columns`` (default: all) and any ``aggregates``."""
    return _deduplicate_by_key(F.max_by, rows, keys, order, columns, aggregates)


def earliest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key by ``order``, with ``columns`` (default: all)."""
    return _deduplicate_by_key(F.min_by, rows, keys, order, columns, {})


def top_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their 1-based ``rank``.

    Spark plans this as a window group limit: each input task emits at most ``limit`` rows per group.
    That optimization applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``; larger limits
    fall back to a distributed sort.
    """
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rank_within(rows, group_keys, order).filter(F.col("rank") <= limit)
        return ranked.withColumn("rank", F.col("rank").cast("int"))
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= limit)


def rank_within(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, for groups of any size. ``order`` must not produce ties.

    A window would sort each group in a single task. Instead, range partitioning distributes the groups
    across tasks, rows are numbered within each partition, and those numbers are offset by the group's
    row count in the preceding partitions.
    """
    indexed = materialize(
        rows.repartitionByRange(*group_keys, *order)
        .sortWithinPartitions(*group_keys, *order)
        .withColumns(
            {
                "slice_no": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("slice_no")
    offsets = (
        indexed.groupBy(*group_keys, "slice_no")
        .agg(F.count("*").alias("size"), F.max("position").alias("last_position"))
        .select(
            F.struct(*group_keys, "slice_no").alias("slice"),
            (F.sum("size").over(cumulative_window) - F.col("last_position")).alias(
                "shift"
            ),
        )
    )
    return (
        indexed.withColumn("slice", F.struct(*group_keys, "slice_no"))
        .join(offsets, "slice")
        .select(*rows.columns, (F.col("position") + F.col("shift")).alias("rank"))
    )


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str] | None,
    aggregates: dict[str, Column],
) -> DataFrame:
    if columns is None:
        columns = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(F.struct(*columns), F.struct(*order)).alias("chosen")
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *extra_aggs)
        .select(*keys, "chosen.*", *aggregates)
    )
