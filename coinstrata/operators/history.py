"""Daily views of the append-only silver history.

The history can contain any number of rows per coin and date. These views first deduplicate it using
partial aggregation. That leaves at most one row per coin and date, so per-coin window partitions stay
small regardless of skew in the history.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coinstrata.functions import ColumnOrName
from coinstrata.functions.numbers import clip, finite_or_null, is_positive
from coinstrata.operators.selection import latest_per_key
from coinstrata.schemas import METRIC_COLUMNS

DAILY_KEY = ("coin_id", "snapshot_date")
# All rows in a load share a timestamp, so source file and record number break ties.
LOAD_ORDER = ("processed_at", "source_file", "record_no")
# Data can arrive late, so the snapshot date takes precedence over the load time.
HISTORY_ORDER = ("snapshot_date", *LOAD_ORDER)
# Daily log returns are clipped to this magnitude for modelling, because a few prices are off by a factor of 100.
RETURN_LIMIT = 0.2


def drop_null_coin_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("coin_id").isNotNull())


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices, market caps and volumes with null."""
    return df.withColumns(
        {name: finite_or_null(name) for name in METRIC_COLUMNS if name in df.columns}
    )


def get_daily_snapshots(
    history: DataFrame, *columns: str, is_daily: bool = False
) -> DataFrame:
    """Return ``columns`` from the latest row per coin and date, with non-finite metrics set to null.

    Set ``is_daily`` to skip the deduplication shuffle if the input is already unique per coin and date.
    """
    # Filter null dates up front. Otherwise a join on the date would push this filter into only one
    # branch of the plan, preventing exchange reuse with the other branches.
    valid_df = drop_null_coin_ids(history).filter(F.col("snapshot_date").isNotNull())
    if is_daily:
        return nullify_non_finite(valid_df.select(*DAILY_KEY, *columns))
    return nullify_non_finite(latest_per_key(valid_df, DAILY_KEY, LOAD_ORDER, columns))


def get_daily_closes(history: DataFrame, *columns: str) -> DataFrame:
    """Return daily snapshots with a positive price, renaming ``price_usd`` to ``close_usd``."""
    snapshots = get_daily_snapshots(history, "price_usd", *columns)
    return snapshots.filter(is_positive("price_usd")).withColumnRenamed(
        "price_usd", "close_usd"
    )


def coin_date_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy("coin_id").orderBy(F.unix_date("snapshot_date"))


def previous_day_value(column: ColumnOrName) -> Column:
    """Return the coin's value on the previous calendar day, or null if it has no row for that day."""
    window = coin_date_window()
    is_consecutive = (
        F.datediff("snapshot_date", F.lag("snapshot_date").over(window)) == 1
    )
    return F.when(is_consecutive, F.lag(column).over(window))


def log_return() -> Column:
    """Compute the log return relative to the previous calendar day's close."""
    return F.log(F.col("close_usd") / previous_day_value("close_usd"))


def compute_daily_returns(history: DataFrame) -> DataFrame:
    """Compute ``log_return`` per coin and date, dropping rows where it is undefined."""
    return (
        get_daily_closes(history)
        .select(*DAILY_KEY, log_return().alias("log_return"))
        .dropna()
    )


def compute_clipped_returns(history: DataFrame) -> DataFrame:
    """Compute daily log returns clipped to +/- ``RETURN_LIMIT``."""
    return compute_daily_returns(history).withColumn(
        "log_return", clip("log_return", -RETURN_LIMIT, RETURN_LIMIT)
    )
