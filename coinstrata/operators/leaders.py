"""Daily gold-layer rankings of the top coins by market cap and liquidity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import rounded_liquidity
from coinstrata.operators.calendar import global_date_window
from coinstrata.operators.history import get_daily_snapshots
from coinstrata.operators.layout import stack
from coinstrata.operators.selection import top_per_group
from coinstrata.schemas import METRIC_COLUMNS

TOP_N = 10


def market_cap_order() -> list[Column]:
    return [F.desc("market_cap_usd"), F.asc("coin_id")]


def largest(
    snapshots: DataFrame, count: int = TOP_N, date_column: str = "report_date"
) -> DataFrame:
    """Return the top ``count`` coins by market cap per date, with their ``rank``. Null market caps are excluded."""
    with_market_cap = snapshots.filter(F.col("market_cap_usd").isNotNull())
    return top_per_group(with_market_cap, [date_column], market_cap_order(), count)


def most_liquid(ratios: DataFrame) -> DataFrame:
    """Return the top coins by liquidity ratio per report date, with their ``rank``."""
    order_by = [F.desc_nulls_last("liquidity_ratio"), "coin_id"]
    return top_per_group(ratios, ["report_date"], order_by, TOP_N)


def market_leaders(history: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top coins by market cap for each date, after deduplicating the history by coin and date."""
    return largest(_get_report_snapshots(history, "price_usd", "market_cap_usd"), count)


def liquidity_analysis(history: DataFrame) -> DataFrame:
    """Return the top coins by volume-to-market-cap ratio for each date in the history."""
    return most_liquid(
        _with_liquidity_ratio(
            _get_report_snapshots(history, "market_cap_usd", "volume_24h")
        )
    )


def both_lists(history: DataFrame, is_daily: bool = False) -> DataFrame:
    """Union ``market_leaders`` and ``liquidity_analysis``, labelled by ``table_name``, shuffling the history once.

    Set ``is_daily`` if the input is already unique per coin and date, so only each partition's top rows are shuffled.
    """
    snapshots = _get_report_snapshots(history, *METRIC_COLUMNS, is_daily=is_daily)
    return stack(
        {
            "market_leaders": largest(snapshots),
            "liquidity_analysis": most_liquid(_with_liquidity_ratio(snapshots)),
        },
        "table_name",
    )


def compute_streaks(leaders: DataFrame) -> DataFrame:
    """Find each coin's streaks of consecutive report dates in ``leaders`` (gaps and islands)."""
    date_window = global_date_window("report_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    coin_row_number = F.row_number().over(
        Window.partitionBy("coin_id").orderBy("report_date")
    )
    return (
        leaders.withColumns(
            {
                "date_no": F.dense_rank().over(date_window),
                "is_latest": F.col("report_date")
                == F.max("report_date").over(unbounded_window),
            }
        )
        .withColumn("dates_missed", F.col("date_no") - coin_row_number)
        .groupBy("coin_id", "dates_missed")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").cast("int").alias("date_count"),
            F.min("rank").alias("best_rank"),
            F.bool_or("is_latest").alias("is_current"),
        )
        .drop("dates_missed")
    )


def _get_report_snapshots(
    history: DataFrame, *metric_columns: str, is_daily: bool = False
) -> DataFrame:
    snapshots = get_daily_snapshots(
        history, "symbol", *metric_columns, is_daily=is_daily
    )
    return snapshots.withColumnRenamed("snapshot_date", "report_date")


def _with_liquidity_ratio(df: DataFrame) -> DataFrame:
    return df.select(
        "report_date", "coin_id", "symbol", rounded_liquidity().alias("liquidity_ratio")
    )
