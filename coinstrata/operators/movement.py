"""Per-coin price movement metrics. Inputs are daily closes, with at most one row per coin and date."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import percent_change
from coinstrata.operators.history import (
    DAILY_KEY,
    coin_date_window,
    previous_day_value,
    log_return,
)
from coinstrata.operators.leaders import TOP_N
from coinstrata.operators.selection import top_per_group


def compute_price_changes(closes: DataFrame) -> DataFrame:
    """Compute the percent change from the previous close and from the closes exactly 7 and 30 days earlier."""
    window = coin_date_window()
    previous_close = F.lag("close_usd").over(window)

    def percent_change_over(days: int) -> Column:
        base_close = F.max("close_usd").over(window.rangeBetween(-days, -days))
        return percent_change("close_usd", base_close).alias(f"change_{days}d_pct")

    return closes.select(
        *DAILY_KEY,
        "close_usd",
        F.lag("snapshot_date").over(window).alias("previous_date"),
        previous_close.alias("previous_close"),
        percent_change("close_usd", previous_close).alias("change_pct"),
        percent_change_over(7),
        percent_change_over(30),
    )


def rank_daily_gainers_and_losers(closes: DataFrame) -> DataFrame:
    """Return the top gainers and losers per date, ranked by day-over-day percent change."""
    movers = (
        closes.withColumn(
            "change_pct", percent_change("close_usd", previous_day_value("close_usd"))
        )
        .filter(F.col("change_pct") != 0)
        .withColumn(
            "side", F.when(F.col("change_pct") > 0, "gainer").otherwise("loser")
        )
    )
    order_by = [F.abs("change_pct").desc(), "coin_id"]
    ranked = top_per_group(movers, ["snapshot_date", "side"], order_by, TOP_N)
    return ranked.select(
        "snapshot_date", "side", "rank", "coin_id", "close_usd", "change_pct"
    )


def build_period_candles(closes: DataFrame) -> DataFrame:
    """Build weekly and monthly OHLC candles per coin, with average volume. Weeks start on Monday."""
    periods = [
        F.struct(
            F.lit(unit).alias("period_type"),
            F.trunc("snapshot_date", unit).alias("period_start"),
        )
        for unit in ("week", "month")
    ]
    return (
        closes.select("*", F.inline(F.array(*periods)))
        .groupBy("coin_id", "period_type", "period_start")
        .agg(
            F.min_by("close_usd", "snapshot_date").alias("open_usd"),
            F.max("close_usd").alias("high_usd"),
            F.min("close_usd").alias("low_usd"),
            F.max_by("close_usd", "snapshot_date").alias("close_usd"),
            F.count("*").cast("int").alias("date_count"),
            F.avg("volume_24h").alias("avg_volume"),
        )
    )


def compute_rolling_indicators(closes: DataFrame) -> DataFrame:
    """Compute moving averages over 7 and 30 calendar days, and the 30-day volatility of daily log returns."""
    window_7d, window_30d = (
        coin_date_window().rangeBetween(1 - days, 0) for days in (7, 30)
    )
    return closes.withColumn("log_return", log_return()).select(
        *DAILY_KEY,
        "close_usd",
        F.avg("close_usd").over(window_7d).alias("avg_7d"),
        F.avg("close_usd").over(window_30d).alias("avg_30d"),
        F.count("log_return").over(window_30d).cast("int").alias("return_count"),
        F.stddev_samp("log_return").over(window_30d).alias("volatility_30d"),
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery dates."""
    # Used as the second struct field so that max() breaks ties by earliest date.
    tiebreaker = (-F.unix_date("snapshot_date")).alias("earliness")
    peak, trough = F.col("peak"), F.col("worst")
    drawdown = ((peak["close_usd"] - F.col("close_usd")) / peak["close_usd"]).alias(
        "depth"
    )
    is_recovered = (F.col("snapshot_date") > trough["snapshot_date"]) & (
        F.col("close_usd") >= trough["peak"]["close_usd"]
    )

    def min_date_if_drawdown(date_column: Column) -> Column:
        return F.min(F.when(trough["depth"] > 0, date_column))

    return (
        closes.withColumn(
            "peak",
            F.max(F.struct("close_usd", tiebreaker, "snapshot_date")).over(
                coin_date_window()
            ),
        )
        .withColumn("fall", F.struct(drawdown, tiebreaker, "snapshot_date", "peak"))
        .withColumn("worst", F.max("fall").over(Window.partitionBy("coin_id")))
        .groupBy("coin_id")
        .agg(
            F.max(trough["depth"]).alias("max_drawdown"),
            min_date_if_drawdown(trough["peak"]["snapshot_date"]).alias("peak_date"),
            min_date_if_drawdown(trough["snapshot_date"]).alias("trough_date"),
            min_date_if_drawdown(F.when(is_recovered, F.col("snapshot_date"))).alias(
                "recovery_date"
            ),
        )
    )


def compute_ema_trend(
    closes: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMA) per coin, with smoothing factor 2 / (span + 1).

    An EMA is recursive and cannot be expressed as a window function without overflowing on long histories.
    Instead, each coin's closes are collected into an array and processed in vectorised NumPy batches.
    """

    def compute_ema(span: int) -> Column:
        @F.arrow_udf("array<double>")
        def ema_udf(prices: pa.Array) -> pa.Array:
            return _compute_ema_lists(prices, weight=2 / (span + 1))

        return ema_udf("days.close_usd")

    return (
        closes.groupBy("coin_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("snapshot_date", "close_usd"))).alias(
                "days"
            )
        )
        .withColumns(
            {"fast_price": compute_ema(fast_span), "slow_price": compute_ema(slow_span)}
        )
        .select("coin_id", F.inline(F.arrays_zip("days", "fast_price", "slow_price")))
        .select("coin_id", "days.*", "fast_price", "slow_price")
    )


def _compute_ema_lists(price_lists: pa.Array, weight: float) -> pa.Array:
    values = price_lists.flatten().to_numpy(zero_copy_only=False, writable=True)
    lengths = price_lists.value_lengths().to_numpy()
    offsets = np.concatenate([[0], lengths.cumsum()])
    for step in range(1, lengths.max(initial=0)):
        indices = offsets[:-1][lengths > step] + step
        values[indices] = values[indices - 1] + weight * (
            values[indices] - values[indices - 1]
        )
    return pa.ListArray.from_arrays(offsets, values)
