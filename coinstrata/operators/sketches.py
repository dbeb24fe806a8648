"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from coinstrata.functions.numbers import valid_liquidity
from coinstrata.functions.times import SECOND, utc_date
from coinstrata.operators.calendar import global_date_window
from coinstrata.operators.history import get_daily_snapshots, drop_null_coin_ids
from coinstrata.operators.ticks import delay

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# Enough counters to keep the error in each coin's count below 0.1 percent of all rows.
_FREQUENCY_COUNTERS = 4096


def count_active_coins(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct coin counts across snapshots and ticks."""
    daily = drop_null_coin_ids(history).select(
        F.col("snapshot_date").alias("activity_date"), "coin_id"
    )
    live = drop_null_coin_ids(ticks).select(
        utc_date("received_at").alias("activity_date"), "coin_id"
    )
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("coin_id"), _DISTINCT_PRECISION)
    sketches = (
        daily.unionByName(live).groupBy("activity_date").agg(sketch.alias("sketch"))
    )

    def estimate_distinct(window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    date_window = global_date_window("activity_date")
    return sketches.select(
        "activity_date",
        F.hll_sketch_estimate("sketch").alias("coins_1d"),
        estimate_distinct(date_window.rangeBetween(-6, 0)).alias("coins_7d"),
        estimate_distinct(date_window).alias("coins_to_date"),
    )


def compute_liquidity_quantiles(history: DataFrame) -> DataFrame:
    """Estimate daily quantiles of the volume-to-market-cap ratio across all coins."""
    ratios = get_daily_snapshots(history, "market_cap_usd", "volume_24h").withColumn(
        "value", valid_liquidity()
    )
    return _compute_quantiles(
        ratios,
        "snapshot_date",
        "coin_count",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def compute_delay_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate delay quantiles, in seconds, of deduplicated ticks for each arrival date."""
    delays = (
        ticks.select("tick_id", "quoted_at", "received_at")
        .distinct()
        .select(
            utc_date("received_at").alias("received_date"),
            (delay() / SECOND).alias("value"),
        )
    )
    levels = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return _compute_quantiles(delays, "received_date", "tick_count", levels)


def find_frequent_coins(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the heavy-hitter coins for each arrival date.

    Includes every coin with at least ``min_share`` of that day's rows, and none with less than half that share.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    max_items_tracked = max(_FREQUENCY_COUNTERS, 20 * k)
    top_k = F.call_function(
        "approx_top_k", F.col("coin_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        drop_null_coin_ids(ticks)
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(top_k.alias("frequent"), F.count("*").alias("day_rows"))
        .select(
            "received_date",
            F.inline("frequent").alias("coin_id", "estimated_rows"),
            "day_rows",
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("day_rows"))
    )


def _compute_quantiles(
    df: DataFrame, date_column: str, count_column: str, levels: Mapping[str, float]
) -> DataFrame:
    quantiles = F.percentile_approx("value", list(levels.values()), _QUANTILE_ACCURACY)
    return (
        df.dropna(subset="value")
        .groupBy(date_column)
        .agg(
            F.count("*").alias(count_column),
            *(quantiles[i].alias(name) for i, name in enumerate(levels))
        )
    )
