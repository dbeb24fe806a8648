"""Streaming aggregations over the tick feed.

The queries run in update mode: a micro-batch emits the full current value of every row it changed, and
only those rows are written. Open windows are therefore visible immediately, and retrying a batch is
idempotent. Partial aggregation before the shuffle reduces skew when one coin dominates the feed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstrata.functions.numbers import percent_change, valid_liquidity
from coinstrata.functions.times import MINUTE, SECOND, micros_between, utc_date
from coinstrata.operators.ticks import TICK_ORDER, delay
from coinstrata.sources.changes import MergeOnReadTable
from coinstrata.sources.lake import Lake
from coinstrata.streaming import feed
from coinstrata.streaming.runner import start_upsert_stream

SESSION_GAP_MINUTES = 30


def hourly_candles(
    lake: Lake, ticks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain OHLC candles per coin and UTC hour."""
    candles_df = (
        _deduplicate_valid_ticks(ticks)
        .groupBy("coin_id", F.window("quoted_at", "1 hour"))
        .agg(
            _first_price().alias("open_usd"),
            F.max("price_usd").alias("high_usd"),
            F.min("price_usd").alias("low_usd"),
            _last_price().alias("close_usd"),
            F.count("*").alias("tick_count"),
        )
    )
    return _start_window_upserts(
        lake, "hourly_candles", candles_df, lake.hourly_candles, "hour_start", interval
    )


def sliding_stats(
    lake: Lake, ticks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain price and liquidity statistics per coin over 24-hour windows that slide every six hours."""
    stats_df = (
        _deduplicate_valid_ticks(ticks)
        .groupBy("coin_id", F.window("quoted_at", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("tick_count"),
            F.avg("price_usd").alias("avg_price"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            F.avg(valid_liquidity()).alias("avg_liquidity_ratio"),
        )
    )
    return _start_window_upserts(
        lake, "sliding_stats", stats_df, lake.sliding_stats, "window_start", interval
    )


def feed_bursts(
    lake: Lake, ticks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the partial aggregates that ``read_sessions`` merges into per-coin sessions.

    A session window would shuffle all of a coin's ticks to one task and not emit open sessions. Ticks in a
    tumbling window as long as the session gap always share a session, so each window can be aggregated independently.
    """
    bursts_df = (
        _deduplicate_valid_ticks(ticks)
        .groupBy("coin_id", F.window("quoted_at", f"{SESSION_GAP_MINUTES} minutes"))
        .agg(
            F.min("quoted_at").alias("first_quoted_at"),
            F.max("quoted_at").alias("last_quoted_at"),
            F.count("*").alias("tick_count"),
            _first_price().alias("first_price"),
            _last_price().alias("last_price"),
        )
    )
    return _start_window_upserts(
        lake, "feed_bursts", bursts_df, lake.feed_bursts, "slot_start", interval
    )


def read_sessions(lake: Lake) -> DataFrame:
    """Return each coin's sessions, including open ones. A gap over ``SESSION_GAP_MINUTES`` starts a new session."""
    coin_window = Window.partitionBy("coin_id").orderBy("slot_start")
    gap_micros = micros_between(
        F.lag("last_quoted_at").over(coin_window), "first_quoted_at"
    )
    return (
        lake.feed_bursts.read()
        .withColumn("follows_pause", gap_micros > SESSION_GAP_MINUTES * MINUTE)
        .withColumn("session_no", F.count_if("follows_pause").over(coin_window))
        .groupBy("coin_id", "session_no")
        .agg(
            F.min("first_quoted_at").alias("first_quoted_at"),
            F.max("last_quoted_at").alias("last_quoted_at"),
            F.sum("tick_count").alias("tick_count"),
            F.min_by("first_price", "slot_start").alias("first_price"),
            F.max_by("last_price", "slot_start").alias("last_price"),
        )
        .drop("session_no")
    )


def coin_trends(
    lake: Lake, ticks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the first, latest and average price per coin and symbol. The state holds one row per group."""
    trends_df = (
        _deduplicate_valid_ticks(ticks)
        .groupBy("coin_id", "symbol")
        .agg(
            _first_price().alias("initial_price"),
            _last_price().alias("current_price"),
            F.avg("price_usd").alias("avg_price_period"),
            F.count("*").alias("tick_count"),
        )
        .withColumn(
            "price_change_pct", percent_change("current_price", "initial_price")
        )
    )
    return start_upsert_stream(
        lake, "coin_trends", trends_df, lake.live_trends, interval
    )


def feed_audit(
    lake: Lake, ticks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count undated, early, on-time, late and duplicate ticks per arrival hour."""
    deliveries_df = ticks.withWatermark("received_at", feed.STATE_RETENTION).select(
        "received_at", F.lit("delivery").alias("kind"), delay().alias("delay")
    )
    deduplicated_df = feed.once(ticks, "received_at").select(
        "received_at", feed.classify_timeliness().alias("kind"), delay().alias("delay")
    )
    kind = F.col("kind")
    kinds = ("delivery", "undated", "early", "on_time", "late")
    audit_df = (
        deliveries_df.unionByName(deduplicated_df)
        .groupBy(F.window("received_at", "1 hour"))
        .agg(
            *(F.count_if(kind == name).alias(f"{name}_count") for name in kinds),
            (F.count_if(kind == "delivery") - F.count_if(kind != "delivery")).alias(
                "repeat_count"
            ),
            (F.max("delay") / SECOND).alias("max_delay_seconds"),
        )
    )
    return _start_window_upserts(
        lake, "feed_audit", audit_df, lake.feed_audit, "hour_start", interval
    )


def _deduplicate_valid_ticks(ticks: DataFrame) -> DataFrame:
    return feed.once(feed.valid(ticks))


def _first_price() -> Column:
    return F.min_by("price_usd", F.struct(*TICK_ORDER))


def _last_price() -> Column:
    return F.max_by("price_usd", F.struct(*TICK_ORDER))


def _start_window_upserts(
    lake: Lake,
    name: str,
    windowed_df: DataFrame,
    table: MergeOnReadTable,
    start_column: str,
    interval: str | None,
) -> StreamingQuery:
    df = windowed_df.withColumns(
        {
            start_column: F.col("window.start"),
            table.date_column: utc_date("window.start"),
        }
    )
    return start_upsert_stream(lake, name, df.select(*table.columns), table, interval)
