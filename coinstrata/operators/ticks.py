"""Batch transformations of real-time ticks.

The data is skewed (one coin can account for a third of all ticks), so no step sends all of a coin's
ticks to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import clip, is_positive
from coinstrata.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    time_bucket,
    utc_date,
)
from coinstrata.operators.history import (
    DAILY_KEY,
    HISTORY_ORDER,
    get_daily_closes,
    drop_null_coin_ids,
)
from coinstrata.operators.joins import salted_join
from coinstrata.operators.quality import FRESHNESS_LIMIT
from coinstrata.operators.selection import latest_per_key
from coinstrata.sources.scratch import materialize

TICK_ORDER = ("quoted_at", "tick_id")


def delay() -> Column:
    """Return the microseconds from a tick's event time to its arrival; negative if the sender's clock is ahead."""
    return micros_between("quoted_at", "received_at")


def filter_valid_prices(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null coin id and a finite, positive price."""
    return drop_null_coin_ids(df).filter(is_positive("price_usd"))


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a valid price that arrived at or after their event time, with no limit on lateness."""
    return filter_valid_prices(ticks).filter(F.col("quoted_at") <= F.col("received_at"))


def get_latest_quotes(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each coin's latest price across daily snapshots and live ticks.

    ``is_fresh`` is true if the quote is less than a day older than the latest quote of any coin.
    """

    def get_latest_per_coin(
        df: DataFrame, order: tuple[str, ...], time_column: str, origin: str
    ) -> DataFrame:
        latest = latest_per_key(
            df, ["coin_id"], order, ["symbol", "price_usd", time_column]
        )
        return latest.withColumnRenamed(time_column, "quote_at").withColumn(
            "origin", F.lit(origin)
        )

    daily = get_latest_per_coin(
        filter_valid_prices(history), HISTORY_ORDER, "processed_at", "daily"
    )
    live = get_latest_per_coin(
        filter_valid_ticks(ticks), TICK_ORDER, "quoted_at", "live"
    )
    quotes = materialize(
        latest_per_key(
            daily.unionByName(live),
            ["coin_id"],
            ["quote_at", F.col("origin") == "live"],
        )
    )
    as_of = quotes.agg(F.max("quote_at")).scalar()
    return quotes.withColumn(
        "is_fresh", micros_between("quote_at", as_of) < FRESHNESS_LIMIT
    )


def reconcile_closes(history: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare each daily close with the coin's latest tick in the 24 hours up to the close's load time.

    The lookback spans two UTC days. Joining on coin and day therefore matches each tick only to closes
    loaded that day or the next, and a partial aggregation keeps the latest tick per close.
    """
    closes = materialize(get_daily_closes(history, "processed_at"))
    load_day = time_bucket("processed_at", DAY)
    closes_by_day = closes.withColumn(
        "day_no", F.explode(F.array(load_day - 1, load_day))
    )
    ticks_by_day = (
        filter_valid_prices(ticks)
        .dropna(subset="quoted_at")
        .select(
            "coin_id",
            time_bucket("quoted_at", DAY).alias("day_no"),
            *TICK_ORDER,
            F.col("price_usd").alias("tick_price"),
        )
    )
    matched_ticks = salted_join(
        ticks_by_day, closes_by_day, ["coin_id", "day_no"]
    ).filter(micros_between("quoted_at", "processed_at").between(0, DAY))
    latest_ticks = latest_per_key(
        matched_ticks, DAILY_KEY, TICK_ORDER, ["tick_id", "quoted_at", "tick_price"]
    )
    return (
        closes.drop("processed_at")
        .join(latest_ticks, list(DAILY_KEY), "left")
        .withColumn("price_ratio", F.col("close_usd") / F.col("tick_price"))
    )


def compute_time_weighted_prices(ticks: DataFrame) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per coin and UTC day, from the first tick to midnight.

    Ticks are sorted only within each minute and then aggregated to one row per minute. Each minute's
    last price is carried forward until the next tick.
    """
    deduplicated = (
        filter_valid_ticks(ticks)
        .groupBy("coin_id", "quoted_at")
        .agg(F.max_by("price_usd", "tick_id").alias("price_usd"))
    )
    quotes = deduplicated.select(
        "coin_id",
        "price_usd",
        time_bucket("quoted_at", MINUTE).alias("minute"),
        F.unix_micros("quoted_at").alias("micros"),
    )
    next_tick_micros = F.lead("micros").over(
        Window.partitionBy("coin_id", "minute").orderBy("micros")
    )
    minute_bars = (
        quotes.withColumn(
            "held", F.coalesce(next_tick_micros - F.col("micros"), F.lit(0))
        )
        .groupBy("coin_id", "minute")
        .agg(
            F.min("micros").alias("first"),
            F.max("micros").alias("last"),
            F.max_by("price_usd", "micros").alias("last_price"),
            F.sum(F.col("price_usd") * F.col("held")).alias("area"),
            F.sum("price_usd").alias("price_sum"),
            F.min("price_usd").alias("low"),
            F.max("price_usd").alias("high"),
            F.count("*").alias("quote_count"),
        )
        .withColumn("tick_date", utc_date(F.timestamp_micros("first")))
    )

    day_end_micros = (F.unix_date("tick_date") + 1) * F.lit(DAY)
    next_bar_micros = F.lead("first").over(
        Window.partitionBy("coin_id", "tick_date").orderBy("minute")
    )
    last_price_duration = F.coalesce(next_bar_micros, day_end_micros) - F.col("last")
    total_duration = day_end_micros - F.min("first")

    def compute_mean_price(sum_column: str, total_weight: Column) -> Column:
        # Clip so that floating-point error cannot push the mean outside the observed price range.
        return clip(F.sum(sum_column) / total_weight, F.min("low"), F.max("high"))

    return (
        minute_bars.withColumn(
            "area", F.col("area") + F.col("last_price") * last_price_duration
        )
        .groupBy("coin_id", "tick_date")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            (total_duration / SECOND).alias("covered_seconds"),
            compute_mean_price("area", total_duration).alias("weighted_price"),
            compute_mean_price("price_sum", F.sum("quote_count")).alias("plain_price"),
        )
    )


def join_spans(spans: DataFrame) -> DataFrame:
    """Merge each coin's tick spans that overlap or are separated by a gap of less than 24 hours."""
    coin_window = Window.partitionBy("coin_id").orderBy(
        "first_quoted_at", "last_quoted_at"
    )
    prev_max_end = F.max("last_quoted_at").over(
        coin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "follows_silence",
            micros_between(prev_max_end, "first_quoted_at") >= FRESHNESS_LIMIT,
        )
        .withColumn("span_no", F.count_if("follows_silence").over(coin_window))
        .groupBy("coin_id", "span_no")
        .agg(
            F.min("first_quoted_at").alias("first_quoted_at"),
            F.max("last_quoted_at").alias("last_quoted_at"),
        )
    )


def silences(spans: DataFrame) -> DataFrame:
    """Find gaps of at least 24 hours after merged spans. Ongoing gaps are measured to the latest tick of any coin."""
    as_of = spans.agg(F.max("last_quoted_at")).scalar()
    resumed_at = F.lead("first_quoted_at").over(
        Window.partitionBy("coin_id").orderBy("first_quoted_at")
    )
    gap_duration = micros_between("silent_from", F.coalesce("resumed_at", as_of))
    return (
        spans.select(
            "coin_id",
            F.col("last_quoted_at").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .filter(gap_duration >= FRESHNESS_LIMIT)
        .withColumn("silent_hours", gap_duration / HOUR)
    )
