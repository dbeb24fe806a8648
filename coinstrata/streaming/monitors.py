"""Streaming market monitors: daily leaders, price alerts and stale coins.

Each keeps a first or last tick, or a union of time spans. These merges are idempotent and order-independent,
so the target table holds all the state and no watermark is needed.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstrata.functions.times import time_bucket, utc_date
from coinstrata.operators.calendar import get_distinct_dates, filter_by_date_range
from coinstrata.operators.history import get_daily_closes, nullify_non_finite
from coinstrata.operators.joins import salted_join
from coinstrata.operators.leaders import largest
from coinstrata.operators.quality import FRESHNESS_LIMIT
from coinstrata.operators.selection import latest_per_key
from coinstrata.operators.ticks import TICK_ORDER, silences
from coinstrata.plans.running import compute_running_summary
from coinstrata.sources.lake import Lake
from coinstrata.sources.scratch import materialized
from coinstrata.streaming import feed
from coinstrata.streaming.runner import start_upsert_stream

# Inclusive alert thresholds, as ratios of the live price to the previous close.
ALERT_UP, ALERT_DOWN = 1.1, 0.9


def market_leaders(
    lake: Lake, ticks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each day's top coins by market cap, based on each coin's latest tick.

    Standings are stored for all coins, not just the leaders, because a leader whose market cap falls
    may be replaced by a coin that has no new ticks.
    """
    standings_df = nullify_non_finite(feed.valid(ticks)).withColumn(
        "report_date", utc_date("quoted_at")
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        if dates := lake.standings.add_changes(lake.standings.combine(batch_df)):
            lake.live_leaders.replace(largest(lake.standings.read_dates(dates)), dates)

    updates_df = standings_df.select(*lake.standings.columns)
    return start_upsert_stream(
        lake, "market_leaders", updates_df, lake.standings, interval, upsert_batch
    )


def price_alerts(
    lake: Lake,
    ticks: DataFrame,
    interval: str | None = None,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Record the first tick per coin, day and direction that is at least 10% above or below the previous close.

    Closes come from ``history``, which defaults to the lake's silver table. They are refreshed whenever the
    batch's dates or the silver partitions change, so a running query picks up every load.
    """
    ratio = F.col("price_usd") / F.col("base_price")
    direction = F.when(ratio >= ALERT_UP, "up").when(ratio <= ALERT_DOWN, "down")
    base_prices = _BasePriceCache(lake, history)

    def upsert_batch(batch_df: DataFrame) -> None:
        if dates := get_distinct_dates(batch_df, "alert_date"):
            joined_df = salted_join(
                batch_df, base_prices.on(dates), ["coin_id", "alert_date"]
            )
            alerts_df = joined_df.withColumn("direction", direction).dropna(
                subset="direction"
            )
            lake.price_alerts.add_changes(lake.price_alerts.combine(alerts_df))

    quotes_df = feed.valid(ticks).select(
        "coin_id", "price_usd", *TICK_ORDER, utc_date("quoted_at").alias("alert_date")
    )
    return start_upsert_stream(
        lake, "price_alerts", quotes_df, lake.price_alerts, interval, upsert_batch
    )


def stale_coins(
    lake: Lake, ticks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each coin's activity spans, split at gaps of 24 hours or more, for ``read_feed_gaps``."""

    def upsert_batch(batch_df: DataFrame) -> None:
        # Gaps within a bucket are always below the freshness limit, so only its first and last ticks are needed.
        spans_df = batch_df.groupBy(
            "coin_id", time_bucket("quoted_at", FRESHNESS_LIMIT).alias("slot")
        ).agg(
            F.min("quoted_at").alias("first_quoted_at"),
            F.max("quoted_at").alias("last_quoted_at"),
        )
        lake.feed_spans.add_changes(spans_df)

    quotes_df = feed.valid(ticks).select("coin_id", "quoted_at")
    return start_upsert_stream(
        lake, "stale_coins", quotes_df, lake.feed_spans, interval, upsert_batch
    )


def read_feed_gaps(lake: Lake) -> DataFrame:
    """Return all gaps of 24 hours or more between a coin's ticks or since its latest tick.

    An ongoing gap is reported as soon as other coins' ticks advance event time to that threshold.
    """
    return silences(lake.feed_spans.read())


class _BasePriceCache:
    """Cache each coin's previous closes in one scratch table until the requested dates or silver data change."""

    def __init__(self, lake: Lake, history: DataFrame | None):
        self._lake, self._history = lake, history
        self._scratch = ExitStack()
        self._version = None
        self._rows = None

    def on(self, dates: list[date]) -> DataFrame:
        end = dates[-1] - timedelta(days=1)
        version = dates, (
            self._lake.prices.digests(end) if self._history is None else None
        )
        if version != self._version:
            self._version = None
            self._scratch.close()
            prices_df = _compute_base_prices(self._closes(dates[0], end), dates)
            self._rows, self._version = (
                self._scratch.enter_context(materialized(prices_df, self._lake.spark)),
                version,
            )
        return self._rows

    def _closes(self, start: date, end: date) -> DataFrame:
        """Return daily closes from ``start`` to ``end``, plus at least each coin's latest close before ``start``."""
        if self._history is not None:
            return get_daily_closes(filter_by_date_range(self._history, None, end))

        def get_latest(closes_df: DataFrame) -> DataFrame:
            return latest_per_key(closes_df, ["coin_id"], ["snapshot_date"])

        prices = self._lake.prices
        cutoff = start - timedelta(days=1)
        summary_table = self._lake.last_closes
        prior_df = compute_running_summary(
            prices,
            summary_table,
            cutoff,
            lambda df: get_latest(get_daily_closes(df)),
            get_latest,
        )
        return prior_df.unionByName(get_daily_closes(prices.read_between(start, end)))


def _compute_base_prices(closes_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return each coin's latest close before each date. ``dates`` must be sorted."""
    # Only the latest close before the first date matters, so earlier ones are aggregated away before the shuffle.
    valid_from = F.greatest(F.date_add("snapshot_date", 1), F.lit(dates[0])).alias(
        "valid_from"
    )
    prices_df = closes_df.groupBy("coin_id", valid_from).agg(
        F.max_by("close_usd", "snapshot_date").alias("base_price")
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("coin_id").orderBy("valid_from")
    )
    alert_dates = F.filter(
        F.lit(list(dates)),
        lambda day: day.between(F.col("valid_from"), F.col("valid_through")),
    )
    return prices_df.withColumn(
        "valid_through", F.coalesce(F.date_sub(next_valid_from, 1), F.lit(dates[-1]))
    ).select("coin_id", F.explode(alert_dates).alias("alert_date"), "base_price")
