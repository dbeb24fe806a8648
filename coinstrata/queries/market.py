"""Market analytics over daily price history and tick data."""

from pyspark.sql import DataFrame, SparkSession

from coinstrata.operators import leaders, market, movement, sketches, ticks, trends
from coinstrata.operators.history import get_daily_closes
from coinstrata.sources.extract import open_extract


def top_gainers_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 gainers and top 10 losers over the full history."""
    return trends.rank_gainers_and_losers(open_extract(spark, data_dir).history())


def daily_gainers_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 gainers and top 10 losers for each date."""
    return movement.rank_daily_gainers_and_losers(
        get_daily_closes(open_extract(spark, data_dir).history())
    )


def daily_price_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with its percent change from the previous close and over 7 and 30 days."""
    return movement.compute_price_changes(
        get_daily_closes(open_extract(spark, data_dir).history())
    )


def volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading volume statistics per coin, per date and overall."""
    return market.compute_volume_stats(open_extract(spark, data_dir).history())


def market_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of market-wide aggregates per date."""
    return market.daily_overview(open_extract(spark, data_dir).history())


def market_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank changes for coins that entered, left or stayed in the top 100."""
    return market.compute_rank_changes(open_extract(spark, data_dir).history())


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-cap-weighted price index of the top 100 coins, rebalanced daily."""
    return market.compute_price_index(open_extract(spark, data_dir).history())


def leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's streaks of consecutive report dates in the top 10 by market cap."""
    return leaders.compute_streaks(
        leaders.market_leaders(open_extract(spark, data_dir).history())
    )


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly OHLC candles per coin."""
    return movement.build_period_candles(
        get_daily_closes(open_extract(spark, data_dir).history(), "volume_24h")
    )


def rolling_price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and rolling volatility per coin."""
    return movement.compute_rolling_indicators(
        get_daily_closes(open_extract(spark, data_dir).history())
    )


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of each coin's price."""
    return movement.compute_ema_trend(
        get_daily_closes(open_extract(spark, data_dir).history())
    )


def coin_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and its recovery date, if any."""
    return movement.max_drawdown(
        get_daily_closes(open_extract(spark, data_dir).history())
    )


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted average prices (TWAP) from irregular ticks, so that bursts do not dominate."""
    return ticks.compute_time_weighted_prices(open_extract(spark, data_dir).ticks())


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct counts of quoted coins."""
    extract = open_extract(spark, data_dir)
    return sketches.count_active_coins(extract.history(), extract.ticks())


def approx_liquidity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide liquidity ratio quantiles per date."""
    return sketches.compute_liquidity_quantiles(open_extract(spark, data_dir).history())


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the live feed's typical and tail latency per day, to help choose the allowed lateness for ticks."""
    return sketches.compute_delay_quantiles(open_extract(spark, data_dir).ticks())


def approx_busiest_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the coins that account for approximately 1% or more of a day's ticks."""
    return sketches.find_frequent_coins(open_extract(spark, data_dir).ticks())
