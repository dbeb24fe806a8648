"""Queries that train and apply the statistical models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coinstrata.models import comovement, forecasts, prediction, segments, similarity
from coinstrata.operators.calendar import get_latest_date
from coinstrata.operators.history import compute_clipped_returns, get_daily_closes
from coinstrata.plans import forecasting, monitoring
from coinstrata.sources.extract import open_extract
from coinstrata.sources.lake import Lake


def leader_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the top 100 coins by market cap."""
    return comovement.compute_leader_correlations(
        open_extract(spark, data_dir).history()
    )


def coin_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta and alpha against the market index."""
    return comovement.compute_market_betas(open_extract(spark, data_dir).history())


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the common market factor in daily coin returns and its explained variance."""
    return comovement.market_factor(
        compute_clipped_returns(open_extract(spark, data_dir).history())
    )


def approx_similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's approximate nearest neighbour by returns, to detect wrapped coins or duplicate listings."""
    return similarity.find_most_similar_coins(
        compute_clipped_returns(open_extract(spark, data_dir).history())
    )


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into five segments by size and liquidity."""
    return segments.coin_segments(open_extract(spark, data_dir).history())


def coin_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each coin's growth trend and extrapolate it to the day after the latest snapshot."""
    history = open_extract(spark, data_dir).history()
    return forecasts.fit_growth_trends(
        get_daily_closes(history), get_latest_date(history) + timedelta(days=1)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of an AR(1) return model against a zero-return baseline."""
    returns = compute_clipped_returns(open_extract(spark, data_dir).history())
    return forecasts.backtest_walk_forward(prediction.build_next_day_examples(returns))


def next_day_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a next-day return model, and score all dates; the last 14 are held out."""
    lake = Lake.temporary(spark)
    examples = forecasting.prepare_examples(
        lake, open_extract(spark, data_dir).history()
    )
    predictions = forecasting.train_return_model(lake, examples).scored
    return predictions.select(
        "coin_id", "target_date", "is_test", "actual_return", "predicted_return"
    )


def price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a price direction classifier, and score all dates; the last 14 are held out."""
    lake = Lake.temporary(spark)
    examples = forecasting.prepare_examples(
        lake, open_extract(spark, data_dir).history()
    )
    predictions = forecasting.train_direction_model(lake, examples).scored
    return predictions.select(
        "coin_id",
        "target_date",
        "is_test",
        prediction.went_up().alias("went_up"),
        "up_probability",
    )


def next_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both next-day models, then publish each coin's predicted price and probability of an increase."""
    history = open_extract(spark, data_dir).history()
    lake = Lake.temporary(spark)
    forecasting.train(lake, history)
    forecasting.publish_forecast(lake, get_latest_date(history), history)
    return lake.outlook.read()


def quote_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an anomaly model on daily changes in price, market cap and volume, and score every snapshot."""
    return monitoring.train_anomaly_model(
        Lake.temporary(spark), open_extract(spark, data_dir).history()
    )
