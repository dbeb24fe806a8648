"""Forecasting models fitted using only aggregate functions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.operators.calendar import global_date_window

MIN_CLOSES = 5
MIN_TRAINING_EXAMPLES = 30


def fit_growth_trends(closes: DataFrame, forecast_date: date) -> DataFrame:
    """Fit a linear trend to each coin's log closing prices and predict the price on ``forecast_date``."""
    log_close = F.log("close_usd")
    day_offset = F.datediff("snapshot_date", F.lit(forecast_date))
    # Use constant prices directly, since a log/exp round trip would add floating-point error.
    constant_price = F.when(
        F.min("close_usd") == F.max("close_usd"), F.min("close_usd")
    )
    return (
        closes.groupBy("coin_id")
        .agg(
            F.lit(forecast_date).alias("forecast_date"),
            F.count("*").cast("int").alias("close_count"),
            F.exp(F.regr_slope(log_close, day_offset)).alias("daily_growth"),
            F.coalesce(
                constant_price, F.exp(F.regr_intercept(log_close, day_offset))
            ).alias("forecast_price"),
        )
        .filter(F.col("close_count") >= MIN_CLOSES)
    )


def backtest_walk_forward(examples: DataFrame) -> DataFrame:
    """For each date, regress the return on the previous return over all earlier dates and evaluate on that date.

    The least-squares fit and its error can be derived from means and covariances, so one aggregation
    per date plus running totals avoids refitting for every date.
    """
    x = F.col("previous_return")
    y = F.col("actual_return")
    daily_stats = examples.groupBy("target_date").agg(
        F.count("*").alias("test_count"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.covar_pop(x, y).alias("covariance"),
    )
    count, mean_x, mean_y, var_x, var_y, covariance, slope, intercept = map(
        F.col,
        (
            "test_count",
            "mean_x",
            "mean_y",
            "var_x",
            "var_y",
            "covariance",
            "slope",
            "intercept",
        ),
    )
    train_window = global_date_window("target_date").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_train_mean(daily_mean: Column) -> Column:
        return F.sum(count * daily_mean).over(train_window) / F.sum(count).over(
            train_window
        )

    train_mean_x = compute_train_mean(mean_x)
    train_mean_y = compute_train_mean(mean_y)
    fitted_slope = F.try_divide(
        compute_train_mean(covariance + mean_x * mean_y) - train_mean_x * train_mean_y,
        compute_train_mean(var_x + mean_x**2) - train_mean_x**2,
    )
    bias = mean_y - intercept - slope * mean_x
    residual_variance = F.greatest(
        var_y - 2 * slope * covariance + slope**2 * var_x, F.lit(0.0)
    )
    return (
        daily_stats.withColumns(
            {
                "train_count": F.sum(count).over(train_window),
                "x_varies": F.min("min_x").over(train_window)
                < F.max("max_x").over(train_window),
                "slope": fitted_slope,
                "intercept": train_mean_y - fitted_slope * train_mean_x,
            }
        )
        .filter((F.col("train_count") >= MIN_TRAINING_EXAMPLES) & F.col("x_varies"))
        .select(
            "target_date",
            "train_count",
            "intercept",
            "slope",
            "test_count",
            F.sqrt(residual_variance + bias**2).alias("model_rmse"),
            F.sqrt(var_y + mean_y**2).alias("naive_rmse"),
        )
    )
