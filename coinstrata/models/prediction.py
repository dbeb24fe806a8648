"""Next-day return and direction models, trained on all coins with MLlib, saved, and reloaded for scoring.

Both use the coin's previous return as their only feature: daily returns show weak lag-1 autocorrelation,
and longer lags add no out-of-sample predictive power.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import clip
from coinstrata.operators.history import (
    RETURN_LIMIT,
    get_daily_closes,
    previous_day_value,
    log_return,
)

TEST_DAYS = 14
# Keep probabilities away from 0 and 1, even if the training data contains only one class.
_MIN_PROBABILITY = 1e-12


def build_next_day_examples(returns: DataFrame) -> DataFrame:
    """Pair the ``actual_return`` on each ``target_date`` with the prior day's return, ``previous_return``."""
    return returns.select(
        "coin_id",
        F.col("snapshot_date").alias("target_date"),
        previous_day_value("log_return").alias("previous_return"),
        F.col("log_return").alias("actual_return"),
    ).dropna()


def flag_test_examples(examples: DataFrame, last_date: date) -> DataFrame:
    """Add an ``is_test`` flag for examples in the ``TEST_DAYS`` days ending on ``last_date``."""
    return examples.withColumn(
        "is_test", F.col("target_date") > last_date - timedelta(days=TEST_DAYS)
    )


def get_latest_features(history: DataFrame, last_date: date) -> DataFrame:
    """Return each coin's close and clipped return on ``last_date``, the inputs for next-day prediction."""
    previous_return = clip(log_return(), -RETURN_LIMIT, RETURN_LIMIT)
    return (
        get_daily_closes(history)
        .withColumn("previous_return", previous_return)
        .filter(
            (F.col("snapshot_date") == last_date) & F.col("previous_return").isNotNull()
        )
        .select("coin_id", "close_usd", "previous_return")
    )


def train_return_model(examples: DataFrame, folder: str) -> None:
    """Fit and save a linear regression for the next-day return. ``folder`` must not already contain a model."""
    estimator = LinearRegression(
        labelCol="actual_return", predictionCol="predicted_return", solver="normal"
    )
    estimator.fit(_with_features(examples)).save(f"{folder}/model")


def predict_returns(examples: DataFrame, folder: str | None) -> DataFrame:
    """Add ``predicted_return`` using the model saved in ``folder``, or 0 if ``folder`` is None."""
    if folder is None:
        return examples.withColumn("predicted_return", F.lit(0.0))
    predictions = LinearRegressionModel.load(f"{folder}/model").transform(
        _with_features(examples)
    )
    return predictions.select(*examples.columns, "predicted_return")


def train_direction_model(examples: DataFrame, folder: str) -> None:
    """Fit and save a logistic regression for next-day price direction. ``folder`` must not already contain a model."""
    labelled = _with_features(examples).withColumn("label", went_up().cast("double"))
    LogisticRegression(family="binomial").fit(labelled).save(f"{folder}/model")


def predict_direction(examples: DataFrame, folder: str | None) -> DataFrame:
    """Add ``up_probability`` using the model saved in ``folder``, or 0.5 if ``folder`` is None."""
    if folder is None:
        return examples.withColumn("up_probability", F.lit(0.5))
    predictions = LogisticRegressionModel.load(f"{folder}/model").transform(
        _with_features(examples)
    )
    probability = clip(
        vector_to_array(F.col("probability"))[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    return predictions.select(*examples.columns, probability.alias("up_probability"))


def went_up() -> Column:
    return F.col("actual_return") > 0


def evaluate_return_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the RMSE of ``predicted_return`` and of a no-change baseline."""
    actual = F.col("actual_return")
    metrics = predictions.agg(
        F.sqrt(F.avg((F.col("predicted_return") - actual) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg(actual**2)).alias("no_change_rmse"),
    )
    return metrics.first().asDict()


def evaluate_direction_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the log loss and accuracy of ``up_probability``."""
    probability = F.col("up_probability")
    metrics = predictions.agg(
        F.avg(-F.log(F.when(went_up(), probability).otherwise(1 - probability))).alias(
            "log_loss"
        ),
        F.avg((went_up() == (probability > 0.5)).cast("double")).alias("accuracy"),
    )
    return metrics.first().asDict()


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array("previous_return")))
