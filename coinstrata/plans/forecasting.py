"""Jobs that train the next-day models and publish their forecasts.

``history`` defaults to the lake's silver table.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.errors import NoDataError
from coinstrata.models import prediction
from coinstrata.operators.calendar import get_latest_date
from coinstrata.operators.history import compute_clipped_returns
from coinstrata.plans.concurrency import run_concurrently
from coinstrata.plans.silver import read_history
from coinstrata.sources.lake import Lake
from coinstrata.sources.scratch import materialize
from coinstrata.sources.snapshots import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The saved model's predictions for all examples and its metrics on the test set."""

    scored: DataFrame
    test_scores: dict[str, float | None]


def prepare_examples(lake: Lake, history: DataFrame | None = None) -> DataFrame:
    """Pair each return with the previous day's and materialize the result, since training makes multiple passes."""
    history = read_history(lake, history)
    examples = prediction.build_next_day_examples(compute_clipped_returns(history))
    return materialize(
        prediction.flag_test_examples(examples, get_latest_date(history))
    )


def train_return_model(lake: Lake, examples: DataFrame) -> TrainingResult:
    """Train, save and evaluate a new version of the model that predicts the next-day return."""
    scored = prediction.predict_returns(
        examples, _fit(lake.return_model, prediction.train_return_model, examples)
    )
    result = TrainingResult(
        scored, prediction.evaluate_return_predictions(scored.filter("is_test"))
    )
    log.info("Next-day return on held-out dates: %s", result.test_scores)
    return result


def train_direction_model(lake: Lake, examples: DataFrame) -> TrainingResult:
    """Train, save and evaluate a new version of the model that predicts the probability of a next-day price rise."""
    path = _fit(lake.direction_model, prediction.train_direction_model, examples)
    scored = prediction.predict_direction(examples, path)
    result = TrainingResult(
        scored, prediction.evaluate_direction_predictions(scored.filter("is_test"))
    )
    log.info("Price direction on held-out dates: %s", result.test_scores)
    return result


def train(
    lake: Lake, history: DataFrame | None = None
) -> dict[str, dict[str, float | None]]:
    """Train both models on the same examples and return their scores on the held-out dates."""
    examples = prepare_examples(lake, history)
    jobs = {"return": train_return_model, "direction": train_direction_model}
    results = run_concurrently(
        lake.spark, {name: partial(job, lake, examples) for name, job in jobs.items()}
    )
    return {name: result.test_scores for name, result in results.items()}


def publish_forecast(
    lake: Lake, run_date: date, history: DataFrame | None = None
) -> int:
    """Write the latest models' forecast for the day after ``run_date`` and return the number of coins.

    Only ``run_date`` and the previous day are read. A coin must have a closing price on both.
    """
    return_model = lake.return_model.newest_path()
    direction_model = lake.direction_model.newest_path()
    if not (return_model and direction_model):
        raise NoDataError("The next-day models have not been trained")
    target_date = run_date + timedelta(days=1)
    features = prediction.get_latest_features(
        read_history(lake, history, run_date - timedelta(days=1), run_date), run_date
    )
    predictions = prediction.predict_direction(
        prediction.predict_returns(features, return_model), direction_model
    )
    forecast = predictions.withColumns(
        {
            "predicted_price": F.col("close_usd") * F.exp("predicted_return"),
            "target_date": F.lit(target_date),
        }
    )
    return lake.outlook.replace(forecast, [target_date])


def _fit(
    model_store: VersionedFolder,
    fit: Callable[[DataFrame, str], None],
    examples: DataFrame,
) -> str | None:
    """Fit and save a model on the training set and return its path, or None if the training set is empty."""
    train_df = examples.filter(~F.col("is_test"))
    if train_df.isEmpty():
        return None
    with model_store.new_version() as path:
        fit(train_df, path)
    return path
