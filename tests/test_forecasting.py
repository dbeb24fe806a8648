"""Tests for training the next-day models in a lake and generating their forecasts."""

from math import exp

import numpy as np
import pytest

from coinstrata.errors import NoDataError
from coinstrata.plans import forecasting
from coinstrata.queries import models
from coinstrata.queries.shared_sql import CLOSES_CTES
from tests.builders import day, history, price
from tests.compare import to_sorted_rows, run_sql


def make_oscillating_prices(
    coin_id: str, num_days: int, amplitude: float = 0.1
) -> list[dict]:
    """Build a price series in which each daily move is reversed the next day."""
    return [
        price(coin_id, day_num, exp(amplitude * (day_num % 2)))
        for day_num in range(num_days)
    ]


def test_forecast_applies_linear_regression_to_latest_return_per_coin(spark, market):
    statement = f"""
        WITH {CLOSES_CTES},
        last AS (SELECT max(snapshot_date) AS last_date FROM history),
        line AS (
            SELECT regr_intercept(c.clipped, p.clipped) AS intercept, regr_slope(c.clipped, p.clipped) AS slope
            FROM returns c JOIN returns p ON p.coin_id = c.coin_id AND p.snapshot_date = c.snapshot_date - 1
            WHERE c.snapshot_date <= (FROM last) - 14
        )
        SELECT coin_id, snapshot_date + 1 AS target_date,
               close_usd * exp((SELECT intercept FROM line) + (SELECT slope FROM line) * clipped) AS expected_price
        FROM returns JOIN closes USING (coin_id, snapshot_date) WHERE snapshot_date = (FROM last)"""
    expected = run_sql(market, statement).to_pandas()
    predictions = (
        models.next_day_outlook(spark, market)
        .toPandas()
        .merge(expected, "outer", validate="1:1")
    )
    assert len(predictions) and not predictions.isna().any(axis=None)
    assert np.allclose(
        predictions.predicted_price, predictions.expected_price, rtol=1e-8, atol=0
    )
    assert predictions.up_probability.between(0, 1, inclusive="neither").all()


def test_models_generalize_to_holdout_dates(spark, lake):
    lake.prices.append(
        history(
            spark,
            *make_oscillating_prices("up", 30),
            *make_oscillating_prices("down", 30, -0.05),
            price("new", 29),
        )
    )
    metrics = forecasting.train(lake)
    assert metrics["return"]["model_rmse"] < 1e-9 < metrics["return"]["no_change_rmse"]
    assert metrics["direction"]["accuracy"] == 1

    for _ in range(2):
        assert forecasting.publish_forecast(lake, day(29)) == 2
    forecasts = {row.coin_id: row for row in lake.outlook.read().collect()}
    assert [row.predicted_price for row in forecasts.values()] == pytest.approx([1, 1])
    assert forecasts["up"].up_probability < 0.5 < forecasts["down"].up_probability
    assert to_sorted_rows(lake.outlook.read().select("target_date").distinct()) == [
        (day(30),)
    ]


def test_retraining_adds_model_version_and_retains_previous(spark, lake):
    examples = forecasting.prepare_examples(
        lake, history(spark, *make_oscillating_prices("a", 20))
    )
    first_result = forecasting.train_return_model(lake, examples)
    forecasting.train_return_model(lake, examples)
    assert lake.return_model.version() == 2
    assert first_result.scored.count() == 18


def test_publish_forecast_fails_without_trained_models(lake):
    with pytest.raises(NoDataError, match="not been trained"):
        forecasting.publish_forecast(lake, day(1))
