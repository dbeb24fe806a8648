import pytest
from pyspark.sql import functions as F

from coinstrata.errors import NoDataError, QualityError, StageError
from coinstrata.plans import daily, monitoring
from tests.builders import (
    INFINITY,
    NAN,
    at,
    data_files,
    day,
    history,
    price,
    make_quote,
    quotes,
)
from tests.compare import assert_same_rows, to_sorted_rows


def test_quality_check_accepts_typical_error_rate_and_rejects_spike(spark, lake):
    null_counts_by_day = {1: 10, 2: 90, 3: 10, 4: 20, 5: 60}
    rows = [
        price(f"coin-{coin_num}", day_num, None if coin_num < null_count else 1.0)
        for day_num, null_count in null_counts_by_day.items()
        for coin_num in range(100)
    ]
    lake.prices.append(history(spark, *rows))
    monitoring.check_quality(lake, day(4))
    with pytest.raises(
        QualityError, match="has unusable_price on 60.0% of rows instead of 15.0%$"
    ):
        monitoring.check_quality(lake, day(5))
    with pytest.raises(NoDataError):
        monitoring.check_quality(lake, day(6))


def test_quality_check_tolerates_zero_filled_prices_and_small_increase_in_invalid_rows(
    spark, lake
):
    unfilled_rows = [
        price(f"coin-{coin_num}", day_num, None if coin_num < 30 else 1.0)
        for day_num in (1, 2, 3)
        for coin_num in range(99)
    ]
    zero_filled_rows = [
        price(f"coin-{coin_num}", 4, 0.0 if coin_num < 30 else 1.0)
        for coin_num in range(96)
    ]
    lake.prices.append(
        history(
            spark,
            *unfilled_rows,
            *zero_filled_rows,
            *(price(None, 4) for _ in range(3)),
        )
    )
    monitoring.check_quality(lake, day(4))


def test_daily_run_does_not_publish_when_quality_check_fails(spark, lake):
    lake.prices.append(history(spark, *(price("a", day_num) for day_num in (1, 2, 3))))
    null_cap_quotes_df = quotes(
        spark, *(make_quote(coin_id, at(4), None) for coin_id in "abcd")
    )
    with pytest.raises(StageError, match="missing_market_cap"):
        daily.run_daily(lake, null_cap_quotes_df, day(4), check_quality=True)
    assert [result.status for result in daily.RunJournal(lake, day(4)).attempts()] == [
        "succeeded",
        "failed",
    ]
    assert not data_files(lake.path("gold"))


def test_saved_anomaly_model_reproduces_training_scores_for_single_date(spark, lake):
    rows = [
        price(f"coin-{coin_num}", day_num)
        for coin_num in range(20)
        for day_num in range(1, 5)
    ]
    lake.prices.append(history(spark, *rows, price("coin-0", 4, 100.0)))
    with pytest.raises(NoDataError, match="not been trained"):
        monitoring.score_quotes(lake, day(4))

    training_scores_df = monitoring.train_anomaly_model(lake).filter(
        F.col("snapshot_date") == day(4)
    )
    assert monitoring.score_quotes(lake, day(4)) == 20
    assert_same_rows(
        lake.anomaly_scores.read().select(*training_scores_df.columns),
        training_scores_df,
    )
    assert to_sorted_rows(
        lake.anomaly_scores.read().filter("is_anomaly").select("coin_id")
    ) == [("coin-0",)]


def test_anomalous_first_quote_is_flagged_but_subsequent_days_are_not(spark, lake):
    rows = [
        price(f"coin-{coin_num}", day_num)
        for coin_num in range(20)
        for day_num in range(1, 6)
    ]
    scored_df = monitoring.train_anomaly_model(
        lake, history(spark, *rows, price("coin-0", 1, 100.0), price("once", 1))
    )
    assert to_sorted_rows(
        scored_df.filter("is_anomaly").select("coin_id", "snapshot_date")
    ) == [("coin-0", day(1))]


def test_inference_scores_match_training_scores_after_long_data_gap(spark, lake):
    rows = [
        price(f"coin-{coin_num}", day_num)
        for coin_num in range(20)
        for day_num in range(1, 6)
    ]
    lake.prices.append(
        history(spark, *rows, price("coin-1", 104), price("coin-0", 108, 1000.0))
    )
    training_scores_df = monitoring.train_anomaly_model(lake).filter(
        F.col("snapshot_date") > day(5)
    )
    for day_num in (104, 108):
        monitoring.score_quotes(lake, day(day_num))
    assert_same_rows(
        lake.anomaly_scores.read().select(*training_scores_df.columns),
        training_scores_df,
    )
    assert to_sorted_rows(
        training_scores_df.filter("is_anomaly").select("coin_id")
    ) == [("coin-0",)]


def test_anomaly_model_flags_infinite_values_and_reports_cause_for_missing_values(
    spark, lake
):
    expected = {
        ("price_usd", INFINITY): ("impossible_value", True),
        ("price_usd", -INFINITY): ("impossible_value", True),
        ("market_cap_usd", INFINITY): ("impossible_value", True),
        ("volume_24h", -INFINITY): ("impossible_value", True),
        ("price_usd", NAN): ("missing_price", True),
        ("price_usd", None): ("missing_price", True),
        ("market_cap_usd", NAN): ("missing_market_cap", False),
        ("volume_24h", None): ("missing_volume", False),
        ("volume_24h", 0.0): (None, False),
    }
    rows = [
        price(f"coin-{coin_num}", 1) | dict([case])
        for coin_num, case in enumerate(expected)
    ]
    scored_df = monitoring.train_anomaly_model(lake, history(spark, *rows)).select(
        "coin_id", "main_cause", "is_anomaly"
    )
    assert [row[1:] for row in to_sorted_rows(scored_df)] == list(expected.values())
