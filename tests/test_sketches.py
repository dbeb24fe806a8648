"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from coinstrata.operators import sketches
from coinstrata.queries import market as queries
from coinstrata.queries.shared_sql import HISTORY_CTES, TICKS_CTES, utc_date
from tests.builders import at, history
from tests.compare import to_sorted_rows, run_sql


def assert_quantiles(
    result_df, exact_rows, probabilities: list[float], rank_error: float
) -> None:
    for (actual_date, count, *estimates), (expected_date, values) in zip(
        to_sorted_rows(result_df), exact_rows, strict=True
    ):
        assert (actual_date, count) == (expected_date, len(values))
        for probability, estimate in zip(probabilities, estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = rank_error * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def query_sorted_values(market: str, sql: str) -> list[tuple]:
    table = run_sql(
        market,
        f"SELECT day, list(value ORDER BY value) FROM ({sql}) GROUP BY day ORDER BY day",
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def test_active_coin_estimates_are_within_five_percent(spark, market):
    sql = f"""
        WITH seen AS (SELECT coin_id, make_date(year, month, day) AS day FROM silver_prices
                      UNION SELECT coin_id, {utc_date("received_at")} FROM price_ticks)
        SELECT d.day, count(DISTINCT coin_id) FILTER (s.day = d.day) AS today,
               count(DISTINCT coin_id) FILTER (s.day > d.day - 7) AS week, count(DISTINCT coin_id) AS ever
        FROM (SELECT DISTINCT day FROM seen WHERE coin_id IS NOT NULL) d JOIN seen s ON s.day <= d.day GROUP BY 1"""
    estimated_rows = to_sorted_rows(queries.approx_active_coins(spark, market))
    exact_rows = to_sorted_rows(run_sql(market, sql))
    for (actual_date, *estimates), (expected_date, *counts) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert actual_date == expected_date and estimates == pytest.approx(
            counts, rel=0.05, abs=2
        )


def test_liquidity_quantiles_are_within_rank_error(spark, market):
    ratios_sql = f"""WITH {HISTORY_CTES} SELECT snapshot_date AS day, volume_24h / market_cap_usd AS value
                 FROM daily WHERE market_cap_usd > 0 AND volume_24h >= 0"""
    result_df = queries.approx_liquidity_quantiles(spark, market)
    assert_quantiles(
        result_df, query_sorted_values(market, ratios_sql), [0.1, 0.5, 0.9, 0.99], 0.005
    )


def test_delay_quantiles_are_within_rank_error(spark, market):
    delays_sql = f"""WITH {TICKS_CTES} SELECT {utc_date("received_at")} AS day, delay / 1e6 AS value
                 FROM distinct_ticks WHERE delay IS NOT NULL"""
    result_df = queries.approx_feed_delay_quantiles(spark, market)
    assert_quantiles(
        result_df, query_sorted_values(market, delays_sql), [0.5, 0.95, 0.99], 0.001
    )


def test_busiest_coins_include_all_above_one_percent_and_none_below_half_percent(
    spark, market
):
    sql = f"""SELECT {utc_date("received_at")} AS day, coin_id, count(*) AS own,
                           sum(count(*)) OVER (PARTITION BY day)::BIGINT AS total
                    FROM price_ticks WHERE coin_id IS NOT NULL GROUP BY 1, 2"""
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_rows(queries.approx_busiest_coins(spark, market))
    }
    for day, coin_id, tick_count, total in to_sorted_rows(run_sql(market, sql)):
        if estimate := estimates.pop((day, coin_id), None):
            assert tick_count >= 0.005 * total and estimate == (
                pytest.approx(tick_count, abs=0.005 * total),
                total,
            )
        else:
            assert tick_count < 0.01 * total
    assert not estimates


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    row_id = F.col("id")
    coin_id = (
        F.when(row_id % 3 == 0, "a third")
        .when(row_id % 300 < 5, "one percent")
        .otherwise(row_id.cast("string"))
    )
    ticks_df = spark.range(300_000).select(
        coin_id.alias("coin_id"), F.lit(at(1)).alias("received_at")
    )
    estimated_counts = dict(
        sketches.find_frequent_coins(ticks_df)
        .select("coin_id", "estimated_rows")
        .collect()
    )
    assert estimated_counts == pytest.approx(
        {"a third": 100_000, "one percent": 3_000}, abs=1_500
    )
    assert sketches.count_active_coins(
        history(spark), ticks_df
    ).first().coins_1d == pytest.approx(197_002, rel=0.05)
