"""Tests against hand-computed results, covering ties, nulls and boundary values."""

import pytest

from coinstrata import Lake, schemas
from coinstrata.operators import (
    cleaning,
    market,
    movement,
    quality,
    storage_audit,
    trends,
)
from coinstrata.operators.history import get_daily_closes
from coinstrata.plans import dashboard, gold
from coinstrata.sources.scratch import create_local_df
from tests.builders import NAN, at, day, history, price, raw_files, raw_path
from tests.compare import to_sorted_rows


@pytest.fixture(scope="module")
def catalog(spark):
    lake = Lake.temporary(spark)
    history_df = history(
        spark,
        price("a", 1, 1.0, market_cap_usd=200.0, volume_24h=100.0),
        price("b", 1, None, market_cap_usd=200.0, volume_24h=50.0, symbol="a"),
        price("no-cap", 1, 3.0, market_cap_usd=None),
        price("a", 2, 4.0, market_cap_usd=200.0, volume_24h=50.0),
        price("zero", 2, 5.0, market_cap_usd=0.0, symbol=None),
    )
    gold.backfill(lake, history=history_df)
    lake.catalog.repair()
    return lake.catalog


def test_all_time_leaders_break_ties_by_latest_date_then_coin_id(catalog):
    expected = [
        (1, "a", 4.0, 200.0, day(2)),
        (2, "a", 1.0, 200.0, day(1)),
        (3, "a", None, 200.0, day(1)),
        (4, None, 5.0, 0.0, day(2)),
    ]
    assert to_sorted_rows(dashboard.all_time_leaders(catalog)) == expected
    assert to_sorted_rows(dashboard.all_time_leaders(catalog, 2)) == expected[:2]


def test_liquidity_rows_break_ties_by_earliest_date_and_sort_nulls_last(catalog):
    assert to_sorted_rows(dashboard.liquidity_rows(catalog)) == [
        (1, "a", 0.5, day(1)),
        (2, "a", 0.25, day(1)),
        (3, "a", 0.25, day(2)),
        (4, "no-cap", None, day(1)),
        (5, None, None, day(2)),
    ]


def test_liquidity_by_symbol_aggregates_across_dates_and_coins(catalog):
    assert to_sorted_rows(dashboard.liquidity_by_symbol(catalog)) == [
        ("a", 3, 2, 1.0, 0.25),
        ("no-cap", 1, 1, None, None),
        (None, 1, 1, None, None),
    ]


def test_deduplication_by_load_time_and_by_date(spark):
    original = price("a", 1, 1.0)
    reloaded = original | {"processed_at": at(1, "08:00:00.000001")}
    history_df = history(
        spark, original, original, price("a", 1, None), reloaded, price(None, 1)
    )
    deduped_df = cleaning.dedupe_by_timestamp(history_df).select(
        "processed_at", "copies", "price_usd"
    )
    assert to_sorted_rows(deduped_df) == [
        (at(1), 3, None),
        (reloaded["processed_at"], 1, 1.0),
    ]
    assert to_sorted_rows(
        cleaning.dedupe_by_date(history_df).select(
            "copies", "observations", "price_usd"
        )
    ) == [(4, 2, 1.0)]


def test_exactly_24_hours_counts_as_stale_and_as_a_gap(spark):
    load_times = {
        "newest": [at(1), at(2), at(2)],
        "stale": [at(1)],
        "just": [at(0, "20:30"), at(1, "08:30")],
        "empty": [],
    }
    dfs = {
        name: create_local_df(spark, [(time,) for time in times], "time timestamp")
        for name, times in load_times.items()
    }
    assert to_sorted_rows(quality.compute_freshness(dfs)) == [
        ("empty", None, None, False, 0, None),
        ("just", at(1, "08:30"), 23.5, True, 0, 12.0),
        ("newest", at(2), 0.0, True, 1, 24.0),
        ("stale", at(1), 24.0, False, 0, None),
    ]


def test_gainers_and_losers_exclude_coins_with_undefined_price_change(spark):
    price_pairs = {
        "a": (2.0, 3.0),
        "b": (4.0, 6.0),
        "c": (4.0, 0.0),
        "from-zero": (0.0, 1.0),
        "to-null": (1.0, None),
    }
    history_df = history(
        spark,
        *(
            price(coin, n, value)
            for coin, pair in price_pairs.items()
            for n, value in enumerate(pair)
        )
    )
    assert to_sorted_rows(
        trends.rank_gainers_and_losers(history_df).select(
            "side", "rank", "coin_id", "price_change_pct"
        )
    ) == [
        ("gainer", 1, "a", 50.0),
        ("gainer", 2, "b", 50.0),
        ("gainer", 3, "c", -100.0),
        ("loser", 1, "c", -100.0),
        ("loser", 2, "a", 50.0),
        ("loser", 3, "b", 50.0),
    ]


def test_volume_stats_include_zero_and_exclude_nan_and_superseded_rows(spark):
    volumes = [("a", 99.0), ("a", 0.0), ("b", 2.0), ("c", 4.0), ("d", NAN)]
    stats_df = market.compute_volume_stats(
        history(spark, *(price(coin, 1, volume_24h=volume) for coin, volume in volumes))
    )
    assert to_sorted_rows(
        stats_df.filter("coin_id IS NULL OR coin_id IN ('a', 'd')")
    ) == [
        ("all", None, None, 4, 3, 6.0, 2.0, 0.0, 4.0, 2.0),
        ("coin", "a", None, 1, 1, 0.0, 0.0, 0.0, 0.0, None),
        ("coin", "d", None, 1, 0, None, None, None, None, None),
        ("date", None, day(1), 4, 3, 6.0, 2.0, 0.0, 4.0, 2.0),
    ]


def test_period_price_changes_require_a_close_exactly_7_or_30_days_earlier(spark):
    closes = [(1, 9.0), (1, 2.0), (2, None), (8, 3.0), (9, 3.0), (31, 1.5)]
    changes_df = movement.compute_price_changes(
        get_daily_closes(history(spark, *(price("a", *close) for close in closes)))
    )
    assert to_sorted_rows(changes_df.drop("coin_id")) == [
        (day(1), 2.0, None, None, None, None, None),
        (day(8), 3.0, day(1), 2.0, 50.0, 50.0, None),
        (day(9), 3.0, day(8), 3.0, 0.0, None, None),
        (day(31), 1.5, day(9), 3.0, -50.0, None, -25.0),
    ]


def test_daily_counts_fill_date_gaps(spark):
    # The second file is deliberately malformed JSON.
    files_df = raw_files(
        spark,
        {raw_path(2): [{"id": "a"}, {}], raw_path(2, "090000"): "[", raw_path(3): []},
    )
    assert to_sorted_rows(
        quality.compute_daily_counts(
            files_df, history(spark, price("a", 0), price("a", 0), price(None, 0))
        )
    ) == [
        (day(0), 0, 0, 0, 3, 1, "loaded"),
        (day(1), 0, 0, 0, 0, 0, "empty"),
        (day(2), 2, 1, 2, 0, 0, "waiting"),
        (day(3), 1, 0, 0, 0, 0, "empty"),
    ]


def test_storage_usage_date_is_null_for_marker_files_and_invalid_dates(spark):
    sizes = {
        raw_path(1): 5,
        raw_path(1, "090000"): 5,
        "raw/2026/02/30/a.json": 7,
        "gold/coin_trends/_SUCCESS": 0,
        "x": 1,
    }
    objects = [
        (key, size, at(index), None) for index, (key, size) in enumerate(sizes.items())
    ]
    assert to_sorted_rows(
        storage_audit.compute_usage_by_partition(
            create_local_df(spark, objects, schemas.STORE_OBJECTS)
        )
    ) == [
        ("bronze", day(1), 2, 10, 5, 0, at(1)),
        ("bronze", None, 1, 7, 7, 0, at(2)),
        ("coin_trends", None, 1, 0, 0, 1, at(3)),
        ("other", None, 1, 1, 1, 0, at(4)),
    ]


def test_price_pivot_forward_fills_missing_dates_but_not_explicit_nulls(spark):
    rows = [
        price("a", 1, 1.0),
        price("b", 2, 5.0),
        price("b", 3, None),
        price("a", 4, 2.0),
        price("b", 4, 6.0),
    ]
    assert to_sorted_rows(
        trends.pivot_leader_prices(history(spark, *rows, price("c", 4)), leader_count=2)
    ) == [
        (day(1), 1.0, None),
        (day(2), 1.0, 5.0),
        (day(3), 1.0, None),
        (day(4), 2.0, 6.0),
    ]
