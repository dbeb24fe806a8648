import pytest

from coinstrata.operators import market
from tests.builders import day, history, price
from tests.compare import to_sorted_rows


def test_volume_stats_include_grand_total_row_without_coins(spark):
    assert to_sorted_rows(
        market.compute_volume_stats(history(spark, price(None, 1)))
    ) == [("all", None, None, 0, 0, *[None] * 5)]


def test_price_index_weights_by_previous_market_cap_and_does_not_replace_dropped_constituents(
    spark,
):
    market_caps = {"dropout": 9.0, "large": 3.0, "small": 1.0, "outsider": 0.5}
    history_df = history(
        spark,
        *(
            price(coin_id, 1, market_cap_usd=cap)
            for coin_id, cap in market_caps.items()
        ),
        price("dropout", 3, 5.0),
        price("dropout", 3, None),
        price("large", 3, 16.0),
        price("small", 3, 1.0),
        price("outsider", 3, 99.0),
    )
    assert to_sorted_rows(market.compute_price_index(history_df, top=3)) == [
        (day(1), 0, 1.0, 100.0),
        (day(3), 2, pytest.approx(8.0), pytest.approx(800.0)),
    ]


def test_rank_changes_report_overall_rank_for_coins_leaving_top_n(spark):
    history_df = history(
        spark,
        *(
            price(coin_id, 1, market_cap_usd=cap)
            for coin_id, cap in {"a": 4.0, "b": 3.0, "c": 2.0, "d": 2.0}.items()
        ),
        *(
            price(coin_id, 3, market_cap_usd=cap)
            for coin_id, cap in {"a": 1.0, "b": 1.0, "c": 2.0, "d": 5.0}.items()
        ),
        price("d", 4, market_cap_usd=None),
        price("new", 4),
    )
    assert to_sorted_rows(market.compute_rank_changes(history_df, top=1)) == [
        (day(3), "a", 3, 1, "left"),
        (day(3), "d", 1, 4, "entered"),
        (day(4), "d", None, 1, "left"),
        (day(4), "new", 1, None, "entered"),
    ]
