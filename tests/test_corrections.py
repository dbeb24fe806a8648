from pyspark.sql import functions as F

from coinstrata import Lake
from coinstrata.operators import versions
from coinstrata.plans import corrections, gold
from tests.builders import NAN, at, day, history, price, revision, revisions
from tests.compare import assert_same_rows, to_sorted_rows

LOADED_PRICES = [
    price("stale", 1),
    price("same-time", 1),
    price("twice", 1),
    price("other-date", 2),
]
REVISIONS = [
    revision("stale", 1, 2.0, at(1, "07:00")),
    revision("same-time", 1, 3.0, at(1)),
    revision("twice", 1, 5.0, at(4)),
    revision("twice", 1, 4.0, at(3)),
    revision("new", 1, 6.0, at(3)),
    revision("new", 1, 7.0, at(3)),
    revision(None, 2, 8.0, at(3)),
]
EXPECTED_UPSERT_ROWS = [
    ("new", 7.0, "inserted"),
    ("other-date", 1.0, "kept"),
    ("same-time", 3.0, "updated"),
    ("stale", 1.0, "kept"),
    ("twice", 5.0, "updated"),
]


def outcomes(lake: Lake) -> list[tuple]:
    return to_sorted_rows(
        lake.daily_prices.read().select("coin_id", "price_usd", versions.outcome())
    )


def test_upsert_rewrites_only_affected_partitions_and_quarantines_null_keys(
    spark, lake
):
    corrections.upsert_loads(lake, history(spark, *LOADED_PRICES))
    unaffected_files = lake.daily_prices.read_dates([day(2)]).inputFiles()
    for _ in range(2):
        assert corrections.upsert_revisions(
            lake, revisions(spark, *REVISIONS, *REVISIONS)
        ) == [day(1)]
        assert outcomes(lake) == EXPECTED_UPSERT_ROWS
    assert lake.daily_prices.read_dates([day(2)]).inputFiles() == unaffected_files
    assert to_sorted_rows(
        lake.rejected_revisions.read().select("price_usd", "reason")
    ) == [(8.0, "missing_key")]


def test_upsert_result_is_independent_of_order_and_batching(spark, lake):
    corrections.upsert_revisions(lake, revisions(spark, *REVISIONS[1::2]))
    corrections.upsert_loads(lake, history(spark, *LOADED_PRICES))
    corrections.upsert_revisions(lake, revisions(spark, *REVISIONS[::2]))
    assert outcomes(lake) == EXPECTED_UPSERT_ROWS


def test_earlier_versions_stay_readable_after_later_writes(spark, lake):
    corrections.append_versions(
        lake, versions.from_loads(history(spark, *LOADED_PRICES))
    )
    snapshot_before = corrections.read_as_of(lake, at(2)).toArrow()
    corrections.append_versions(
        lake, versions.from_revisions(revisions(spark, *REVISIONS[2:]))
    )
    assert_same_rows(corrections.read_as_of(lake, at(2)), snapshot_before)

    def read_price_as_of(timestamp) -> list[tuple]:
        return to_sorted_rows(
            corrections.read_as_of(lake, timestamp)
            .filter(F.col("coin_id") == "twice")
            .select("price_usd")
        )

    assert [read_price_as_of(at(day_num)) for day_num in (0, 1, 3, 4)] == [
        [],
        [(1.0,)],
        [(4.0,)],
        [(5.0,)],
    ]


def test_change_feed_excludes_reverted_changes(spark, lake):
    history_df = history(spark, price("undone", 1, NAN), price("changed", 1))
    revisions_df = revisions(
        spark,
        revision("undone", 1, 2.0, at(3)),
        revision("undone", 1, NAN, at(4)),
        revision("changed", 1, 2.0, at(3), symbol=None),
        revision("new", 1, 3.0, at(3)),
    )
    corrections.append_versions(
        lake,
        versions.from_loads(history_df).unionByName(
            versions.from_revisions(revisions_df)
        ),
    )
    assert to_sorted_rows(corrections.read_changes_since(lake, at(2))) == [
        ("changed", day(1), "update", "symbol,price_usd", 1.0, 2.0, at(3)),
        ("new", day(1), "insert", None, None, 3.0, at(3)),
    ]


def test_restatement_overwrites_only_partitions_with_applied_revisions(spark, lake):
    history_df = history(spark, price("a", 1), price("b", 1), price("a", 2))
    gold.backfill(lake, tables=["market_leaders"], history=history_df)
    unaffected_files = lake.market_leaders.read_dates([day(2)]).inputFiles()
    corrections.upsert_loads(lake, history_df)
    stale_revision = revision("a", 2, 9.0, at(1))
    corrections.upsert_revisions(
        lake,
        revisions(
            spark, revision("b", 1, 1.0, at(3), market_cap_usd=500.0), stale_revision
        ),
    )

    restated_df = gold.restate_leaders(lake, lake.daily_prices.read())
    assert to_sorted_rows(restated_df.select("coin_id", "rank", "previous_rank")) == [
        ("a", 2, 1),
        ("b", 1, 2),
    ]
    assert lake.market_leaders.read_dates([day(2)]).inputFiles() == unaffected_files

    first_result = lake.market_leaders.read().toArrow()
    gold.restate_leaders(lake, lake.daily_prices.read())
    assert_same_rows(lake.market_leaders.read(), first_result)


def test_correction_is_ranked_against_loaded_prices_when_daily_partition_is_missing(
    spark, lake
):
    lake.prices.append(history(spark, price("a", 1), price("b", 1)))
    gold.backfill(lake, tables=["market_leaders", "liquidity_analysis"])
    restated_df = corrections.apply_revisions(
        lake, revisions(spark, revision("b", 1, 1.0, at(3), market_cap_usd=500.0))
    )
    assert to_sorted_rows(restated_df.select("coin_id", "rank", "previous_rank")) == [
        ("a", 2, 1),
        ("b", 1, 2),
    ]
    assert to_sorted_rows(
        lake.liquidity_analysis.read().select("coin_id", "liquidity_ratio")
    ) == [("a", 0.1), ("b", 0.02)]


def test_correction_survives_gold_reruns_and_propagates_to_trends_until_superseded(
    spark, lake
):
    def read_published_metrics() -> tuple[list, list]:
        market_caps_df = lake.market_leaders.read_dates([day(1)]).select(
            "market_cap_usd"
        )
        return to_sorted_rows(market_caps_df), to_sorted_rows(
            lake.coin_trends.read_dates([day(2)]).select(
                "initial_price", "avg_price_period"
            )
        )

    lake.prices.append(history(spark, price("a", 1), price("a", 2, 3.0)))
    gold.publish_day(lake, day(2))
    corrections.apply_revisions(
        lake, revisions(spark, revision("a", 1, 2.0, at(3), market_cap_usd=500.0))
    )
    for day_num in (1, 2):
        gold.publish_day(lake, day(day_num))
    assert read_published_metrics() == ([(500.0,)], [(2.0, 2.5)])
    gold.backfill(lake)
    assert read_published_metrics() == ([(500.0,)], [(2.0, 2.5)])

    lake.prices.append(history(spark, price("a", 1, 5.0, processed_at=at(4))))
    gold.backfill(lake)
    assert read_published_metrics() == ([(100.0,)], [(5.0, 4.0)])
