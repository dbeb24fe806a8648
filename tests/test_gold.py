from datetime import date

import pytest
from pyspark.sql import functions as F

from coinstrata import Lake
from coinstrata.errors import CatalogError, NoDataError
from coinstrata.operators import leaders, trends
from coinstrata.plans import corrections, dashboard, gold, maintenance
from coinstrata.sources.storage import Folder
from tests.builders import (
    NAN,
    at,
    data_files,
    day,
    fail_after_call,
    history,
    price,
    stopping_in_mid_rewrite,
)
from tests.compare import assert_same_rows, to_sorted_rows

HISTORY = [
    price("a", 1, 2.0),
    price("gone", 1, 5.0),
    price("a", 2, 3.0),
    price("a", 2, 4.0),
    price("a", 4, 6.0, symbol="renamed"),
    price("b", 4, None),
    price("b", 5, 1.0),
]


@pytest.fixture
def loaded(spark, lake) -> Lake:
    lake.prices.append(history(spark, *HISTORY))
    return lake


def test_rankings_deduplicate_coins_and_break_ties_by_coin_id(spark):
    tied_rows = [price(f"coin-{i:02d}", 1) for i in range(12)]
    invalid_rows = [
        price("nan", 1, market_cap_usd=NAN),
        price("zero", 1, market_cap_usd=0.0),
    ]
    superseded_rows = [
        price("was-large", 1, market_cap_usd=1e9),
        price("was-large", 1, market_cap_usd=None),
    ]
    history_df = history(spark, *tied_rows, *tied_rows, *invalid_rows, *superseded_rows)
    expected = [(f"coin-{i:02d}", i + 1) for i in range(10)]
    assert (
        to_sorted_rows(leaders.market_leaders(history_df).select("coin_id", "rank"))
        == expected
    )
    assert (
        to_sorted_rows(leaders.liquidity_analysis(history_df).select("coin_id", "rank"))
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_trends_preserve_null_endpoints_and_order_by_snapshot_date_for_any_partitioning(
    spark, partitions
):
    history_df = history(
        spark,
        *(
            price("null-ends", day_num, value)
            for day_num, value in enumerate([None, 5.0, NAN], 1)
        ),
        *(
            price("zero-start", day_num, value)
            for day_num, value in enumerate([0.0, 2.0], 1)
        ),
        price("loaded-late", 2, 3.0),
        price("loaded-late", 1, 2.0, processed_at=at(3)),
    )
    assert to_sorted_rows(
        trends.coin_trends(history_df.repartition(partitions), [day(3)]).drop(
            "report_date", "symbol"
        )
    ) == [
        ("loaded-late", 2.0, 3.0, 2.5, 50.0),
        ("null-ends", None, None, 5.0, None),
        ("zero-start", 0.0, 2.0, 1.0, None),
    ]


def test_backfill_matches_daily_runs_and_preserves_out_of_range_partitions(
    spark, loaded
):
    for day_num in (1, 2, 4, 5):
        gold.publish_day(loaded, day(day_num))
    daily_results = {
        name: table.read().toArrow() for name, table in loaded.gold.items()
    }
    out_of_range_files = sorted(
        loaded.coin_trends.read_dates([day(1), day(5)]).inputFiles()
    )

    assert gold.backfill(loaded, day(2), day(4)) == {
        "market_leaders": 3,
        "liquidity_analysis": 3,
        "coin_trends": 6,
    }
    for name, table in loaded.gold.items():
        assert_same_rows(table.read(), daily_results[name])
    assert (
        sorted(loaded.coin_trends.read_dates([day(1), day(5)]).inputFiles())
        == out_of_range_files
    )


def test_gold_fails_for_date_without_silver_rows(loaded):
    with pytest.raises(NoDataError):
        gold.publish_day(loaded, day(3))
    assert not data_files(loaded.path("gold"))


def test_rerun_with_empty_result_removes_stale_leaders(spark, loaded):
    gold.backfill(loaded, tables=["market_leaders"])
    loaded.prices.append(history(spark, price("b", 5, market_cap_usd=None)))
    assert gold.publish_day(loaded, day(5), ["market_leaders"]) == {"market_leaders": 0}
    assert loaded.market_leaders.read().agg(F.max("report_date")).first()[0] == day(4)


def test_incremental_trends_are_idempotent_and_require_only_new_rows(spark, lake):
    late_load = price("a", 0, 1.0, processed_at=at(5))
    assert gold.advance_trends(lake, at(0), history(spark, *HISTORY)) is None
    assert gold.advance_trends(lake, at(2), history(spark, *HISTORY)) == day(2)
    new_loads_df = history(spark, late_load, *HISTORY[4:])
    for watermark in (at(5), at(5), at(4)):
        assert gold.advance_trends(lake, watermark, new_loads_df) == day(5)
    recomputed_df = trends.coin_trends(history(spark, late_load, *HISTORY), [day(5)])
    assert_same_rows(
        lake.coin_trends.read_dates([day(5)]).select(*recomputed_df.columns),
        recomputed_df,
    )


def test_repair_registers_new_partitions_without_modifying_data(loaded):
    gold.publish_day(loaded, day(1))
    loaded.catalog.repair()
    gold.publish_day(loaded, day(2))
    assert dashboard.current_leaders(loaded.catalog).first().report_date == day(1)

    files_before = data_files(loaded.root)
    assert loaded.catalog.repair() == {name: [day(2)] for name in loaded.gold}
    assert loaded.catalog.repair() == {name: [] for name in loaded.gold}
    assert dashboard.current_leaders(loaded.catalog).first().report_date == day(2)
    assert data_files(loaded.root) == files_before


def test_sql_queries_reflect_partition_overwrite(spark, loaded):
    gold.publish_day(loaded, day(5))
    loaded.catalog.repair()
    assert dashboard.current_leaders(loaded.catalog).first().price_usd == 1.0
    loaded.prices.append(history(spark, price("b", 5, 2.0)))
    gold.publish_day(loaded, day(5))
    assert dashboard.current_leaders(loaded.catalog).first().price_usd == 2.0


def test_repair_fails_for_unwritten_table(loaded):
    gold.publish_day(loaded, day(1), ["market_leaders"])
    with pytest.raises(CatalogError, match="liquidity_analysis"):
        loaded.catalog.repair()


def test_repair_rejects_tables_registered_to_another_lake(spark, loaded, tmp_path):
    owner_lake = Lake(spark, f"{tmp_path}/owner's lake", loaded.catalog.database)
    for lake in (owner_lake, loaded):
        gold.publish_day(lake, day(1), history=history(spark, *HISTORY))
    owner_lake.catalog.repair()
    owner_lake.catalog.repair()
    with pytest.raises(CatalogError, match="already points at"):
        loaded.catalog.repair()


def test_trend_series_is_sorted_by_date(loaded):
    gold.backfill(loaded, tables=["coin_trends"])
    loaded.catalog.repair(["coin_trends"])
    dates = [
        row.report_date for row in dashboard.trend_series(loaded.catalog).collect()
    ]
    assert len(dates) == 12 and dates == sorted(dates)


def test_write_error_is_raised_after_other_tables_are_written(loaded, monkeypatch):
    leaders_table = loaded.market_leaders
    monkeypatch.setattr(
        leaders_table,
        "replace",
        fail_after_call(leaders_table.replace, OSError("storage timed out")),
    )
    with pytest.raises(OSError, match="timed out"):
        gold.publish_day(loaded, day(1))
    assert loaded.coin_trends.dates() == [day(1)]


def test_daily_trends_read_incrementally_and_detect_history_changes(
    spark, loaded, monkeypatch
):
    read_between = loaded.prices.read_between
    start_dates = []

    def read_between_spy(start, end):
        start_dates.append(start)
        return read_between(start, end)

    def publish_and_get_scan_start(day_num: int) -> date | None:
        start_dates.clear()
        gold.publish_day(loaded, day(day_num), ["coin_trends"])
        recomputed_df = trends.coin_trends(loaded.prices.read(), [day(day_num)])
        assert_same_rows(
            loaded.coin_trends.read_dates([day(day_num)]).select(
                *recomputed_df.columns
            ),
            recomputed_df,
        )
        return min(start_dates, key=lambda start: start or date.min)

    monkeypatch.setattr(loaded.prices, "read_between", read_between_spy)
    assert [publish_and_get_scan_start(day_num) for day_num in (1, 2, 4)] == [
        None,
        day(2),
        day(3),
    ]
    loaded.prices.append(history(spark, price("a", 2, 9.0, processed_at=at(6))))
    assert publish_and_get_scan_start(5) == day(2)
    loaded.prices.replace(history(spark, price("a", 1, 7.0)))
    assert publish_and_get_scan_start(5) is None


def test_trend_summaries_from_interrupted_run_are_not_reused(
    spark, loaded, monkeypatch
):
    summaries_table = loaded.trend_summaries
    monkeypatch.setattr(
        summaries_table,
        "replace",
        fail_after_call(summaries_table.replace, KeyboardInterrupt()),
    )
    with pytest.raises(KeyboardInterrupt):
        gold.publish_day(loaded, day(1), ["coin_trends"])
    assert (summaries_table.dates(), summaries_table.label_of(day(1))) == (
        [day(1)],
        None,
    )
    assert gold.publish_day(loaded, day(1), ["coin_trends"]) == {"coin_trends": 2}


def test_date_with_only_null_coin_ids_publishes_no_trends(spark, lake):
    for _ in range(2):
        lake.prices.append(history(spark, price(None, 1)))
        assert gold.publish_day(lake, day(1), ["coin_trends"]) == {"coin_trends": 0}


def test_change_detection_does_not_list_data_files(loaded, monkeypatch):
    glob, listed_paths = Folder.glob, []
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda *args: listed_paths.extend(matches := glob(*args)) or matches,
    )
    for day_num in (4, 5):
        gold.publish_day(loaded, day(day_num), ["coin_trends"])
    assert listed_paths and not any(path.endswith(".parquet") for path in listed_paths)


def test_trends_stay_incremental_when_each_partition_changes_after_publishing(
    loaded, monkeypatch
):
    for day_num in (1, 2, 4):
        gold.publish_day(loaded, day(day_num), ["coin_trends"])
        corrections.upsert_loads(loaded, loaded.prices.read_dates([day(day_num)]))
    read_between = loaded.prices.read_between
    start_dates = []
    monkeypatch.setattr(
        loaded.prices,
        "read_between",
        lambda start, end: start_dates.append(start) or read_between(start, end),
    )
    gold.publish_day(loaded, day(5), ["coin_trends"])
    assert min(start_dates) == day(3)


def test_incremental_trends_read_only_changed_or_unprocessed_partitions(
    spark, loaded, monkeypatch
):
    read_dates = loaded.prices.read_dates
    scanned_dates = []
    monkeypatch.setattr(
        loaded.prices,
        "read_dates",
        lambda dates: scanned_dates.append(sorted(dates)) or read_dates(dates),
    )
    gold.advance_trends(loaded, at(4))
    loaded.prices.append(history(spark, price("a", 1, 9.0, processed_at=at(6))))
    gold.advance_trends(loaded, at(6))
    assert scanned_dates[-1] == [day(1), day(5)]
    recomputed_df = trends.coin_trends(loaded.prices.read(), [day(5)])
    assert_same_rows(
        loaded.coin_trends.read_dates([day(5)]).select(*recomputed_df.columns),
        recomputed_df,
    )


def test_gold_is_correct_after_interrupted_compaction(loaded):
    with stopping_in_mid_rewrite(loaded.prices):
        maintenance.compact_prices(loaded, end=day(1))
    gold.publish_day(loaded, day(2), ["coin_trends"])
    published_df = loaded.coin_trends.read().select(
        "coin_id", "initial_price", "current_price"
    )
    assert to_sorted_rows(published_df) == [("a", 2.0, 4.0), ("gone", 5.0, 5.0)]
