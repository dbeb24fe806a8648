"""Silver layer tests. The raw files are synthetic, and some are intentionally corrupted."""

import pytest
from pyspark.sql import functions as F

from coinstrata import Lake
from coinstrata.errors import NoDataError, VerificationError
from coinstrata.operators import cleaning
from coinstrata.plans import maintenance, silver
from coinstrata.queries.silver import silver_compaction
from tests.builders import NAN, at, data_files, day, history, price, raw_files, raw_path
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


def read_stored_prices(lake: Lake, *columns: str) -> list[tuple]:
    return to_sorted_rows(
        lake.prices.read().select(F.day("snapshot_date"), "coin_id", *columns)
    )


def test_append_keeps_every_record_and_duplicates_on_rerun(spark, lake):
    records = [
        {"id": "a", "current_price": "junk", "market_cap": "2"},
        {"current_price": 1},
    ]
    lake.raw.write(
        raw_files(
            spark,
            {raw_path(1): records, raw_path(1, "090000"): "", raw_path(2): records},
        )
    )
    report = silver.append_day(lake, day(1), at(1))
    assert (report.rows_written, report.files_rejected) == (2, 1)
    assert read_stored_prices(lake, "price_usd", "market_cap_usd", "processed_at") == [
        (1, "a", None, 2.0, at(1)),
        (1, None, 1.0, None, at(1)),
    ]
    silver.append_day(lake, day(1))
    assert lake.prices.read().count() == 4


@pytest.mark.parametrize("load", [silver.append_day, silver.load_day])
def test_load_without_records_fails_and_preserves_existing_partition(spark, lake, load):
    lake.prices.append(history(spark, price("a", 1)))
    with pytest.raises(NoDataError):
        load(lake, day(1))
    lake.raw.write(raw_files(spark, {raw_path(1): "not json"}))
    with pytest.raises(NoDataError):
        load(lake, day(1))
    assert read_stored_prices(lake) == [(1, "a")]
    assert lake.rejected_records.read().first().reason == "unreadable"


def test_load_day_fills_only_from_earlier_records_and_is_idempotent(spark, lake):
    other_date_rows = [
        price("a", 1, volume_24h=5.0),
        price("a", 1, volume_24h=NAN),
        price("c", 3, volume_24h=9.0),
    ]
    lake.prices.append(
        history(spark, *other_date_rows, price("c", 2), price("replaced", 2))
    )
    first_poll = [{"id": "b", "current_price": 3, "total_volume": 7}]
    second_poll = [
        {"id": "a"},
        {"id": "b", "current_price": 4},
        {"id": "b", "current_price": "n/a"},
        {"id": "c"},
    ]
    lake.raw.write(
        raw_files(spark, {raw_path(2): first_poll, raw_path(2, "090000"): second_poll})
    )
    for _ in range(2):
        report = silver.load_day(lake, day(2))
        assert (report.records_read, report.records_rejected, report.rows_written) == (
            5,
            1,
            3,
        )
        loaded_rows = [
            row
            for row in read_stored_prices(lake, "price_usd", "volume_24h")
            if row[0] == 2
        ]
        assert loaded_rows == [
            (2, "a", 0.0, 5.0),
            (2, "b", 4.0, 7.0),
            (2, "c", 0.0, None),
        ]
    assert (lake.prices.read().count(), lake.rejected_records.read().count()) == (6, 1)


def test_backfill_loads_only_missing_dates_in_its_range(spark, lake):
    lake.prices.append(history(spark, price("loaded", 2)))
    lake.raw.write(
        raw_files(
            spark,
            {
                raw_path(day_number): [{"id": "a"}, {"id": "a"}]
                for day_number in (1, 2, 3, 4)
            },
        )
    )
    assert silver.backfill(lake, day(1), day(3)).dates == [day(1), day(3)]
    assert read_stored_prices(lake) == [(1, "a"), (2, "loaded"), (3, "a")]

    files_before = data_files(lake.root)
    assert silver.backfill(lake, day(1), day(3)).rows_written == 0
    assert data_files(lake.root) == files_before


def test_late_file_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, lake
):
    lake.prices.append(
        history(spark, price("a", 1), price("b", 1), price("a", 2), price("a", 2))
    )
    unaffected_files = lake.prices.read_dates([day(2)]).inputFiles()
    records_by_path = {
        raw_path(1, "070000"): [{"id": "a", "current_price": 7}],
        raw_path(1, "090000"): [
            {"id": "b", "current_price": 9},
            {"id": "c", "current_price": "junk"},
            {},
        ],
        raw_path(5): [{"id": "not loaded yet"}],
    }
    merged_df, report = silver.merge_late_files(lake, raw_files(spark, records_by_path))
    assert to_sorted_rows(merged_df.select("coin_id", "price_usd", "outcome")) == [
        ("a", 1.0, "kept"),
        ("b", 9.0, "updated"),
        ("c", None, "inserted"),
    ]
    assert report.records_rejected == 1
    assert lake.prices.read_dates([day(2)]).inputFiles() == unaffected_files

    after_first_merge = lake.prices.read().toArrow()
    silver.merge_late_files(lake, raw_files(spark, records_by_path))
    assert_same_rows(lake.prices.read(), after_first_merge)


def test_volumes_are_filled_forward_only(spark):
    volumes = [None, 5.0, NAN, 7.0, None]
    history_df = history(
        spark,
        price("other", 0),
        *(price("a", n, volume_24h=v) for n, v in enumerate(volumes, 1))
    )
    filled_rows = (
        cleaning.fill_missing_in_history(history_df)
        .filter("coin_id = 'a'")
        .orderBy("snapshot_date")
        .collect()
    )
    assert [row.volume_24h for row in filled_rows] == [None, 5, 5, 7, 7]
    assert [row.volume_filled for row in filled_rows] == [
        False,
        False,
        True,
        False,
        True,
    ]


def test_compaction_drops_only_exact_duplicates_and_writes_one_file_per_small_partition(
    spark, lake
):
    history_df = history(spark, price("a", 1, NAN), price(None, 1, -0.0), price("a", 2))
    for _ in range(3):
        lake.prices.append(history_df)
    assert maintenance.compact_prices(lake, end=day(1)) == {day(1): 6}
    assert str(read_stored_prices(lake, "price_usd")) == str(
        [(1, "a", NAN), (1, None, -0.0)] + [(2, "a", 1.0)] * 3
    )
    assert len(lake.prices.read_dates([day(1)]).inputFiles()) == 1
    assert maintenance.compact_prices(lake, end=day(1)) == {day(1): 2}


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.limit(1), lambda df: df.withColumn("price_usd", F.lit(9.0))],
)
def test_compaction_keeps_original_files_when_verification_fails(
    spark, lake, monkeypatch, damage
):
    lake.prices.append(history(spark, price("a", 1), price("b", 1)))
    files_before = data_files(lake.root)
    deduplicate = cleaning.collapse_repeats
    monkeypatch.setattr(
        cleaning, "collapse_repeats", lambda df: damage(deduplicate(df))
    )
    with pytest.raises(VerificationError, match="2026-03-01"):
        maintenance.compact_prices(lake)
    assert data_files(lake.root) == files_before


def test_compaction_report_matches_the_input(spark, market):
    sql = """
        SELECT make_date(year, month, day) AS snapshot_date, count(*) AS rows_before,
               count(DISTINCT silver_prices) AS rows_after, count(DISTINCT coin_id) AS coin_count,
               count(DISTINCT processed_at) AS load_count, 1::BIGINT AS file_count
        FROM silver_prices GROUP BY 1"""
    assert_same_rows(silver_compaction(spark, market), run_sql(market, sql))


def test_volume_fill_state_picks_up_late_arriving_data(spark, lake):
    lake.prices.append(history(spark, price("a", 1, volume_24h=5.0)))
    lake.raw.write(
        raw_files(
            spark,
            {raw_path(day_number): [{"id": "a"}, {"id": "b"}] for day_number in (3, 4)},
        )
    )
    silver.load_day(lake, day(3))
    lake.prices.append(history(spark, price("b", 2, volume_24h=7.0)))
    silver.load_day(lake, day(4))
    assert read_stored_prices(lake, "volume_24h")[2:] == [
        (3, "a", 5.0),
        (3, "b", None),
        (4, "a", 5.0),
        (4, "b", 7.0),
    ]
    assert list(filter(lake.last_volumes.label_of, lake.last_volumes.dates())) == [
        day(1),
        day(3),
    ]
