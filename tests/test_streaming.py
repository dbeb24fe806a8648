import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coinstrata import Lake
from coinstrata.errors import DeliveryOrderError
from coinstrata.plans import corrections
from coinstrata.session import ROCKSDB_STATE_STORE_CONF
from coinstrata.sources import scratch
from coinstrata.sources.storage import Folder
from coinstrata.streaming import aggregates, feed, landing, monitors, runner
from coinstrata.streaming.runner import await_all
from tests.builders import (
    at,
    configured,
    data_files,
    day,
    fail_after_call,
    history,
    local_path,
    price,
    raw_files,
    raw_path,
    tick,
    ticks,
)
from tests.compare import to_sorted_rows


def deliver_ticks_and_run(lake: Lake, job: feed.TickJob, *rows: dict) -> None:
    """Append ticks to the input directory, then run the job until all available data is processed."""
    if rows:
        ticks(lake.spark, *rows).coalesce(1).write.mode("append").parquet(
            lake.path("inbox")
        )
    await_all(job(lake, feed.read_ticks(lake.spark, lake.path("inbox"))))


def test_written_but_uncommitted_batch_is_counted_once(lake, monkeypatch):
    first_tick = tick("a", at(1, "08:30"), 2.0)
    deliver_ticks_and_run(lake, aggregates.hourly_candles, first_tick)
    monkeypatch.setattr(
        lake.hourly_candles,
        "append",
        fail_after_call(lake.hourly_candles.append, OSError("lost")),
    )
    out_of_order_tick = tick("a", at(1, "08:10"), 1.0, received_at=at(1, "08:40"))
    with pytest.raises(StreamingQueryException):
        deliver_ticks_and_run(
            lake, aggregates.hourly_candles, first_tick, out_of_order_tick
        )
    deliver_ticks_and_run(lake, aggregates.hourly_candles)
    assert to_sorted_rows(lake.hourly_candles.read()) == [
        ("a", at(1), 1.0, 2.0, 1.0, 2.0, 2, day(1))
    ]


def test_redelivered_tick_is_deduplicated_across_batches(lake):
    duplicate_tick = tick("a", at(1))
    deliver_ticks_and_run(lake, landing.land_ticks, duplicate_tick)
    deliver_ticks_and_run(lake, landing.land_ticks, duplicate_tick, tick("a", at(1)))
    assert lake.ticks.read().count() == 2


def test_uncommitted_sink_file_is_not_read(spark, lake):
    committed_tick = tick("a", at(1))
    deliver_ticks_and_run(lake, landing.land_ticks, committed_tick)
    ticks(spark, committed_tick).write.mode("append").parquet(
        f"{lake.ticks.path}/tick_date={day(1)}"
    )
    assert lake.ticks.read().count() == 1


def test_state_is_evicted_as_watermark_advances(lake):
    deliver_ticks_and_run(
        lake, aggregates.hourly_candles, *(tick(f"coin-{i}", at(1)) for i in range(50))
    )
    deliver_ticks_and_run(lake, aggregates.hourly_candles, tick("a", at(2)))
    ticks(lake.spark, tick("a", at(2))).write.mode("append").parquet(lake.path("inbox"))
    query = aggregates.hourly_candles(
        lake, feed.read_ticks(lake.spark, lake.path("inbox"))
    )
    await_all(query)
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 3
    )


def test_ticks_behind_watermark_raise_delivery_order_error(lake):
    for day_number in (5, 6):
        deliver_ticks_and_run(lake, aggregates.coin_trends, tick("a", at(day_number)))
    with pytest.raises(DeliveryOrderError):
        deliver_ticks_and_run(lake, aggregates.coin_trends, tick("a", at(1)))


def test_out_of_order_tick_merges_two_sessions(lake):
    deliver_ticks_and_run(
        lake,
        aggregates.feed_bursts,
        tick("a", at(1, "23:30"), 1.0),
        tick("a", at(2, "00:30"), 3.0),
    )
    assert aggregates.read_sessions(lake).count() == 2
    deliver_ticks_and_run(
        lake,
        aggregates.feed_bursts,
        tick("a", at(2, "00:00"), 2.0, received_at=at(2, "00:45")),
    )
    assert to_sorted_rows(aggregates.read_sessions(lake)) == [
        ("a", at(1, "23:30"), at(2, "00:30"), 3, 1.0, 3.0)
    ]


def test_leader_market_cap_drop_promotes_coin_without_new_ticks(lake):
    initial_ticks = [
        tick(f"coin-{cap}", at(1), market_cap_usd=float(cap)) for cap in range(1, 12)
    ]
    deliver_ticks_and_run(
        lake, monitors.market_leaders, *initial_ticks, tick("alone", at(2))
    )
    deliver_ticks_and_run(
        lake,
        monitors.market_leaders,
        tick("coin-11", at(1, "09:00"), market_cap_usd=0.5),
        tick("alone", at(2, "09:00"), market_cap_usd=None),
    )
    assert to_sorted_rows(lake.live_leaders.read().select("rank", "coin_id")) == [
        (n, f"coin-{11 - n}") for n in range(1, 11)
    ]


def test_open_feed_gap_is_reported_before_next_tick(lake):
    deliver_ticks_and_run(lake, monitors.stale_coins, tick("quiet", at(1)))
    assert monitors.read_feed_gaps(lake).isEmpty()
    deliver_ticks_and_run(lake, monitors.stale_coins, tick("other", at(2)))
    assert to_sorted_rows(monitors.read_feed_gaps(lake)) == [
        ("quiet", at(1), None, 24.0)
    ]
    deliver_ticks_and_run(lake, monitors.stale_coins, tick("quiet", at(2, "09:00")))
    assert to_sorted_rows(monitors.read_feed_gaps(lake)) == [
        ("quiet", at(1), at(2, "09:00"), 25.0)
    ]


def test_late_tick_with_earlier_event_time_updates_alert(spark, lake):
    lake.prices.append(history(spark, price("a", 1, 10.0), price("a", 3, 99.0)))
    deliver_ticks_and_run(
        lake,
        monitors.price_alerts,
        tick("a", at(3, "08:30"), 12.0),
        tick("no-close", at(3), 5.0),
    )
    deliver_ticks_and_run(
        lake,
        monitors.price_alerts,
        tick("a", at(3, "08:10"), 11.0, received_at=at(3, "08:40")),
    )
    assert to_sorted_rows(
        lake.price_alerts.read().select("direction", "price_usd", "base_price")
    ) == [("up", 11.0, 10.0)]


@pytest.mark.parametrize("loaded_day", [1, 2])
def test_running_alerts_refresh_base_prices_after_load_or_reload(
    spark, lake, tmp_path, monkeypatch, loaded_day
):
    monkeypatch.setattr(scratch, "scratch_root", lambda _: Folder(spark, str(tmp_path)))
    input_dir = lake.path("inbox")
    lake.prices.append(history(spark, price("a", 1, 10.0)))
    ticks(spark, tick("a", at(3), 10.0)).write.parquet(input_dir)
    query = monitors.price_alerts(
        lake, feed.read_ticks(spark, input_dir), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (initial_prices_dir,) = tmp_path.iterdir()
        lake.prices.append(history(spark, price("a", loaded_day, 20.0)))
        ticks(spark, tick("a", at(3, "09:00"), 10.0)).write.mode("append").parquet(
            input_dir
        )
        query.processAllAvailable()
        assert not initial_prices_dir.exists() and len(list(tmp_path.iterdir())) == 1
    finally:
        query.stop()
    assert to_sorted_rows(
        lake.price_alerts.read().select("direction", "base_price")
    ) == [("down", 20.0)]


def test_tick_upsert_leaves_unaffected_partitions_unchanged(spark, lake):
    corrections.upsert_loads(lake, history(spark, price("a", 1), price("a", 2)))
    unaffected_files = lake.daily_prices.read_dates([day(1)]).inputFiles()
    deliver_ticks_and_run(
        lake, landing.upsert_daily_prices, tick("a", at(2), 5.0, received_at=at(9))
    )
    assert to_sorted_rows(lake.daily_prices.read().select("origin", "price_usd")) == [
        ("load", 1.0),
        ("tick", 5.0),
    ]
    assert lake.daily_prices.read_dates([day(1)]).inputFiles() == unaffected_files


def test_raw_files_load_into_silver_exactly_once_after_failure(
    spark, lake, monkeypatch
):
    lake.raw.write(raw_files(spark, {raw_path(2): [{"id": "a"}, {"id": "a"}]}))
    await_all(landing.load_raw_files(lake, lake.raw.stream()))

    # The second file is intentionally malformed.
    lake.raw.write(
        raw_files(
            spark,
            {raw_path(1): [{}, {"id": "late"}], raw_path(2, "090000"): "not json"},
        )
    )
    monkeypatch.setattr(
        lake.prices,
        "append_new",
        fail_after_call(lake.prices.append_new, OSError("lost")),
    )
    with pytest.raises(StreamingQueryException):
        await_all(landing.load_raw_files(lake, lake.raw.stream()))
    await_all(landing.load_raw_files(lake, lake.raw.stream()))
    assert to_sorted_rows(lake.prices.read().select("coin_id", "record_no")) == [
        ("a", 1),
        ("a", 2),
        ("late", 2),
    ]
    assert to_sorted_rows(lake.rejected_records.read().select("reason")) == [
        ("missing_id",),
        ("unreadable",),
    ]


def test_query_with_trigger_interval_stays_active(spark, lake):
    input_dir = lake.path("inbox")
    ticks(spark, tick("a", at(1), 1.0)).write.parquet(input_dir)
    query = aggregates.coin_trends(
        lake, feed.read_ticks(spark, input_dir), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        ticks(spark, tick("a", at(2), 3.0)).write.mode("append").parquet(input_dir)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_sorted_rows(lake.live_trends.read()) == [
        ("a", "a", 1.0, 3.0, 2.0, 2, 200.0)
    ]


def test_await_all_propagates_failure_and_stops_other_queries(spark, lake, monkeypatch):
    monkeypatch.setattr(runner, "_WATCH_SECONDS", 1)
    ticks(spark, tick("a", at(1))).write.parquet(lake.path("inbox"))
    stream_df = feed.read_ticks(spark, lake.path("inbox"))
    healthy_query = runner.start_merge_stream(
        lake, "healthy", stream_df, repr, "1 second"
    )
    failing_query = runner.start_merge_stream(
        lake, "failing", stream_df, fail_after_call(repr, OSError("lost")), "1 second"
    )
    with pytest.raises(StreamingQueryException):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_rocksdb_state_survives_restart(spark, lake):
    first_tick = tick("a", at(1), 1.0)
    with configured(spark, ROCKSDB_STATE_STORE_CONF):
        deliver_ticks_and_run(lake, aggregates.coin_trends, first_tick)
        deliver_ticks_and_run(
            lake, aggregates.coin_trends, first_tick, tick("a", at(1, "08:10"), 3.0)
        )
    assert to_sorted_rows(lake.live_trends.read()) == [
        ("a", "a", 1.0, 3.0, 2.0, 2, 200.0)
    ]


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (aggregates.hourly_candles, "hourly_candles", 1),
        (aggregates.sliding_stats, "sliding_stats", 4),
        (aggregates.coin_trends, "live_trends", 1),
        (landing.upsert_daily_prices, "daily_prices", 1),
        (monitors.market_leaders, "standings", 1),
        (monitors.stale_coins, "feed_spans", 1),
    ],
)
def test_new_tick_writes_only_affected_rows_to_large_table(lake, job, table, rows):
    table = getattr(lake, table)
    deliver_ticks_and_run(lake, job, *(tick(f"coin-{i}", at(1)) for i in range(500)))
    files_before = data_files(table.path)
    deliver_ticks_and_run(lake, job, tick("coin-0", at(1, "08:10")))
    assert files_before < data_files(table.path)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in data_files(table.path) - files_before
        )
        == rows
    )
    assert table.read().count() == 500 * rows


def test_plain_parquet_read_returns_one_row_per_key_after_compaction(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    rows_after_each_batch = []
    for minute in range(3):
        deliver_ticks_and_run(
            lake,
            landing.upsert_daily_prices,
            tick("a", at(1, f"08:0{minute}"), minute + 1.0),
        )
        rows_after_each_batch.append(
            to_sorted_rows(
                spark.read.parquet(lake.daily_prices.path).select("price_usd")
            )
        )
    assert rows_after_each_batch == [[(1.0,)], [(1.0,), (2.0,)], [(3.0,)]]


def test_files_per_batch_do_not_grow_with_state_partitions(spark, lake):
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        deliver_ticks_and_run(
            lake, landing.land_ticks, *(tick("a", at(1)) for _ in range(500))
        )
    assert (
        lake.ticks.read().count() == 500
        and len(data_files(lake.ticks.path)) <= runner.FILES_PER_DATE
    )


def test_file_stream_quarantines_empty_file_and_loads_hidden_file(spark, lake):
    lake.raw.write(
        raw_files(spark, {raw_path(1): [{"id": "a"}], raw_path(1, "090000"): ""})
    )
    await_all(landing.load_raw_files(lake, lake.raw.stream()))
    local_path(lake.path("raw/2026/03/01/_b.json")).write_text('[{"id": "b"}]')
    for _ in range(2):
        await_all(landing.load_raw_files(lake, lake.raw.stream()))
        assert to_sorted_rows(lake.prices.read().select("coin_id")) == [("a",), ("b",)]
    assert to_sorted_rows(lake.rejected_records.read().select("path", "reason")) == [
        (raw_path(1, "090000"), "unreadable")
    ]
