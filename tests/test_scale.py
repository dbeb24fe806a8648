"""Scalability tests: balanced tasks under data skew, scan pruning, and filtering before shuffles."""

from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.operators import (
    cleaning,
    components,
    leaders,
    market,
    movement,
    polls,
    symbols,
    trends,
    versions,
)
from coinstrata.operators.joins import salted_join
from coinstrata.operators.layout import repartition_small_scan
from coinstrata.operators.selection import rank_within, top_per_group
from coinstrata.plans import bronze, catch_up, corrections, gold
from coinstrata.sources.extract import Extract
from coinstrata.sources.scratch import create_local_df
from coinstrata.streaming import feed
from tests.builders import (
    at,
    configured,
    day,
    history,
    price,
    revision,
    revisions,
    tick,
    ticks,
)
from tests.compare import assert_same_rows, to_sorted_rows

# Small test inputs would otherwise be broadcast or coalesced into a single partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame with half its rows on one hot key, some null keys, and many tied values."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 500
    )
    return spark.range(20_000).select(
        "id", key.alias("key"), (F.col("id") % 7).alias("value")
    )


def test_distributed_ranking_matches_window_row_number(skewed):
    order_by = [F.desc("value"), "id"]
    expected_df = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    with configured(skewed.sparkSession, LARGE_SCALE_CONF):
        ranked_df = rank_within(skewed, ["key"], order_by)
        assert len(ranked_df.inputFiles()) == 8
        assert to_sorted_rows(ranked_df) == to_sorted_rows(expected_df)
        assert_same_rows(
            top_per_group(skewed, ["key"], order_by, 5000),
            expected_df.filter("rank <= 5000"),
        )


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, skewed):
    lookup_df = spark.range(900).select(
        (F.col("id") % 450).alias("key"), F.col("id").alias("match")
    )
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = salted_join(skewed, lookup_df, ["key"])
        assert_same_rows(joined_df, skewed.join(lookup_df, "key"))
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_connected_components_match_union_find(spark, batch_size):
    rng = Random(0)
    edges = [tuple(rng.sample(range(400), 2)) for _ in range(220)] + [
        (0, leaf) for leaf in range(400, 510)
    ]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    with configured(spark, {ARROW_BATCH_SIZE_KEY: batch_size}):
        components_df = components.connected_components(
            create_local_df(spark, edges, "a int, b int")
        )
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        map(sorted, set(component_by_node.values()))
    )


def test_long_chain_of_shared_symbols_converges_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *dfs: iterations.append(1) or original_contract(*dfs),
    )
    chain = [
        price(f"coin-{n:04d}", step, symbol=f"s{n + step:04d}")
        for n in range(1000)
        for step in (0, 1)
    ]
    with configured(spark, {ARROW_BATCH_SIZE_KEY: "1"}):
        groups_df = symbols.group_coins_by_shared_symbols(history(spark, *chain))
    assert to_sorted_rows(groups_df.drop("coin_id").distinct()) == [
        ("coin-0000", 1000, 1001)
    ]
    assert len(iterations) <= 15


def test_ema_is_numerically_stable_over_long_history(spark):
    closes_df = spark.range(20_000).select(
        F.lit("a").alias("coin_id"),
        F.date_from_unix_date(F.col("id").cast("int")).alias("snapshot_date"),
        F.lit(0.1).alias("close_usd"),
    )
    assert to_sorted_rows(
        movement.compute_ema_trend(closes_df)
        .select("fast_price", "slow_price")
        .distinct()
    ) == [(0.1, 0.1)]


def test_market_leaders_reduces_rows_before_both_shuffles_and_prunes_columns(
    spark, sample_market, plan_of
):
    leaders_df = leaders.market_leaders(Extract(spark, sample_market).history())
    ranking_stage, dedup_stage, scan_stage = plan_of(leaders_df).split(
        "Exchange hashpartitioning"
    )
    assert (
        "Final" in ranking_stage
        and "10, Partial" in dedup_stage
        and "partial_max_by" in scan_stage
    )
    assert "volume_24h" not in plan_of(leaders_df, "formatted")


def test_paginate_applies_partial_limit_before_shuffle(spark, sample_market, plan_of):
    plan = plan_of(polls.paginate(Extract(spark, sample_market).quotes(), pages=1))
    assert "100, Partial" in plan.rpartition("Exchange")[2]


def test_trends_for_multiple_dates_scan_history_once(spark, sample_market, plan_of):
    plan = plan_of(
        trends.coin_trends(
            Extract(spark, sample_market).history(), [day(1), day(2), day(3)]
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 2)


def test_catch_up_builds_gold_from_merged_prices_with_one_shuffle(
    spark, lake, plan_of, monkeypatch
):
    def spy_on_write(name: str, write):
        return lambda df, *args: published.update({name: df}) or write(df, *args)

    published = {}
    monkeypatch.setattr(gold, "materialize", spy_on_write("lists", gold.materialize))
    monkeypatch.setattr(
        lake.coin_trends, "replace", spy_on_write("trends", lake.coin_trends.replace)
    )
    lake.prices.append(history(spark, price("a", 1), price("a", 1), price("a", 2)))
    for day_number in (3, 4):
        catch_up.catch_up(
            lake, revisions(spark, revision("a", 1, float(day_number), at(day_number)))
        )
        list_plan = plan_of(published.pop("lists"))
        trend_plan = plan_of(published.pop("trends"))
        assert "hashpartitioning(coin_id" not in list_plan
        assert (
            trend_plan.count("Exchange hashpartitioning") == 1
            and "source_file" not in trend_plan
        )


def test_date_filters_prune_partitions(spark, lake, plan_of):
    history_df = history(spark, price("a", 1), price("a", 2))
    lake.prices.append(history_df)
    corrections.append_versions(lake, versions.from_loads(history_df))
    single_day_df = lake.prices.read().filter(F.col("snapshot_date") == day(1))
    for pruned_df in (
        leaders.market_leaders(single_day_df),
        corrections.read_as_of(lake, at(1)),
    ):
        assert (
            "2026-03-01"
            in plan_of(pruned_df, "formatted")
            .partition("PartitionFilters:")[2]
            .splitlines()[0]
        )


def test_daily_ingest_pushes_down_poll_time_range(
    spark, lake, sample_market, plan_of, monkeypatch
):
    original_write, plans = lake.raw.write, []
    monkeypatch.setattr(
        lake.raw,
        "write",
        lambda df: plans.append(plan_of(df, "formatted")) or original_write(df),
    )
    bronze.ingest(lake, Extract(spark, sample_market).quotes(), day(9))
    pushed_filters = plans[0].partition("PushedFilters:")[2].splitlines()[0]
    assert (
        "GreaterThanOrEqual(polled_at" in pushed_filters
        and "LessThan(polled_at" in pushed_filters
    )


def test_date_range_is_pushed_down_to_unpartitioned_history(
    spark, lake, sample_market, plan_of
):
    extract = Extract(spark, sample_market)
    df = gold.read_source(lake, extract.prunable_history(), day(-61), day(-26))
    assert (
        "GreaterThan(year,2025)"
        in plan_of(df, "formatted").partition("PushedFilters:")[2].splitlines()[0]
    )
    assert df.columns == extract.history().columns
    assert (
        df.count()
        == extract.history()
        .filter(F.col("snapshot_date").between(day(-61), day(-26)))
        .count()
        > 0
    )


@pytest.mark.parametrize("report", [leaders.both_lists, market.daily_overview])
def test_reports_that_reuse_snapshots_scan_history_once(
    spark, sample_market, plan_of, report
):
    report_df = report(Extract(spark, sample_market).history())
    report_df.collect()
    assert plan_of(report_df).partition("Initial Plan")[0].count("FileScan") == 1


def test_single_date_read_lists_only_files_in_that_partition(spark, lake):
    lake.prices.append(
        history(spark, *(price("a", day_number) for day_number in (1, 2, 3)))
    )
    (input_file,) = lake.prices.read_between(day(2), day(2)).inputFiles()
    assert "day=02" in input_file


def test_volume_fill_filters_history_before_shuffle_or_skips_scan(
    spark, sample_market, plan_of
):
    history_df = Extract(spark, sample_market).history()
    plan = plan_of(
        cleaning.fill_missing_in_snapshot(
            history(spark, price("a", 9, volume_24h=None)), history_df
        )
    )
    assert "LeftSemi" in plan.rpartition("Exchange hashpartitioning")[2]
    assert not cleaning.fill_missing_in_snapshot(
        history(spark, price("a", 9)), history_df
    ).inputFiles()


def test_repartitions_only_scans_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = spark.range(100, numPartitions=parallelism + 1)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df


def test_replay_delivers_each_tick_once_in_arrival_order(
    spark, lake, tmp_path, monkeypatch
):
    timestamps = [at(1, f"{hour:02d}:00") for hour in range(12)] + [at(1, "05:00")] * 6
    ticks(
        spark, *(tick("a", timestamp) for timestamp in reversed(timestamps))
    ).write.parquet(f"{tmp_path}/archive")
    batches, input_streams = [], []

    def capture_batches(_lake, stream_df: DataFrame):
        input_streams.append(stream_df)
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{tmp_path}/checkpoint"
        ).trigger(availableNow=True)
        return writer.foreachBatch(
            lambda df, _: batches.append(to_sorted_rows(df.select("received_at")))
        ).start()

    monkeypatch.setattr(feed, "TICKS_PER_FILE", 2)
    with configured(spark, LARGE_SCALE_CONF):
        feed.replay(
            lake, f"{tmp_path}/archive", capture_batches, max_bytes_per_batch=6000
        )
    assert len(batches) >= 3 and len(input_streams) == 1
    assert [timestamp for batch in batches for (timestamp,) in batch] == sorted(
        timestamps
    )
