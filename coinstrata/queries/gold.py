"""Queries that publish, backfill and register the gold tables, and run the end-to-end daily pipeline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.functions.times import utc_date
from coinstrata.operators import leaders, records, versions
from coinstrata.operators.calendar import get_latest_date, get_latest_timestamp
from coinstrata.operators.history import drop_null_coin_ids
from coinstrata.operators.layout import stack
from coinstrata.operators.trends import SERIES_KEY, TREND_METRICS, with_trend_metrics
from coinstrata.plans import daily, dashboard, gold
from coinstrata.queries.staging import create_lake_with_history
from coinstrata.schemas import GOLD_TABLES
from coinstrata.sources.extract import open_extract
from coinstrata.sources.lake import GOLD_DATABASE, Lake
from coinstrata.sources.scratch import materialize, create_local_df


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish leaders, liquidity and trends for the latest silver date, and return the union of the three tables."""
    history = open_extract(spark, data_dir).history()
    lake = create_lake_with_history(history)
    gold.publish_day(lake, get_latest_date(history))
    published = stack(
        {name: table.read() for name, table in lake.gold.items()}, "table_name"
    )
    return published.select(
        "table_name",
        *SERIES_KEY,
        "report_date",
        "price_usd",
        "market_cap_usd",
        "liquidity_ratio",
        *TREND_METRICS,
    )


def gold_leaders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top 10 coins by market cap for every report date."""
    ranked = leaders.largest(_backfill_and_read(spark, data_dir, "market_leaders"))
    return ranked.select(
        "report_date", *SERIES_KEY, "price_usd", "market_cap_usd", "rank"
    )


def gold_liquidity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top 10 coins by liquidity ratio for every report date."""
    ranked = leaders.most_liquid(
        _backfill_and_read(spark, data_dir, "liquidity_analysis")
    )
    return ranked.select("report_date", *SERIES_KEY, "liquidity_ratio", "rank")


def gold_trends_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill price trends for every report date, using only the history up to that date."""
    return _backfill_and_read(spark, data_dir, "coin_trends").select(
        "report_date", *SERIES_KEY, *TREND_METRICS
    )


def gold_same_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each date's leaders from its first load, then rerun only the latest date with all its loads."""
    history = drop_null_coin_ids(open_extract(spark, data_dir).prunable_history())
    lake = Lake.temporary(spark)
    first_load_times = history.groupBy("snapshot_date").agg(
        F.min("processed_at").alias("processed_at")
    )
    first_loads = history.join(
        F.broadcast(first_load_times), ["snapshot_date", "processed_at"], "left_semi"
    )
    gold.backfill(lake, tables=["market_leaders"], history=first_loads)
    gold.publish_day(lake, get_latest_date(history), ["market_leaders"], history)
    return lake.market_leaders.read().select(
        "report_date", *SERIES_KEY, "price_usd", "market_cap_usd"
    )


def gold_trends_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and build trends up to two weeks before the last load, then apply two weekly increments to both."""
    history = open_extract(spark, data_dir).history()
    lake = Lake.temporary(spark)
    last_load_time = get_latest_timestamp(history, "processed_at")
    for weeks_ago in (2, 1, 0):
        cutoff = last_load_time - timedelta(weeks=weeks_ago)
        lake.prices.append(history.filter(F.col("processed_at") <= cutoff))
        report_date = gold.advance_trends(lake, cutoff)
        history = history.filter(F.col("processed_at") > cutoff)
    return with_trend_metrics(drop_null_coin_ids(lake.trend_state.read())).select(
        *SERIES_KEY,
        F.lit(report_date).alias("report_date"),
        "initial_price",
        "current_price",
        "avg_price_period",
        "price_count",
        "price_change_pct",
    )


def gold_trends_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trends for the last two dates, computing the second incrementally from the first."""
    lake = create_lake_with_history(open_extract(spark, data_dir).history())
    for run_date in lake.prices.dates()[-2:]:
        gold.publish_day(lake, run_date, ["coin_trends"])
    return lake.coin_trends.read().select("report_date", *SERIES_KEY, *TREND_METRICS)


def gold_restate_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the market leaders, then restate the dates affected by revisions and return the rank changes."""
    return gold.restate_leaders(
        *_prepare_restatement(spark, data_dir, "market_leaders")
    )


def gold_restate_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the most liquid coins, then restate the dates affected by revisions and return the rank changes."""
    return gold.restate_liquidity(
        *_prepare_restatement(spark, data_dir, "liquidity_analysis")
    )


def gold_catalog_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all gold partitions, repair a catalog with missing partitions, and count the rows visible via SQL."""
    extract = open_extract(spark, data_dir)
    lake = Lake.temporary(spark, GOLD_DATABASE)
    gold.backfill(lake, history=extract.history())
    catalog_partitions = extract.catalog_partitions().filter(
        F.col("table_name").isin(*GOLD_TABLES)
    )
    registered_dates = dict(
        catalog_partitions.groupBy("table_name")
        .agg(F.collect_set("report_date"))
        .collect()
    )
    for name, table in lake.gold.items():
        lake.catalog.register(name)
        lake.catalog.add_partitions(
            name, set(table.dates()).intersection(registered_dates.get(name, ()))
        )

    added_partitions = lake.catalog.repair()
    counts = {
        name: dashboard.count_rows_per_date(lake.catalog, name).withColumn(
            "was_added", F.col("report_date").isin(dates)
        )
        for name, dates in added_partitions.items()
    }
    # Materialize the result so it does not depend on the database, which the next run reuses.
    return materialize(
        stack(counts, "table_name").select(
            "table_name", "report_date", "row_count", "was_added"
        )
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for the latest feed date, and query its leaders and their trends via SQL."""
    lake, quotes, run_date = _prepare_daily_run(spark, data_dir)
    daily.run_daily(lake, quotes, run_date)
    return dashboard.read_leaders_with_trends(lake.catalog, run_date)


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for the latest feed date, and report each stage's status and row count."""
    results = daily.run_daily(*_prepare_daily_run(spark, data_dir))
    rows = [
        (stage_no, result.stage, result.status, result.rows)
        for stage_no, result in enumerate(results, 1)
    ]
    return create_local_df(
        spark, rows, "stage_no int, stage string, status string, row_count bigint"
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the daily run after silver and again between gold tables, resume it, and count the rows per dataset."""
    lake, quotes, run_date = _prepare_daily_run(spark, data_dir)
    daily.run_daily(lake, quotes, run_date, stop_after="silver")
    daily.run_daily(lake, quotes, run_date, stop_after="market_leaders")
    daily.run_daily(lake, quotes, run_date)

    datasets = {
        "bronze": records.parse_all_records(lake.raw.read_dates([run_date])),
        "silver": lake.prices.read_dates([run_date]),
        **{name: table.read_dates([run_date]) for name, table in lake.gold.items()},
    }
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in datasets.items()
    }
    return stack(counts, "dataset").select(
        "dataset", F.lit(run_date).alias("run_date"), "row_count"
    )


def _prepare_daily_run(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, DataFrame, date]:
    """Return a lake preloaded with the history, the feed's quotes, and the latest poll date."""
    extract = open_extract(spark, data_dir)
    quotes = extract.quotes()
    return (
        create_lake_with_history(extract.history()),
        quotes,
        get_latest_date(quotes, utc_date("polled_at")),
    )


def _prepare_restatement(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Lake, DataFrame]:
    """Return a lake with `table` backfilled from unrevised history, and the daily table with revisions upserted."""
    extract = open_extract(spark, data_dir)
    lake = Lake.temporary(spark)
    history = extract.history()
    gold.backfill(lake, tables=[table], history=history)
    return lake, versions.upsert(
        versions.from_loads(history), versions.from_revisions(extract.revisions())
    )


def _backfill_and_read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = Lake.temporary(spark)
    gold.backfill(lake, tables=[table], history=open_extract(spark, data_dir).history())
    return lake.gold[table].read()
