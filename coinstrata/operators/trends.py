"""Price trends: the first, latest and average price of each series, keyed by coin id and symbol.

Trends are computed from mergeable summaries, so the same logic supports the daily job, single-pass
backfills of all dates, and incremental updates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import finite_or_null, percent_change
from coinstrata.operators.calendar import (
    global_date_window,
    date_at,
    get_distinct_dates,
    build_date_index,
)
from coinstrata.operators.history import (
    HISTORY_ORDER,
    LOAD_ORDER,
    get_daily_snapshots,
    drop_null_coin_ids,
)
from coinstrata.operators.leaders import TOP_N, market_leaders
from coinstrata.operators.selection import top_per_group
from coinstrata.sources.scratch import create_local_df

SERIES_KEY = ("coin_id", "symbol")
TREND_METRICS = (
    "initial_price",
    "current_price",
    "avg_price_period",
    "price_change_pct",
)


def summarise(
    history: DataFrame, *by: str, order: Sequence[str] = HISTORY_ORDER
) -> DataFrame:
    """Aggregate all rows, including duplicates, into summaries grouped by series and the ``by`` columns."""
    price = finite_or_null("price_usd")
    quote = F.struct(*order, price.alias("price"))
    return history.groupBy(*SERIES_KEY, *by).agg(
        F.min(quote).alias("first_quote"),
        F.max(quote).alias("last_quote"),
        F.sum(price).alias("price_sum"),
        F.count(price).alias("price_count"),
        F.count("*").alias("row_count"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries of disjoint sets of rows into one summary per series."""
    return summaries.groupBy(*SERIES_KEY).agg(
        F.min("first_quote").alias("first_quote"),
        F.max("last_quote").alias("last_quote"),
        *(
            F.sum(name).alias(name)
            for name in ("price_sum", "price_count", "row_count")
        ),
    )


def with_trend_metrics(summaries: DataFrame) -> DataFrame:
    """Add the published ``TREND_METRICS`` columns to summaries."""
    return summaries.withColumns(
        {
            "initial_price": F.col("first_quote.price"),
            "current_price": F.col("last_quote.price"),
            "avg_price_period": F.try_divide("price_sum", "price_count"),
            "price_change_pct": percent_change("last_quote.price", "first_quote.price"),
        }
    )


def coin_trends(
    history: DataFrame, report_dates: Sequence[date], is_daily: bool = False
) -> DataFrame:
    """Compute the trend metrics of every series as of each report date.

    ``report_dates`` must be sorted and include every snapshot date within its range. The history is
    scanned once for all dates. Metrics are forward-filled on dates when a series has no new rows.
    Set ``is_daily`` only if there is at most one row per coin and date; prices then need just one shuffle.
    """
    history_to_date = drop_null_coin_ids(history).filter(
        F.col("snapshot_date") <= report_dates[-1]
    )
    if len(report_dates) == 1:
        trends = with_trend_metrics(summarise(history_to_date)).withColumn(
            "report_date", F.lit(report_dates[0])
        )
        return trends.select("report_date", *SERIES_KEY, *TREND_METRICS)

    with_report_date = history_to_date.withColumn(
        "report_date", F.greatest("snapshot_date", F.lit(report_dates[0]))
    )
    date_index = build_date_index(history.sparkSession, report_dates, "report_date")
    indexed = with_report_date.join(date_index, "report_date")
    order = HISTORY_ORDER
    if is_daily:
        # A series has at most one row per date, so it is safe to repartition by series before aggregating.
        indexed = indexed.repartition(*SERIES_KEY)
        order = ["snapshot_date"]
    # The date alone orders a series from here on, so drop file names and load times before the next shuffle.
    daily_summaries = summarise(indexed, "date_no", order=order).withColumns(
        {name: F.struct(f"{name}.price") for name in ("first_quote", "last_quote")}
    )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date_no")
    cumulative_summaries = daily_summaries.withColumns(
        {
            "first_quote": F.first("first_quote").over(series_window),
            "price_sum": F.sum("price_sum").over(series_window),
            "price_count": F.sum("price_count").over(series_window),
            "next_news": F.lead("date_no", default=len(report_dates)).over(
                series_window
            ),
        }
    )
    return (
        with_trend_metrics(cumulative_summaries)
        .withColumn("date_no", F.explode(F.sequence("date_no", F.col("next_news") - 1)))
        .select(
            date_at(report_dates, "date_no").alias("report_date"),
            *SERIES_KEY,
            *TREND_METRICS,
        )
    )


def rank_gainers_and_losers(history: DataFrame) -> DataFrame:
    """Rank the top and bottom series by percentage price change over the full history."""
    changes = with_trend_metrics(summarise(drop_null_coin_ids(history))).dropna(
        subset="price_change_pct"
    )
    changes_by_side = changes.withColumn(
        "side", F.explode(F.array(F.lit("gainer"), F.lit("loser")))
    )
    sort_direction = F.when(F.col("side") == "gainer", -1).otherwise(1)
    ranked = top_per_group(
        changes_by_side,
        ["side"],
        [F.col("price_change_pct") * sort_direction, *SERIES_KEY],
        TOP_N,
    )
    return ranked.select(
        "side",
        "rank",
        *SERIES_KEY,
        "initial_price",
        "current_price",
        "price_change_pct",
    )


def compute_cleaning_impact(history: DataFrame) -> DataFrame:
    """Compare trends across the raw history, daily snapshots, and daily snapshots with missing prices set to 0."""
    raw = summarise(drop_null_coin_ids(history)).withColumn("variant", F.lit("raw"))
    daily = summarise(get_daily_snapshots(history, "symbol", "price_usd", *LOAD_ORDER))

    # Zeros do not change the sum, so the zero-filled variant can be derived from the daily summary.
    is_zero_filled = F.col("variant") == "zero_filled"

    def fill_null_price(price_column: str) -> Column:
        return F.coalesce(price_column, F.when(is_zero_filled, 0.0))

    cleaned = daily.withColumn(
        "variant", F.explode(F.lit(["daily", "zero_filled"]))
    ).withColumns(
        {
            name: F.col(name).withField("price", fill_null_price(f"{name}.price"))
            for name in ("first_quote", "last_quote")
        }
        | {
            "price_sum": fill_null_price("price_sum"),
            "price_count": F.when(is_zero_filled, F.col("row_count")).otherwise(
                F.col("price_count")
            ),
        }
    )
    trends = with_trend_metrics(raw.unionByName(cleaned))
    return trends.select("variant", *SERIES_KEY, "row_count", *TREND_METRICS)


def pivot_leader_prices(history: DataFrame, leader_count: int = 5) -> DataFrame:
    """Pivot as-of prices to one row per report date and one column per market leader on the latest date."""
    valid_history = drop_null_coin_ids(history)
    dates = get_distinct_dates(valid_history)
    latest_snapshot = valid_history.filter(F.col("snapshot_date").isin(dates[-1:]))
    leaders = market_leaders(latest_snapshot, leader_count).select(
        F.struct(*SERIES_KEY).alias("series"), "rank"
    )

    # Wrap the price in a struct so the forward fill can distinguish a null price from a missing row.
    quote = F.struct(*LOAD_ORDER, finite_or_null("price_usd").alias("price"))
    price_columns = {rank: f"price_{rank}" for rank in range(1, leader_count + 1)}
    last_quotes = (
        valid_history.withColumn("series", F.struct(*SERIES_KEY))
        .join(F.broadcast(leaders), "series")
        .groupBy("snapshot_date")
        .agg(
            *(
                F.max(F.when(F.col("rank") == rank, quote)).alias(name)
                for rank, name in price_columns.items()
            )
        )
    )
    date_window = global_date_window("snapshot_date")
    return (
        create_local_df(
            history.sparkSession, [(day,) for day in dates], "snapshot_date date"
        )
        .join(last_quotes, "snapshot_date", "left")
        .select(
            F.col("snapshot_date").alias("report_date"),
            *(
                F.last(name, ignorenulls=True).over(date_window)["price"].alias(name)
                for name in price_columns.values()
            ),
        )
    )
