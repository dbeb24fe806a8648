"""Daily market-wide aggregates."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import positive_or_null
from coinstrata.operators.calendar import (
    global_date_window,
    date_at,
    get_distinct_dates,
    build_date_index,
)
from coinstrata.operators.history import (
    DAILY_KEY,
    get_daily_closes,
    get_daily_snapshots,
    previous_day_value,
    drop_null_coin_ids,
)
from coinstrata.operators.leaders import market_cap_order, largest
from coinstrata.operators.selection import rank_within
from coinstrata.schemas import METRIC_COLUMNS
from coinstrata.sources.scratch import create_local_df

TOP_COINS = 100
INDEX_BASE = 100.0


def compute_volume_stats(history: DataFrame) -> DataFrame:
    """Compute daily volume statistics per coin, per date and overall in a single aggregation."""
    stat_level = (
        F.when(F.grouping("coin_id") == 0, "coin")
        .when(F.grouping("snapshot_date") == 0, "date")
        .otherwise("all")
    )
    aggregations = {
        "row_count": F.count("coin_id"),
        "volume_count": F.count("volume_24h"),
        "total_volume": F.sum("volume_24h"),
        "avg_volume": F.avg("volume_24h"),
        "min_volume": F.min("volume_24h"),
        "max_volume": F.max("volume_24h"),
        "stddev_volume": F.stddev_samp("volume_24h"),
    }
    # Grouping sets emit no grand total for empty input. An all-null row forces one without affecting the statistics.
    placeholder_df = create_local_df(history.sparkSession, [(None,)], "coin_id string")
    return (
        get_daily_snapshots(history, "volume_24h")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupingSets([["coin_id"], ["snapshot_date"], []], "coin_id", "snapshot_date")
        .agg(
            stat_level.alias("stat_level"),
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        .select("stat_level", "coin_id", "snapshot_date", *aggregations)
        .filter((F.col("row_count") > 0) | (F.col("stat_level") == "all"))
    )


def daily_overview(history: DataFrame) -> DataFrame:
    """Compute total market cap and volume, top-10 market cap share and advancer/decliner counts per date."""
    snapshots = get_daily_snapshots(history, *METRIC_COLUMNS).withColumns(
        {name: positive_or_null(name) for name in METRIC_COLUMNS}
    )
    leader_totals = (
        largest(snapshots, date_column="snapshot_date")
        .groupBy("snapshot_date")
        .agg(F.sum("market_cap_usd").alias("leader_cap"))
    )
    totals = (
        snapshots.withColumn(
            "move", F.col("price_usd") - previous_day_value("price_usd")
        )
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("coin_count"),
            F.sum("market_cap_usd").alias("total_market_cap"),
            F.sum("volume_24h").alias("total_volume"),
            F.count_if(F.col("move") > 0).alias("advancers"),
            F.count_if(F.col("move") < 0).alias("decliners"),
            F.count_if(F.col("move") == 0).alias("unchanged"),
        )
    )
    return totals.join(leader_totals, "snapshot_date", "left").select(
        "snapshot_date",
        "coin_count",
        "total_market_cap",
        "total_volume",
        (F.col("leader_cap") / F.col("total_market_cap")).alias("top10_share"),
        "advancers",
        "decliners",
        "unchanged",
    )


def compute_rank_changes(history: DataFrame, top: int = TOP_COINS) -> DataFrame:
    """Return coins that entered, left or stayed in the top N between loaded dates, with their market-wide ranks."""
    with_market_cap = get_daily_snapshots(history, "market_cap_usd").dropna(
        subset="market_cap_usd"
    )
    ranked = rank_within(with_market_cap, ["snapshot_date"], market_cap_order())
    dates = get_distinct_dates(ranked)
    # Small enough to broadcast: at most ``top`` coins per date.
    top_coin_ids = F.broadcast(ranked.filter(F.col("rank") <= top).select("coin_id"))

    is_in_top = F.col("rank") <= top
    was_in_top = F.col("previous_rank") <= top
    return (
        ranked.join(top_coin_ids, "coin_id", "left_semi")
        .join(build_date_index(history.sparkSession, dates), "snapshot_date")
        .withColumn("dates_ago", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy("coin_id", (F.col("date_no") + F.col("dates_ago")).alias("date_no"))
        .agg(
            F.max(F.when(F.col("dates_ago") == 0, F.col("rank"))).alias("rank"),
            F.max(F.when(F.col("dates_ago") == 1, F.col("rank"))).alias(
                "previous_rank"
            ),
        )
        .filter(F.col("date_no").between(1, len(dates) - 1) & (is_in_top | was_in_top))
        .select(
            date_at(dates, "date_no").alias("snapshot_date"),
            "coin_id",
            "rank",
            "previous_rank",
            F.when(is_in_top & was_in_top, "stayed")
            .when(is_in_top, "entered")
            .otherwise("left")
            .alias("movement"),
        )
    )


def compute_price_index(history: DataFrame, top: int = TOP_COINS) -> DataFrame:
    """Compute a chain-linked index of the largest coins from the cap-weighted geometric mean of their price ratios.

    Only constituent selection shuffles the full history. Next-period prices come from a scan and broadcast join.
    """
    dates = get_distinct_dates(drop_null_coin_ids(history))
    date_pairs = create_local_df(
        history.sparkSession,
        list(pairwise([None, *dates])),
        "previous_date date, snapshot_date date",
    )

    eligible = get_daily_snapshots(history, "price_usd", "market_cap_usd").filter(
        F.col("market_cap_usd") > 0
    )
    top_coins = largest(eligible, top, "snapshot_date").filter(F.col("price_usd") > 0)
    # Small enough to broadcast: at most ``top`` coins per date.
    constituents = top_coins.select(
        "coin_id",
        F.col("snapshot_date").alias("previous_date"),
        F.col("price_usd").alias("previous_price"),
        F.col("market_cap_usd").alias("weight"),
    ).join(date_pairs, "previous_date")
    closes = get_daily_closes(
        history.join(F.broadcast(constituents), list(DAILY_KEY)),
        "previous_price",
        "weight",
    )

    log_ratio = F.log(F.col("close_usd") / F.col("previous_price"))
    index_returns = closes.groupBy("snapshot_date").agg(
        F.count("*").cast("int").alias("member_count"),
        (F.sum(F.col("weight") * log_ratio) / F.sum("weight")).alias("log_growth"),
    )
    filled_returns = date_pairs.join(index_returns, "snapshot_date", "left").fillna(0)
    return filled_returns.select(
        "snapshot_date",
        "member_count",
        F.exp("log_growth").alias("growth"),
        (
            INDEX_BASE
            * F.exp(F.sum("log_growth").over(global_date_window("snapshot_date")))
        ).alias("index_level"),
    )
