"""Track coin symbols over time. Symbols are not stable keys: they can be changed, shared or reassigned."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.operators.components import connected_components
from coinstrata.operators.history import (
    coin_date_window,
    get_daily_snapshots,
    drop_null_coin_ids,
)
from coinstrata.operators.joins import salted_join
from coinstrata.sources.scratch import materialize


def build_symbol_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's symbol and name. ``valid_to`` is exclusive."""
    coin_window = coin_date_window()
    unbounded_window = coin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributes = F.struct("symbol", "name")
    changes = (
        get_daily_snapshots(history, "symbol", "name")
        .withColumns(
            {
                "is_change": ~attributes.eqNullSafe(
                    F.lag(attributes).over(coin_window)
                ),
                "row_no": F.row_number().over(coin_window),
                "row_count": F.count("*").over(unbounded_window),
            }
        )
        .filter("is_change")
    )
    next_change_row_no = F.coalesce(
        F.lead("row_no").over(coin_window), F.col("row_count") + 1
    )
    return changes.select(
        "coin_id",
        F.row_number().over(coin_window).alias("version_no"),
        "symbol",
        "name",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(coin_window).alias("valid_to"),
        (next_change_row_no - F.col("row_no")).cast("int").alias("dates_seen"),
    )


def group_coins_by_shared_symbols(history: DataFrame) -> DataFrame:
    """Group coins that are connected, directly or transitively, by any symbol they have ever shared.

    Runs connected components on a graph whose nodes are symbols and whose edges come from coins with more
    than one symbol. A symbol shared by thousands of coins is therefore a single node, and coins that never
    changed symbol add no edges.
    """
    coin_symbols = materialize(
        drop_null_coin_ids(history).select("coin_id", "symbol").distinct()
    )
    anchors = coin_symbols.groupBy("coin_id").agg(F.min("symbol").alias("anchor"))
    symbols_with_anchor = coin_symbols.join(anchors, "coin_id")
    edges = (
        symbols_with_anchor.filter(F.col("symbol") != F.col("anchor"))
        .select("anchor", "symbol")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "anchor")

    family_key = F.struct(
        F.coalesce("component", "anchor").alias("symbol"),
        F.when(F.col("anchor").isNull(), F.col("coin_id")).alias("coin_without_symbol"),
    )
    members = materialize(
        symbols_with_anchor.join(components, "anchor", "left").select(
            "coin_id", "symbol", "anchor", family_key.alias("family")
        )
    )
    is_anchor = F.col("symbol").eqNullSafe(F.col("anchor"))
    family_stats = members.groupBy("family").agg(
        F.min("coin_id").alias("family_id"),
        F.count_if(is_anchor).alias("coin_count"),
        F.count_distinct("symbol").alias("symbol_count"),
    )
    coins = members.filter(is_anchor).select("coin_id", "family")
    return salted_join(coins, family_stats, ["family"]).drop("family")
