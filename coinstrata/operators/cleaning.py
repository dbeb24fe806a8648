"""Deduplication and missing-value handling for the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import finite_or_null
from coinstrata.operators.history import (
    DAILY_KEY,
    HISTORY_ORDER,
    LOAD_ORDER,
    coin_date_window,
    get_daily_snapshots,
    nullify_non_finite,
    drop_null_coin_ids,
)
from coinstrata.operators.selection import latest_per_key
from coinstrata.schemas import METRIC_COLUMNS, RECORD_COLUMNS
from coinstrata.sources.scratch import materialize

# Raw file paths sort by poll time.
_OBSERVATION_ORDER = ("source_file", "record_no")


def get_latest_observations(records: DataFrame) -> DataFrame:
    """Return the latest raw record per coin and date, with non-finite metrics set to null."""
    return nullify_non_finite(latest_per_key(records, DAILY_KEY, _OBSERVATION_ORDER))


def last_volumes(history: DataFrame) -> DataFrame:
    """Return each coin's latest finite volume along with its ordering columns."""
    with_volume = history.filter(finite_or_null("volume_24h").isNotNull())
    return latest_per_key(
        with_volume, ["coin_id"], HISTORY_ORDER, ["volume_24h", *HISTORY_ORDER]
    )


def fill_missing_in_snapshot(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Fill one date's missing prices with 0 and missing volumes with the coin's latest volume in ``history``.

    Few coins are missing a volume, so only their history is searched. Their IDs are materialized first so
    that Spark has size statistics and can filter the scan with them, unless they are too large to broadcast.
    """
    filled = snapshot.fillna({"price_usd": 0.0})
    coins_missing_volume = materialize(
        snapshot.filter(F.col("volume_24h").isNull()).select("coin_id")
    )
    if coins_missing_volume.isEmpty():
        return filled
    latest_volumes = last_volumes(
        history.join(coins_missing_volume, "coin_id", "left_semi")
    )
    return (
        filled.join(
            latest_volumes.select("coin_id", F.col("volume_24h").alias("last_volume")),
            "coin_id",
            "left",
        )
        .withColumn("volume_24h", F.coalesce("volume_24h", "last_volume"))
        .select(*snapshot.columns)
    )


def fill_missing_in_history(history: DataFrame) -> DataFrame:
    """Return daily snapshots with missing prices set to 0, volumes forward-filled and each filled value flagged."""
    volume = F.last("volume_24h", ignorenulls=True).over(coin_date_window())
    return get_daily_snapshots(history, *METRIC_COLUMNS).select(
        *DAILY_KEY,
        F.coalesce("price_usd", F.lit(0.0)).alias("price_usd"),
        "market_cap_usd",
        volume.alias("volume_24h"),
        F.col("price_usd").isNull().alias("price_filled"),
        (F.col("volume_24h").isNull() & volume.isNotNull()).alias("volume_filled"),
    )


def dedupe_by_timestamp(history: DataFrame) -> DataFrame:
    """Deduplicate by coin and load timestamp, recording the original row count in ``copies``."""
    return latest_per_key(
        drop_null_coin_ids(history),
        ["coin_id", "processed_at"],
        ["snapshot_date", *_OBSERVATION_ORDER],
        ["snapshot_date", "symbol", *METRIC_COLUMNS, "source_file"],
        copies=F.count("*"),
    )


def dedupe_by_date(history: DataFrame) -> DataFrame:
    """Deduplicate by coin and date, counting rows in ``copies`` and distinct raw records in ``observations``."""
    return latest_per_key(
        drop_null_coin_ids(history),
        DAILY_KEY,
        LOAD_ORDER,
        [*RECORD_COLUMNS, "processed_at"],
        copies=F.count("*"),
        observations=F.count_distinct(*_OBSERVATION_ORDER),
    )


def merge_observations(existing: DataFrame, late_arrivals: DataFrame) -> DataFrame:
    """Upsert late-arriving observations, keeping the latest per coin and date and recording the ``outcome``."""
    candidates = existing.withColumn("is_late", F.lit(False)).unionByName(
        late_arrivals.select(*existing.columns, F.lit(True).alias("is_late"))
    )
    merged = latest_per_key(
        nullify_non_finite(drop_null_coin_ids(candidates)),
        DAILY_KEY,
        [*_OBSERVATION_ORDER, "is_late", "processed_at"],
        is_new_key=F.bool_and("is_late"),
    )
    outcome = (
        F.when(F.col("is_new_key"), "inserted")
        .when(F.col("is_late"), "updated")
        .otherwise("kept")
    )
    return merged.select(*existing.columns, outcome.alias("outcome"))


def collapse_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that match in every column, recording the original row count in ``copies``."""
    # Grouping normalises -0.0 to 0.0, so group on aliased metrics and take the original values with first().
    non_metric_columns = [name for name in rows.columns if name not in METRIC_COLUMNS]
    metric_keys = [F.col(name).alias(f"{name}_key") for name in METRIC_COLUMNS]
    return (
        rows.groupBy(*non_metric_columns, *metric_keys)
        .agg(
            *(F.first(name).alias(name) for name in METRIC_COLUMNS),
            F.count("*").alias("copies"),
        )
        .select(*rows.columns, "copies")
    )
