"""Data quality checks for completeness, validity and freshness."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import finite_or_null, sorted_median
from coinstrata.functions.times import DAY, HOUR, MINUTE, time_bucket
from coinstrata.operators.calendar import (
    global_date_window,
    date_at,
    get_distinct_dates,
    build_date_index,
)
from coinstrata.operators.history import DAILY_KEY, coin_date_window, drop_null_coin_ids
from coinstrata.operators.records import filter_dated_files, record_count
from coinstrata.sources.scratch import create_local_df

# Freshness SLA: data age must stay below this limit.
FRESHNESS_LIMIT = DAY
# Maximum and minimum number of loaded dates used to compute a quality check's baseline.
BASELINE_DATES, MIN_BASELINE_DATES = 14, 3


def quality_metrics(history: DataFrame) -> DataFrame:
    """Count rows with missing values, invalid values or duplicate coin IDs, per date and check."""
    price = finite_or_null("price_usd")
    cap = finite_or_null("market_cap_usd")
    volume = finite_or_null("volume_24h")
    checks = {
        "null_coin_id": F.count_if(F.col("coin_id").isNull()),
        "null_symbol": F.count_if(F.col("symbol").isNull()),
        "missing_price": F.count_if(price.isNull()),
        "missing_market_cap": F.count_if(cap.isNull()),
        "missing_volume": F.count_if(volume.isNull()),
        "nonpositive_price": F.count_if(price <= 0),
        "nonpositive_market_cap": F.count_if(cap <= 0),
        "negative_volume": F.count_if(volume < 0),
        "duplicate_coin": F.count("coin_id") - F.count_distinct("coin_id"),
    }
    return (
        history.groupBy("snapshot_date")
        .agg(
            F.count("*").alias("total_rows"),
            *(failed_count.alias(name) for name, failed_count in checks.items()),
        )
        .unpivot(
            ["snapshot_date", "total_rows"], list(checks), "check_name", "failed_rows"
        )
        .withColumn("failed_share", F.col("failed_rows") / F.col("total_rows"))
    )


def detect_quality_alerts(
    metrics: DataFrame, factor: float = 2.0, margin: float = 0.01
) -> DataFrame:
    """Return the ``quality_metrics`` rows whose failure rate exceeds ``factor`` times the baseline, plus ``margin``.

    The feed always has some bad records, so a fixed threshold would fire always or never. The baseline is the
    median over preceding loaded dates, which is robust to a single outlier. On dates with few rows, the margin
    widens to twice the maximum standard error of a proportion to avoid alerting on sampling noise.
    """
    tolerance = F.greatest(F.lit(margin), 1 / F.sqrt("total_rows"))
    baseline_window = (
        Window.partitionBy("check_name")
        .orderBy("snapshot_date")
        .rowsBetween(-BASELINE_DATES, -1)
    )
    return (
        metrics.withColumn(
            "earlier",
            F.sort_array(F.collect_list("failed_share").over(baseline_window)),
        )
        .filter(F.size("earlier") >= MIN_BASELINE_DATES)
        .withColumn("usual_share", sorted_median("earlier"))
        .filter(F.col("failed_share") > factor * F.col("usual_share") + tolerance)
        .select(
            "snapshot_date", "check_name", "failed_rows", "failed_share", "usual_share"
        )
    )


def find_coverage_gaps(history: DataFrame) -> DataFrame:
    """Find ranges of consecutive loaded dates on which a coin is missing after its first appearance."""
    daily_keys = drop_null_coin_ids(history).select(*DAILY_KEY)
    dates = get_distinct_dates(daily_keys)
    coverage = (
        daily_keys.join(build_date_index(history.sparkSession, dates), "snapshot_date")
        .select("coin_id", "date_no")
        .distinct()
    )
    next_date_no = F.lead("date_no", default=len(dates)).over(
        Window.partitionBy("coin_id").orderBy("date_no")
    )
    return (
        coverage.withColumn("back_at", next_date_no)
        .select(
            "coin_id",
            date_at(dates, F.col("date_no") + 1).alias("gap_start"),
            date_at(dates, F.col("back_at") - 1).alias("gap_end"),
            (F.col("back_at") - F.col("date_no") - 1).alias("missed_dates"),
            (F.col("back_at") == len(dates)).alias("is_open"),
        )
        .filter(F.col("missed_dates") > 0)
    )


def detect_price_spikes(
    closes: DataFrame, radius_days: int = 3, factor: float = 5.0, min_closes: int = 3
) -> DataFrame:
    """Return closes that are more than ``factor`` times above or below the centred rolling median."""
    window_closes = F.collect_list("close_usd").over(
        coin_date_window().rangeBetween(-radius_days, radius_days)
    )
    return (
        closes.withColumn("nearby", F.sort_array(window_closes))
        .select(
            *DAILY_KEY,
            "close_usd",
            sorted_median("nearby").alias("local_median"),
            F.size("nearby").alias("close_count"),
        )
        .withColumn("ratio", F.col("close_usd") / F.col("local_median"))
        .filter(
            (F.col("close_count") >= min_closes)
            & ~F.col("ratio").between(1 / factor, factor)
        )
    )


def compute_daily_counts(files: DataFrame, history: DataFrame) -> DataFrame:
    """Compute bronze and silver counts and load status per calendar date, including dates with no data."""
    bronze = (
        filter_dated_files(files)
        .select("snapshot_date", record_count().alias("records"))
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("bronze_file_count"),
            F.count_if(F.col("records").isNull()).alias("unreadable_files"),
            F.sum("records").alias("bronze_records"),
        )
    )
    silver = history.groupBy("snapshot_date").agg(
        F.count("*").alias("silver_rows"),
        F.count_distinct("coin_id").alias("silver_coins"),
    )
    counts = bronze.join(silver, "snapshot_date", "full").withColumnRenamed(
        "snapshot_date", "counted_date"
    )
    gap_end_date = F.date_sub(
        F.lead("counted_date").over(global_date_window("counted_date")), 1
    )
    has_counts = F.col("snapshot_date") == F.col("counted_date")
    status = (
        F.when(F.col("silver_rows") > 0, "loaded")
        .when(F.col("bronze_records") > 0, "waiting")
        .otherwise("empty")
    )
    return (
        counts.withColumn("through", F.coalesce(gap_end_date, "counted_date"))
        .withColumn(
            "day_no",
            F.explode(F.sequence(F.unix_date("counted_date"), F.unix_date("through"))),
        )
        .withColumn("snapshot_date", F.date_from_unix_date("day_no"))
        .select(
            "snapshot_date",
            *(
                F.when(has_counts, F.col(name)).alias(name)
                for name in counts.columns[1:]
            ),
        )
        .fillna(0)
        .withColumn("status", status)
    )


def compute_freshness(update_times: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's lag behind the most recently updated table, SLA breach count and longest update gap.

    Each DataFrame has a single column of update timestamps. These are aggregated to the first and last
    timestamp per minute, which preserves all gaps across minutes. Gaps within a minute are computed only
    for tables where one of them could be the longest.
    """
    timestamps = reduce(
        DataFrame.unionByName,
        (
            df.toDF("time").withColumn("table_name", F.lit(name))
            for name, df in update_times.items()
        ),
    ).select(
        "table_name",
        time_bucket("time", MINUTE).alias("minute"),
        F.unix_micros("time").alias("micros"),
    )

    previous_update = F.lag("last").over(
        Window.partitionBy("table_name").orderBy("minute")
    )
    summaries = (
        timestamps.groupBy("table_name", "minute")
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
        .withColumn("pause", F.col("first") - previous_update)
        .groupBy("table_name")
        .agg(
            F.max("last").alias("newest"),
            F.count_if(F.col("pause") >= FRESHNESS_LIMIT).alias("breach_count"),
            F.max("pause").alias("longest"),
            F.max(F.col("last") - F.col("first")).alias("widest_minute"),
        )
        .collect()
    )
    metrics_by_table = dict.fromkeys(update_times, (None, 0, None))
    for name, latest_update, breach_count, max_gap, max_minute_span in summaries:
        if max_minute_span > (max_gap or 0):
            max_gap = max(
                max_gap or 0,
                _get_max_gap_within_minute(
                    timestamps.filter(F.col("table_name") == name)
                ),
            )
        metrics_by_table[name] = (latest_update, breach_count, max_gap)

    age = max((summary.newest for summary in summaries), default=0) - F.col("newest")
    rows = [(name, *values) for name, values in metrics_by_table.items()]
    schema = "table_name string, newest bigint, breach_count bigint, longest bigint"
    return create_local_df(timestamps.sparkSession, rows, schema).select(
        "table_name",
        F.timestamp_micros("newest").alias("newest_at"),
        (age / HOUR).alias("age_hours"),
        F.coalesce(age < FRESHNESS_LIMIT, F.lit(False)).alias("is_fresh"),
        "breach_count",
        (F.col("longest") / HOUR).alias("longest_gap_hours"),
    )


def _get_max_gap_within_minute(timestamps: DataFrame) -> int:
    previous_update = F.lag("micros").over(
        Window.partitionBy("minute").orderBy("micros")
    )
    gaps = (
        timestamps.select("minute", "micros")
        .distinct()
        .select((F.col("micros") - previous_update).alias("pause"))
    )
    return gaps.agg(F.max("pause")).first()[0]
