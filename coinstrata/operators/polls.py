"""Market feed polls. A poll consists of all quotes fetched in the same second, paginated by market cap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import finite_or_null
from coinstrata.functions.paths import raw_file_path
from coinstrata.functions.times import HOUR, SECOND, micros_between, time_bucket
from coinstrata.operators.selection import rank_within, top_per_group

PAGE_SIZE = 100
# A quote is stale if the time since its last update exceeds this threshold when polled.
MAX_QUOTE_AGE = HOUR

_POLLER_COLUMNS = ("quote_id", "polled_at", "market_rank", "page", "record_no")
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def paginate(
    quotes: DataFrame, page_size: int = PAGE_SIZE, pages: int | None = None
) -> DataFrame:
    """Assign each quote a rank, page and position in the page, keeping the first ``pages`` per poll (default: all).

    Quotes with a null or non-finite market cap sort last. Ties are broken by polling order.
    """
    if page_size < 1:
        raise ValueError("The page size must be at least 1")
    polls = quotes.withColumn("poll", time_bucket("polled_at", SECOND))
    order_by = [finite_or_null("market_cap").desc_nulls_last(), "quote_id"]
    if pages is None:
        ranked = rank_within(polls, ["poll"], order_by)
    else:
        ranked = top_per_group(polls, ["poll"], order_by, pages * page_size)
    offset = F.col("rank").cast("long") - 1
    return ranked.select(
        *quotes.columns,
        (offset + 1).alias("market_rank"),
        (F.call_function("div", offset, F.lit(page_size)) + 1).alias("page"),
        (offset % page_size + 1).cast("int").alias("record_no"),
    )


def build_page_files(paginated_quotes: DataFrame) -> DataFrame:
    """Build one raw file row per page, with ``path``, ``record_count`` and ``body`` (a JSON array of feed records)."""
    feed_columns = [
        name for name in paginated_quotes.columns if name not in _POLLER_COLUMNS
    ]
    record = F.struct(
        "record_no", F.to_json(F.struct(*feed_columns), _LOSSLESS_JSON).alias("json")
    )
    json_records = F.sort_array(F.collect_list(record))["json"]
    return paginated_quotes.groupBy(
        raw_file_path("polled_at", F.col("page")).alias("path")
    ).agg(
        F.concat(F.lit("["), F.array_join(json_records, ","), F.lit("]")).alias("body"),
        F.count("*").alias("record_count"),
    )


def poll_quality(quotes: DataFrame) -> DataFrame:
    """Count missing or duplicate coin IDs, missing market caps and missing or stale update timestamps per poll."""
    age = micros_between("last_updated", "polled_at")
    return quotes.groupBy(
        F.timestamp_seconds(time_bucket("polled_at", SECOND)).alias("poll_at")
    ).agg(
        F.count("*").alias("quote_count"),
        F.count_if(F.col("id").isNull()).alias("missing_id_count"),
        (F.count("id") - F.count_distinct("id")).alias("repeated_id_count"),
        F.count_if(finite_or_null("market_cap").isNull()).alias("missing_cap_count"),
        F.count_if(F.col("last_updated").isNull()).alias("undated_count"),
        F.count_if(age > MAX_QUOTE_AGE).alias("stale_count"),
        (F.max(age) / HOUR).alias("oldest_quote_hours"),
    )
