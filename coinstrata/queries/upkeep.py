"""Lake-wide maintenance queries: catch-up, replication, schema evolution, lineage and column statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators import records
from coinstrata.operators.calendar import get_latest_date, get_latest_timestamp
from coinstrata.operators.history import LOAD_ORDER
from coinstrata.operators.layout import stack
from coinstrata.operators.records import AddedField
from coinstrata.plans import catch_up, dashboard, governance, replication, silver
from coinstrata.queries.staging import create_lake_with_history
from coinstrata.sources.extract import open_extract
from coinstrata.sources.lake import Lake
from coinstrata.sources.scratch import materialize

FURTHER_FIELDS = (
    AddedField("circulating_supply", "double", "circulating_supply"),
    AddedField("verified", "boolean", "verified"),
    AddedField("last_updated", "timestamp", "last_updated"),
    AddedField("platform_id", "string", "platform.id"),
    AddedField("tags", "array<string>", "tags"),
)
DESCRIBED_TABLES = ("market_quotes", "silver_prices", "price_revisions", "price_ticks")


def lake_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending files and revisions, publish gold, and query every date's trends and leaders with SQL."""
    extract = open_extract(spark, data_dir)
    lake = create_lake_with_history(extract.history())
    catch_up.catch_up(lake, extract.revisions(), extract.raw_files())
    return dashboard.read_trends_with_ranks(lake.catalog)


def lake_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate a lake before and after its latest load, and return replica counts and checksums per layer and date."""
    extract = open_extract(spark, data_dir)
    source = Lake.temporary(spark)
    replica = Lake.temporary(spark)
    history_df = extract.history()
    files_df = records.filter_dated_files(extract.raw_files())
    last_load_at = get_latest_timestamp(history_df, "processed_at")

    def load_and_replicate(before_last_load: bool) -> DataFrame:
        source.raw.write(
            files_df.filter((F.col("landed_at") < last_load_at) == before_last_load)
        )
        source.prices.append(
            history_df.filter(
                (F.col("processed_at") < last_load_at) == before_last_load
            )
        )
        replication.replicate(source, replica)
        return materialize(_summarize_layers(replica))

    before_df = load_and_replicate(True).select(
        "layer", "snapshot_date", F.col("item_count").alias("earlier_count")
    )
    added_count = (F.col("item_count") - F.coalesce("earlier_count", F.lit(0))).alias(
        "added_count"
    )
    comparison_df = load_and_replicate(False).join(
        before_df, ["layer", "snapshot_date"], "left"
    )
    return comparison_df.select(
        "layer", "snapshot_date", "item_count", added_count, "checksum"
    )


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add five columns to the silver schema, append files not yet loaded, and read old and new rows as one table."""
    extract = open_extract(spark, data_dir)
    lake = create_lake_with_history(extract.history())
    silver.append_with_fields(lake, FURTHER_FIELDS, extract.raw_files())
    added_columns = [field.column for field in FURTHER_FIELDS]
    prices_df = lake.prices.read().select(
        *LOAD_ORDER, "snapshot_date", "coin_id", "price_usd", *added_columns
    )
    return prices_df.withColumn("tags", F.array_join("tags", ",")).distinct()


def gold_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the latest date's gold rows to their raw source files, each marked as online, archived or missing."""
    extract = open_extract(spark, data_dir)
    lake = Lake.temporary(spark)
    governance.write_gold_lineage(
        lake,
        get_latest_date(extract.history()),
        extract.history(),
        extract.store_objects(),
    )
    return lake.gold_lineage.read().select(
        "table_name",
        "report_date",
        "coin_id",
        "symbol",
        "source_file",
        "row_count",
        "is_latest",
        "file_status",
    )


def catalog_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, null count, cardinality and range in the quote, price, revision and tick tables."""
    extract = open_extract(spark, data_dir)
    tables = {name: spark.read.parquet(extract.path(name)) for name in DESCRIBED_TABLES}
    stats_df = governance.write_column_stats(Lake.temporary(spark), tables)
    return stats_df.select("table_name", *stats_df.columns[:-1])


def _summarize_layers(lake: Lake) -> DataFrame:
    layer_dfs = {
        "bronze": records.filter_dated_files(
            lake.raw.read_dates(lake.raw.dates())
        ).withColumnRenamed("body", "content"),
        "silver": lake.prices.read().withColumnRenamed("coin_id", "content"),
    }
    checksum = F.sum(F.coalesce(F.crc32("content"), F.lit(0))).alias("checksum")
    return (
        stack(layer_dfs, "layer")
        .groupBy("layer", "snapshot_date")
        .agg(F.count("*").alias("item_count"), checksum)
    )
