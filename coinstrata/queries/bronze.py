"""Queries that ingest, paginate, validate and convert raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators import polls, records
from coinstrata.plans import bronze, silver
from coinstrata.sources.extract import open_extract
from coinstrata.sources.lake import Lake


def ingest_top_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each poll's top 100 coins by market cap as one dated JSON file, and read the records back."""
    return _ingest_and_read_back(spark, data_dir, pages=1)


def ingest_whole_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every page of each poll as a separate JSON file, and read the records back."""
    return _ingest_and_read_back(spark, data_dir, pages=None)


def ingest_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quote with its rank in the poll, page number and position within the page."""
    return polls.paginate(
        open_extract(spark, data_dir)
        .quotes()
        .select("quote_id", "polled_at", "id", "market_cap")
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each date's raw records to detect schema drift."""
    return records.profile_fields(open_extract(spark, data_dir).raw_files())


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all raw files and list every quarantined file and record with its rejection reason."""
    lake = Lake.temporary(spark)
    silver.validate_files(lake, open_extract(spark, data_dir).raw_files())
    return lake.rejected_records.read().select("path", "record_no", "reason", "coin_id")


def bronze_to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all raw files to JSON Lines partitioned by date, and read the records back."""
    lake = Lake.temporary(spark)
    bronze.repack_as_json_lines(lake, open_extract(spark, data_dir).raw_files())
    return bronze.read_json_lines(lake)


def _ingest_and_read_back(
    spark: SparkSession, data_dir: str, pages: int | None
) -> DataFrame:
    lake = Lake.temporary(spark)
    bronze.ingest(lake, open_extract(spark, data_dir).quotes(), pages=pages)
    field_to_column = records.TEXT_FIELDS | records.NUMERIC_FIELDS
    return records.parse_all_records(lake.raw.read_dates(lake.raw.dates())).select(
        F.col("source_file").alias("path"),
        "record_no",
        *(F.col(column).alias(field) for field, column in field_to_column.items()),
    )
