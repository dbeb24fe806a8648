"""Jobs that ingest and repack raw files."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coinstrata.errors import NoDataError
from coinstrata.functions.json_values import quote_float_literals
from coinstrata.functions.times import is_on_utc_date
from coinstrata.operators import polls, records
from coinstrata.operators.layout import rebalance_by_date
from coinstrata.sources.lake import Lake

log = logging.getLogger(__name__)

JSON_LINES_FOLDER = "raw_lines"


def ingest(
    lake: Lake,
    quotes: DataFrame,
    run_date: date | None = None,
    page_size: int = polls.PAGE_SIZE,
    pages: int | None = 1,
) -> int:
    """Write each poll's largest coins, unchanged, as one JSON array per page and return the record count.

    ``run_date`` restricts the job to that UTC date's polls, and ``pages=None`` ingests all pages.
    Files are named after their poll, so a rerun writes the same files and leaves the others untouched.
    """
    if run_date:
        quotes = quotes.filter(is_on_utc_date("polled_at", run_date))
    observation = Observation()
    files = polls.build_page_files(polls.paginate(quotes, page_size, pages))
    file_count = lake.raw.write(
        files.observe(observation, F.sum("record_count").alias("records"))
    )
    if not file_count:
        raise NoDataError(
            f"The feed has no quotes to land for {run_date or 'any date'}"
        )
    record_count = observation.get["records"]
    log.info("Landed %d records in %d files", record_count, file_count)
    return record_count


def repack_as_json_lines(lake: Lake, files: DataFrame) -> int:
    """Compact small JSON array files into large, splittable JSON Lines files, overwriting their date partitions.

    All record fields are preserved. Returns the number of files skipped as unreadable or empty.
    """
    observation = Observation()
    lines = rebalance_by_date(records.to_json_lines(files), "snapshot_date")
    (
        lines.observe(observation, F.count_if(F.col("line").isNull()).alias("skipped"))
        .dropna()
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .text(lake.path(JSON_LINES_FOLDER))
    )
    skipped_count = observation.get["skipped"]
    log.info(
        "Repacked raw files as JSON Lines; skipped %d unreadable or empty files",
        skipped_count,
    )
    return skipped_count


def read_json_lines(lake: Lake) -> DataFrame:
    """Read the repacked records with their source metadata, coin ID, field count and raw JSON."""
    schema = "source_file string, record_no int, record string, snapshot_date date"
    lines = lake.spark.read.schema(schema).json(lake.path(JSON_LINES_FOLDER))
    return lines.select(
        "source_file",
        "record_no",
        "snapshot_date",
        F.from_json(quote_float_literals("record", ["id"]), "id string")["id"].alias(
            "coin_id"
        ),
        F.size(F.array_distinct(F.json_object_keys("record"))).alias("field_count"),
        F.col("record").alias("record_json"),
    )
