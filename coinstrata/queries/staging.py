"""Helpers that stage an extract's tables, unchanged, in the temporary lake where a query runs its job."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.paths import raw_file_date
from coinstrata.operators import records
from coinstrata.operators.calendar import get_latest_date
from coinstrata.plans import silver
from coinstrata.sources.lake import Lake


def create_lake_with_history(history: DataFrame) -> Lake:
    """Create a temporary lake and import the history into its silver table."""
    lake = Lake.temporary(history.sparkSession)
    silver.import_history(lake, history)
    return lake


def create_lake_for_files(history: DataFrame, files_df: DataFrame) -> Lake:
    """Create a temporary lake with only the history partitions that have raw files.

    Loading those files does not touch any other partition.
    """
    return create_lake_with_history(
        history.filter(F.col("snapshot_date").isin(records.get_file_dates(files_df)))
    )


def land_latest_files(lake: Lake, files_df: DataFrame) -> date:
    """Write the latest date's raw files to the lake as physical files, and return that date."""
    run_date = get_latest_date(files_df, raw_file_date("path"))
    lake.raw.write(files_df.filter(raw_file_date("path") == run_date))
    return run_date
