"""Verified replication of bronze and silver to a second lake root that any job can run against."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.errors import VerificationError
from coinstrata.functions.paths import (
    SILVER_PARTITION_PATTERN,
    extract_path_date,
    raw_file_date,
)
from coinstrata.operators.calendar import get_distinct_dates
from coinstrata.plans.maintenance import compute_checksums
from coinstrata.sources.files import copy_files, list_files
from coinstrata.sources.lake import Lake
from coinstrata.sources.prices import PricesTable
from coinstrata.sources.raw import format_date_folder
from coinstrata.sources.scratch import materialized

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransferStats:
    """Counts of a layer's source files and bytes that were copied, or skipped as already up to date."""

    files_copied: int
    bytes_copied: int
    files_skipped: int
    bytes_skipped: int


def replicate(source: Lake, replica: Lake) -> dict[str, TransferStats]:
    """Copy raw and silver files that are missing or stale in the replica, and return transfer stats per layer.

    Listing, comparison and copying run on executors, and the source is never modified. The job fails if a copy fails
    read-back verification. An interrupted run leaves no partial files, and a rerun copies only the remaining ones.
    """
    report = {
        "bronze": _replicate_raw(source, replica),
        "silver": _replicate_prices(source.prices, replica.prices),
    }
    log.info("Replicated %s to %s: %s", source.root, replica.root, report)
    return report


def _replicate_raw(source: Lake, replica: Lake) -> TransferStats:
    def list_raw_files(lake: Lake) -> DataFrame:
        listing = list_files(
            lake.spark,
            lake.raw.folder,
            [format_date_folder(day) for day in lake.raw.dates()],
        )
        return listing.filter(
            raw_file_date(F.concat(F.lit("raw/"), "path")).isNotNull()
        )

    needs_copy = _differs_in_size() | (F.col("modified_at") > F.col("copied_at"))
    with materialized(
        _join_listings(list_raw_files(source), list_raw_files(replica)), source.spark
    ) as files:
        _copy(source.raw.folder, replica.raw.folder, files.filter(needs_copy))
        return _compute_transfer_stats(files, needs_copy)


def _replicate_prices(source: PricesTable, replica: PricesTable) -> TransferStats:
    """Replicate silver's immutable data files, overwriting any partition with files no longer in the source."""
    replica.widen(source.added_fields())
    replica.recover()
    partition_date = extract_path_date("path", SILVER_PARTITION_PATTERN)
    with materialized(
        _join_listings(source.list_data_files(), replica.list_data_files()),
        source.spark,
    ) as files:
        diverged_dates = source.unsettled_dates().union(
            get_distinct_dates(
                files.filter(F.col("size_bytes").isNull()), partition_date
            )
        )
        needs_copy = _differs_in_size() & ~partition_date.isin(diverged_dates)
        _copy(source.path, replica.path, files.filter(needs_copy))
        return _compute_transfer_stats(
            files,
            needs_copy
            | partition_date.isin(
                _overwrite_date_partitions(source, replica, diverged_dates)
            ),
        )


def _overwrite_date_partitions(
    source: PricesTable, replica: PricesTable, dates: set[date]
) -> list[date]:
    """Overwrite the given replica partitions unless their label matches the source digest; return the dates written."""
    digests = source.digests() if dates else {}
    stale_dates = sorted(
        day for day in dates if replica.label_of(day) != digests.get(day, "")
    )

    def verify_checksums(staged: DataFrame) -> None:
        if compute_checksums(staged, source.columns, F.lit(1)) != compute_checksums(
            source.read_dates(stale_dates), source.columns, F.lit(1)
        ):
            raise VerificationError(
                f"The copied rows of {', '.join(map(str, stale_dates))} differ from their source"
            )

    if stale_dates:
        replica.rewrite(
            stale_dates, lambda _: source.read_dates(stale_dates), verify_checksums
        )
    for day in stale_dates:
        replica.label(day, digests.get(day, ""))
    return stale_dates


def _join_listings(source_files: DataFrame, replica_files: DataFrame) -> DataFrame:
    return source_files.join(
        replica_files.toDF("path", "copied_bytes", "copied_at"), "path", "full"
    )


def _differs_in_size() -> Column:
    return ~F.col("size_bytes").eqNullSafe(F.col("copied_bytes"))


def _copy(source_root: str, replica_root: str, files: DataFrame) -> None:
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    copy_files(
        source_root,
        replica_root,
        files.dropna(subset="size_bytes").repartition(num_partitions, "path"),
    )


def _compute_transfer_stats(files: DataFrame, was_copied: Column) -> TransferStats:
    agg_exprs = [
        expr
        for condition in (was_copied, ~was_copied)
        for expr in (
            F.count_if(condition),
            F.coalesce(F.sum(F.when(condition, F.col("size_bytes"))), F.lit(0)),
        )
    ]
    return TransferStats(*files.dropna(subset="size_bytes").agg(*agg_exprs).first())
