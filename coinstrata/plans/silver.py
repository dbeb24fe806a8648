"""Jobs that load raw files into the silver prices table.

The ``files`` argument is a DataFrame with one row per raw file, from ``lake.raw`` or from an extract.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coinstrata.errors import NoDataError
from coinstrata.operators import cleaning, records
from coinstrata.operators.calendar import (
    get_dates_between,
    get_distinct_dates,
    filter_by_date_range,
)
from coinstrata.operators.history import nullify_non_finite
from coinstrata.operators.layout import repartition_small_scan
from coinstrata.plans.running import compute_running_summary
from coinstrata.sources.lake import Lake
from coinstrata.sources.scratch import materialize, materialized

log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    """Accepted, rejected and written counts for a load. ``dates`` lists the dates of the input files."""

    dates: list[date]
    files_rejected: int
    records_accepted: int
    records_rejected: int
    rows_written: int = 0

    @property
    def records_read(self) -> int:
        return self.records_accepted + self.records_rejected


def read_history(
    lake: Lake,
    history: DataFrame | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return silver rows between ``start`` and ``end``, from ``history`` if given and otherwise from the lake."""
    return (
        lake.prices.read_between(start, end)
        if history is None
        else filter_by_date_range(history, start, end)
    )


def import_history(lake: Lake, history: DataFrame) -> int:
    """Import external silver rows, overwriting their date partitions, and return the row count."""
    return lake.prices.replace(history)


def append_day(
    lake: Lake, run_date: date, run_time: datetime | None = None
) -> LoadReport:
    """Append all raw records for a date, typed but not cleaned. Unreadable files are quarantined.

    Every load is retained, so a rerun appends the records again. Use ``load_day`` to overwrite instead.
    """
    with screened(
        lake, lake.raw.read_dates([run_date]), records.RECORD_REJECT_REASONS
    ) as (accepted, report):
        if not report.records_accepted:
            raise NoDataError(f"No raw records for {run_date}")
        report.rows_written = lake.prices.append(_with_processed_at(accepted, run_time))
    return report


def load_day(
    lake: Lake,
    run_date: date,
    run_time: datetime | None = None,
    fill_missing: bool = True,
    history: DataFrame | None = None,
) -> LoadReport:
    """Overwrite a date's silver partition with the latest valid raw record per coin, quarantining invalid records.

    With ``fill_missing``, missing prices are set to 0 and missing volumes are forward-filled per coin from
    this date's records or from earlier dates in ``history``, which defaults to the lake's silver table.
    """
    with screened(lake, lake.raw.read_dates([run_date])) as (accepted, report):
        if not report.records_accepted:
            raise NoDataError(f"No valid raw records for {run_date}")
        accepted = _with_processed_at(accepted, run_time).select(*lake.prices.columns)
        snapshot = cleaning.get_latest_observations(accepted)
        if fill_missing:
            previous_volumes = _read_previous_volumes(
                lake, history, run_date - timedelta(days=1)
            )
            snapshot = cleaning.fill_missing_in_snapshot(
                snapshot,
                previous_volumes.unionByName(accepted, allowMissingColumns=True),
            )
        report.rows_written = lake.prices.replace(snapshot)
    return report


def backfill(
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    files: DataFrame | None = None,
) -> LoadReport:
    """Load all dates in the range that have raw files but no silver rows, in one pass. Nulls are not filled."""
    lake.prices.recover()
    raw_dates = get_dates_between(
        lake.raw.dates() if files is None else records.get_file_dates(files), start, end
    )
    missing_dates = sorted(set(raw_dates) - set(_get_loaded_dates(lake, raw_dates)))
    files = (
        lake.raw.read_dates(missing_dates)
        if files is None
        else _filter_files_by_dates(files, missing_dates)
    )
    with screened(lake, files) as (accepted, report):
        report.rows_written = lake.prices.replace(
            cleaning.get_latest_observations(_with_processed_at(accepted, None))
        )
    return report


def merge_late_files(lake: Lake, files: DataFrame) -> tuple[DataFrame, LoadReport]:
    """Upsert late-arriving files into already loaded dates, keeping the latest observation per coin.

    Return the rows for those dates, each with its ``outcome``, and the load report. Late rows use their
    file's landing time as ``processed_at``, which makes the merge idempotent.
    """
    lake.prices.recover()
    late_files = _filter_files_by_dates(
        files, _get_loaded_dates(lake, records.get_file_dates(files))
    )
    with screened(lake, late_files, records.NUMERIC_REJECT_REASONS) as (
        accepted,
        report,
    ):
        late_records = accepted.withColumnRenamed("landed_at", "processed_at")
        merged = materialize(
            cleaning.merge_observations(
                lake.prices.read_dates(report.dates), late_records
            )
        )
        report.rows_written = lake.prices.rewrite(report.dates, lambda _: merged)
    return merged, report


def append_new_records(lake: Lake, files: DataFrame) -> LoadReport:
    """Append valid records that are not already in silver, regardless of date."""
    with screened(
        lake, repartition_small_scan(records.filter_dated_files(files), "path")
    ) as (accepted, report):
        accepted = nullify_non_finite(_with_processed_at(accepted, None))
        report.rows_written = lake.prices.append_new(
            accepted, ["source_file", "record_no"], report.dates
        )
    return report


def append_with_fields(
    lake: Lake, fields: Sequence[records.AddedField], files: DataFrame | None = None
) -> LoadReport:
    """Add ``fields`` to the silver schema and append all records from raw files that are not yet loaded.

    Existing files are not rewritten, and later loads also populate the new columns. ``processed_at`` is set to the
    file's landing time. Unreadable files are quarantined and counted in the report. Reruns are idempotent.
    """
    lake.prices.widen(fields)
    files = lake.raw.read_dates(lake.raw.dates()) if files is None else files
    loaded_paths = (
        lake.prices.read().select(F.col("source_file").alias("path")).distinct()
    )
    new_files = records.filter_dated_files(files).join(
        loaded_paths, "path", "left_anti"
    )
    with screened(lake, new_files, records.RECORD_REJECT_REASONS) as (accepted, report):
        report.rows_written = lake.prices.append(
            accepted.withColumnRenamed("landed_at", "processed_at")
        )
    return report


def validate_files(lake: Lake, files: DataFrame) -> LoadReport:
    """Quarantine invalid files and records without loading anything into silver."""
    with screened(lake, files) as (_, report):
        return report


@contextmanager
def screened(
    lake: Lake, files: DataFrame, tolerated: Collection[str] = ()
) -> Iterator[tuple[DataFrame, LoadReport]]:
    """Parse files once, quarantine rejects, and yield the accepted records and a report for the caller to complete."""
    lake.prices.recover()
    is_rejected = F.col("reason").isNotNull()
    is_file_reject = F.col("record_no") == 0
    load_metrics = Observation()
    parsed = records.validate(files, tolerated, lake.prices.added_fields()).observe(
        load_metrics,
        F.sort_array(F.collect_set("file_date")).alias("dates"),
        F.count_if(is_file_reject).alias("files_rejected"),
        F.count_if(~is_rejected).alias("records_accepted"),
        F.count_if(is_rejected & ~is_file_reject).alias("records_rejected"),
    )
    with materialized(parsed, lake.spark) as validated:
        report = LoadReport(**load_metrics.get)
        if report.files_rejected or report.records_rejected:
            lake.rejected_records.append_new(
                records.filter_rejected(validated), ["path", "record_no"], report.dates
            )
        yield records.filter_accepted(validated), report
    log.info("%s", report)


def _read_previous_volumes(
    lake: Lake, history: DataFrame | None, end: date
) -> DataFrame:
    """Return rows for forward-filling volumes, from ``history`` or else a running summary with one row per coin."""
    if history is not None:
        return filter_by_date_range(history, None, end)
    return compute_running_summary(
        lake.prices,
        lake.last_volumes,
        end,
        cleaning.last_volumes,
        cleaning.last_volumes,
    )


def _get_loaded_dates(lake: Lake, dates: list[date]) -> list[date]:
    """Return the subset of ``dates`` that have silver rows. A partition directory may exist but contain no rows."""
    return get_distinct_dates(lake.prices.read_dates(dates))


def _filter_files_by_dates(files: DataFrame, dates: list[date]) -> DataFrame:
    return records.filter_dated_files(files).filter(F.col("snapshot_date").isin(dates))


def _with_processed_at(rows: DataFrame, run_time: datetime | None) -> DataFrame:
    return rows.withColumn("processed_at", F.lit(run_time or datetime.now(UTC)))
