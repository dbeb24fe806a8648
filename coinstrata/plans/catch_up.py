"""Catch-up job that brings the lake up to date after an outage by processing the backlog for all dates."""

import json
import logging
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.errors import NoDataError
from coinstrata.operators import records, versions
from coinstrata.operators.calendar import get_distinct_dates
from coinstrata.plans import corrections, gold, silver
from coinstrata.plans.corrected import CorrectedHistory
from coinstrata.sources.lake import Lake
from coinstrata.sources.scratch import materialized
from coinstrata.sources.tables import compute_cumulative_fingerprints

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatchUpReport:
    """Dates changed in the daily table, dates republished to gold, and the load report for the raw files."""

    merged: list[date]
    published: list[date]
    files: silver.LoadReport


def catch_up(
    lake: Lake, revisions: DataFrame, files: DataFrame | None = None
) -> CatchUpReport:
    """Merge all loads, raw files and revisions into the daily table, then rebuild and register stale gold partitions.

    The latest version per coin and date is kept; raw records are versioned by their file's landing time. Unreadable
    files, and records and revisions with a missing key, are quarantined. Only changed dates are written, so a second
    run writes none, and a rerun after an interruption completes the remaining work.
    """
    files = (
        lake.raw.read_dates(lake.raw.dates())
        if files is None
        else records.filter_dated_files(files)
    )
    corrections.quarantine_missing_keys(lake, revisions)
    with silver.screened(lake, files, records.NUMERIC_REJECT_REASONS) as (
        valid_records,
        report,
    ):
        changes = versions.from_raw_records(valid_records).unionByName(
            versions.from_revisions(revisions)
        )
        merged = CorrectedHistory(lake).merge_loads(
            lambda loads: _merge_new_versions(lake, loads.unionByName(changes))
        )
    published = _rebuild_stale_partitions(lake)
    if lake.coin_trends.dates():
        lake.catalog.repair()
    log.info("Merged %d dates and published %d", len(merged), len(published))
    return CatchUpReport(merged, published, report)


def _merge_new_versions(lake: Lake, changes: DataFrame) -> list[date]:
    if not lake.daily_prices.dates():
        # On the initial load every record is an insert, so there is no need to materialize to find changed dates.
        return lake.daily_prices.merge(changes, versions.upsert_noting_news)
    with materialized(
        versions.upsert_noting_news(lake.daily_prices.read(), changes), lake.spark
    ) as latest:
        changed_dates = get_distinct_dates(latest.filter("is_news"))
        if changed_dates:
            lake.daily_prices.rewrite(
                changed_dates,
                lambda _: latest.filter(F.col("snapshot_date").isin(changed_dates)),
            )
    return changed_dates


def _rebuild_stale_partitions(lake: Lake) -> list[date]:
    """Rebuild gold from the first to the last date whose source or partitions changed since the previous catch-up."""
    fingerprints = compute_cumulative_fingerprints(CorrectedHistory(lake).digests())

    def get_state() -> dict[str, list[str]]:
        stored = {name: set(table.dates()) for name, table in lake.gold.items()}
        return {
            str(day): [
                fingerprints[day],
                *(name for name in stored if day in stored[name]),
            ]
            for day in fingerprints
        }

    saved_state = json.loads(lake.caught_up.note() or "{}")
    current_state = get_state()
    stale_dates = [
        day
        for day in fingerprints
        if saved_state.get(str(day)) != current_state[str(day)]
    ]
    if stale_dates:
        # A date with only null coin IDs has nothing to publish.
        with suppress(NoDataError):
            gold.backfill(lake, stale_dates[0], stale_dates[-1])
        with lake.caught_up.new_version(note=json.dumps(get_state())):
            log.info("Gold is up to date through %s", stale_dates[-1])
    return stale_dates
