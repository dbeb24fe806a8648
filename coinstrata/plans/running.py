"""Incremental table summaries, checkpointed by date so that a daily job reads only the new partition."""

import logging
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.sources.tables import (
    DatePartitionedTable,
    Transform,
    compute_cumulative_fingerprints,
)

log = logging.getLogger(__name__)


class DatedSource(Protocol):
    def digests(self, end: date | None = None) -> dict[date, str]: ...

    def read_between(self, start: date | None, end: date | None) -> DataFrame: ...


def compute_running_summary(
    source: DatedSource,
    checkpoints: DatePartitionedTable,
    end: date,
    summarise: Transform,
    merge: Transform,
) -> DataFrame:
    """Incrementally summarise all source rows through ``end``. ``merge`` must combine summaries of disjoint rows.

    Each result is stored in ``checkpoints`` and labelled with the fingerprint of its source files, so later
    calls process only newer dates. A late load or rewrite invalidates the fingerprints from its date
    onwards, in which case processing resumes from the latest valid checkpoint.
    """
    fingerprints = compute_cumulative_fingerprints(source.digests(end))
    checkpoint_dates = [
        day for day in reversed(checkpoints.dates()) if day in fingerprints
    ]
    base_date = next(
        (
            day
            for day in checkpoint_dates
            if checkpoints.label_of(day) == fingerprints[day]
        ),
        None,
    )

    def read_checkpoint(day: date | None) -> DataFrame:
        return checkpoints.read_dates([day] if day else []).drop(
            checkpoints.date_column
        )

    # Refresh the latest checkpoint first if stale, so a valid one remains even if every date changes after its run.
    for target_date in [*checkpoint_dates[:1], max(fingerprints, default=None)]:
        if base_date != target_date:
            summary = summarise(
                source.read_between(
                    base_date + timedelta(days=1) if base_date else None, target_date
                )
            )
            if base_date:
                summary = merge(read_checkpoint(base_date).unionByName(summary))
            checkpoints.replace(
                summary.withColumn(checkpoints.date_column, F.lit(target_date)),
                [target_date],
            )
            checkpoints.label(target_date, fingerprints[target_date])
            log.info(
                "Brought %s from %s up to %s",
                checkpoints.path,
                base_date or "nothing",
                target_date,
            )
            base_date = target_date
    return read_checkpoint(base_date)
