"""The daily pipeline from feed to SQL: ingest, silver, the three gold tables and catalog repair."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from coinstrata.errors import NoDataError, QualityError, StageError
from coinstrata.plans import bronze, gold, monitoring, silver
from coinstrata.schemas import GOLD_TABLES
from coinstrata.sources.lake import Lake
from coinstrata.sources.storage import Folder

log = logging.getLogger(__name__)

# The catalog stage runs last, so readers see a new date only after all three gold tables have been written.
STAGES = ("ingest", "silver", *GOLD_TABLES, "catalog")
SUCCEEDED = "succeeded"
FAILED = "failed"
EMPTY = "empty"


@dataclass(frozen=True)
class StageResult:
    """Result of one stage attempt. ``rows`` counts rows written, or partitions added for the catalog stage."""

    stage: str
    status: str
    attempt: int
    rows: int | None = None
    error: str | None = None


class RunJournal:
    """Log of all stage attempts for a run date, persisted in the lake as one small JSON file per attempt."""

    def __init__(self, lake: Lake, run_date: date):
        self._folder = Folder(
            lake.spark, lake.path(f"runs/run_date={run_date.isoformat()}")
        )

    def attempts(self) -> list[StageResult]:
        return [
            StageResult(**json.loads(self._folder.read_text(name)))
            for name in self._folder.glob("*.json")
        ]

    def record(self, result: StageResult) -> None:
        self._folder.create_text(
            f"{len(self._folder.glob('*.json')):06d}.json", json.dumps(asdict(result))
        )

    def unfinished_run(self) -> list[StageResult]:
        """Return the completed stages that a resumed run can skip, or an empty list if the latest run finished."""
        completed: list[StageResult] = []
        for result in self.attempts():
            # Rerunning a stage invalidates its previous result and those of all downstream stages.
            del completed[STAGES.index(result.stage) :]
            if result.status == SUCCEEDED:
                completed.append(result)
            elif result.status == EMPTY:
                # A stage with no data needs new input, so restart from ingest.
                completed.clear()
        return [] if len(completed) == len(STAGES) else completed


def run_daily(
    lake: Lake,
    quotes: DataFrame,
    run_date: date,
    *,
    pages: int | None = 1,
    fill_missing: bool = False,
    check_quality: bool = False,
    resume: bool = True,
    stop_after: str = STAGES[-1],
    retries: int = 1,
    retry_delay_seconds: float = 0.0,
) -> list[StageResult]:
    """Run the stages in order, through ``stop_after``, and return the result of each.

    An interrupted run resumes at its first incomplete stage; a completed run restarts from the beginning
    and picks up any newer polls for the date. Every stage overwrites its own output, so reruns create no
    duplicates. A failed stage is retried with exponential backoff. If it exhausts its retries or has no
    data, the run raises ``StageError``.

    ``pages`` is passed to ingest and ``fill_missing`` to the silver load. With ``check_quality``, a significant
    quality regression against previous loads fails the run immediately, before gold is published.
    """

    def load_silver() -> int:
        report = silver.load_day(lake, run_date, fill_missing=fill_missing)
        if check_quality:
            monitoring.check_quality(lake, run_date)
        return report.rows_written

    actions: dict[str, Callable[[], int]] = {
        "ingest": lambda: bronze.ingest(lake, quotes, run_date, pages=pages),
        "silver": load_silver,
        **{
            table: partial(_publish_table, lake, run_date, table)
            for table in GOLD_TABLES
        },
        "catalog": lambda: sum(map(len, lake.catalog.repair().values())),
    }
    journal = RunJournal(lake, run_date)
    results = journal.unfinished_run() if resume else []
    for stage in STAGES[len(results) : STAGES.index(stop_after) + 1]:
        results.append(
            _run_stage(stage, actions[stage], journal, retries, retry_delay_seconds)
        )
    return results


def _publish_table(lake: Lake, run_date: date, table: str) -> int:
    return gold.publish_day(lake, run_date, [table])[table]


def _run_stage(
    stage: str,
    action: Callable[[], int],
    journal: RunJournal,
    retries: int,
    delay_seconds: float,
) -> StageResult:
    attempt = 1
    while True:
        try:
            result = StageResult(stage, SUCCEEDED, attempt, rows=action())
        except Exception as error:
            status = EMPTY if isinstance(error, NoDataError) else FAILED
            journal.record(StageResult(stage, status, attempt, error=str(error)))
            if isinstance(error, NoDataError | QualityError) or attempt > retries:
                raise StageError(f"Stage {stage} stopped the run: {error}") from error
            log.warning(
                "Stage %s failed on attempt %d and is retried: %s",
                stage,
                attempt,
                error,
            )
            time.sleep(delay_seconds * 2 ** (attempt - 1))
            attempt += 1
        else:
            journal.record(result)
            log.info("%s", result)
            return result
