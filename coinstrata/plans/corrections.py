"""Jobs that maintain the corrected daily table and its version log."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.times import utc_date
from coinstrata.operators import versions
from coinstrata.operators.calendar import get_distinct_dates
from coinstrata.plans import gold
from coinstrata.sources.lake import Lake

log = logging.getLogger(__name__)


def apply_revisions(lake: Lake, revisions: DataFrame) -> DataFrame:
    """Apply revisions to the version log, the daily table and both top-N tables; return the restated leaders.

    Loads for the affected dates are upserted first. Otherwise, the rankings for a date not yet in the
    daily table would include only its revised coins.
    """
    append_versions(lake, versions.from_revisions(revisions))
    upsert_loads(lake, lake.prices.read_dates(get_distinct_dates(revisions)))
    corrected = lake.daily_prices.read_dates(upsert_revisions(lake, revisions))
    gold.restate_liquidity(lake, corrected)
    return gold.restate_leaders(lake, corrected)


def upsert_loads(lake: Lake, history: DataFrame) -> list[date]:
    """Upsert silver rows into the daily table without overwriting newer revisions; return the affected dates."""
    return lake.daily_prices.merge(versions.from_loads(history), versions.upsert)


def upsert_revisions(lake: Lake, revisions: DataFrame) -> list[date]:
    """Upsert revisions into the daily table, rewriting only the affected partitions, and return their dates.

    The latest version of each record is kept, so stale and duplicate revisions have no effect. Revisions
    with a null coin ID or date are quarantined.
    """
    quarantine_missing_keys(lake, revisions)
    return lake.daily_prices.merge(versions.from_revisions(revisions), versions.upsert)


def quarantine_missing_keys(lake: Lake, revisions: DataFrame) -> None:
    """Quarantine revisions with a null coin ID or date, skipping duplicates."""
    rejected = (
        revisions.filter(~versions.has_key())
        .distinct()
        .withColumns(
            {"reason": F.lit("missing_key"), "revised_date": utc_date("revised_at")}
        )
    )
    if revised_dates := get_distinct_dates(rejected, "revised_date"):
        count = lake.rejected_revisions.append_new(
            rejected, ["revision_id"], revised_dates
        )
        log.info("Quarantined %d revisions without a key", count)


def append_versions(lake: Lake, new_versions: DataFrame) -> int:
    """Write versions to the append-only log. Duplicate versions do not affect query results."""
    return lake.price_versions.append(
        new_versions.withColumn("version_date", utc_date("version_at"))
    )


def read_as_of(lake: Lake, timestamp: datetime) -> DataFrame:
    """Reconstruct the daily table as of ``timestamp``, pruning later partitions of the version log."""
    eligible = lake.price_versions.read().filter(
        F.col("version_date") <= timestamp.astimezone(UTC).date()
    )
    return versions.as_of(eligible, timestamp)


def read_changes_since(lake: Lake, since: datetime) -> DataFrame:
    """Return the inserts and updates needed by a consumer that last read the daily table at ``since``."""
    return versions.get_changes_since(lake.price_versions.read(), since)
