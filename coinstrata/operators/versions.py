"""Versioning of daily coin records from loads, revisions and ticks.

The versions of a record are totally ordered. Selecting the latest is associative and idempotent, so
merges produce the same table regardless of ordering, batching or replays.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.times import utc_date
from coinstrata.operators.history import DAILY_KEY
from coinstrata.operators.joins import salted_join
from coinstrata.operators.selection import latest_per_key
from coinstrata.schemas import RECORD_COLUMNS
from coinstrata.sources.scratch import materialize

LOAD = "load"
RAW_FILE = "raw_file"
REVISION = "revision"
TICK = "tick"
# Origin breaks timestamp ties. The origins above are in ascending precedence, which is also alphabetical order.
VERSION_ORDER = ("version_at", "origin", "source_file", "sequence_no")
_VERSION_COLUMNS = (*RECORD_COLUMNS, *VERSION_ORDER)


def has_key() -> Column:
    return F.col("coin_id").isNotNull() & F.col("snapshot_date").isNotNull()


def from_loads(history: DataFrame) -> DataFrame:
    return _to_versions(history, LOAD, "processed_at", "record_no")


def from_raw_records(records: DataFrame) -> DataFrame:
    return _to_versions(records, RAW_FILE, "landed_at", "record_no")


def from_revisions(revisions: DataFrame) -> DataFrame:
    df = revisions.withColumn("source_file", F.lit(None).cast("string"))
    return _to_versions(df, REVISION, "revised_at", "revision_id")


def from_ticks(ticks: DataFrame) -> DataFrame:
    null_string = F.lit(None).cast("string")
    df = ticks.withColumns(
        {
            "snapshot_date": utc_date("quoted_at"),
            "name": null_string,
            "source_file": null_string,
        }
    )
    return _to_versions(df, TICK, "quoted_at", "tick_id")


def newest(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record. ``was_loaded`` is true if any of its versions came from a load."""
    return latest_per_key(
        versions,
        DAILY_KEY,
        VERSION_ORDER,
        _VERSION_COLUMNS,
        was_loaded=F.bool_or("was_loaded"),
    )


def upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return newest(stored.unionByName(changes))


def upsert_noting_news(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` and set ``is_news`` on records whose latest version was not already stored."""
    combined = stored.withColumn("is_news", F.lit(False)).unionByName(
        changes.withColumn("is_news", F.lit(True))
    )
    order = [*VERSION_ORDER, ~F.col("is_news")]
    return latest_per_key(
        combined,
        DAILY_KEY,
        order,
        [*_VERSION_COLUMNS, "is_news"],
        was_loaded=F.bool_or("was_loaded"),
    )


def to_history(versions: DataFrame) -> DataFrame:
    """Convert versions to the silver schema. ``source_file`` and ``record_no`` are null for non-file sources."""
    record_no = (
        F.when(F.col("source_file").isNotNull(), F.col("sequence_no"))
        .cast("int")
        .alias("record_no")
    )
    processed_at = F.col("version_at").alias("processed_at")
    return versions.select(
        *DAILY_KEY, *RECORD_COLUMNS, processed_at, "source_file", record_no
    )


def outcome() -> Column:
    """Classify a record from ``newest`` as kept, updated or inserted, relative to the loads alone."""
    return (
        F.when(F.col("origin") == LOAD, "kept")
        .when(F.col("was_loaded"), "updated")
        .otherwise("inserted")
    )


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the latest version of each record as of ``timestamp``."""
    eligible = versions.filter(F.col("version_at") <= timestamp)
    return latest_per_key(
        eligible, DAILY_KEY, VERSION_ORDER, [*RECORD_COLUMNS, "version_at", "origin"]
    )


def get_changes_since(versions: DataFrame, since: datetime) -> DataFrame:
    """Return records inserted or updated after ``since``. Old and new values come from a single aggregation."""
    record = F.struct(*RECORD_COLUMNS, "version_at")
    order = F.struct(*VERSION_ORDER)
    version_pairs = versions.groupBy(*DAILY_KEY).agg(
        F.max_by(record, F.when(F.col("version_at") <= since, order)).alias("old"),
        F.max_by(record, order).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in RECORD_COLUMNS
    ]
    return version_pairs.select(
        *DAILY_KEY,
        F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
        F.when(old.isNotNull(), F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        old["price_usd"].alias("old_price_usd"),
        new["price_usd"].alias("new_price_usd"),
        new["version_at"].alias("changed_at"),
    ).filter(~F.col("changed_columns").eqNullSafe(""))


def summarise_revision_outcomes(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count revisions and their deliveries by revision date and upsert outcome.

    A revision is ``missing_key``, ``superseded`` by a later revision of the same record, or the latest for its record.
    The latest is ``stale`` if it predates the loaded row, ``inserted`` if there is no such row, else ``updated``.
    """
    deduplicated = materialize(
        revisions.groupBy("revision_id", *DAILY_KEY, "revised_at").agg(
            F.count("*").alias("deliveries")
        )
    )
    valid = deduplicated.filter(has_key())
    loads = history.groupBy(*DAILY_KEY).agg(F.max("processed_at").alias("loaded_at"))
    latest = (
        latest_per_key(valid, DAILY_KEY, ["revised_at", "revision_id"], ["revision_id"])
        .withColumnRenamed("revision_id", "last_revision_id")
        .join(loads, list(DAILY_KEY), "left")
    )
    joined = salted_join(valid, latest, DAILY_KEY).unionByName(
        deduplicated.filter(~has_key()), allowMissingColumns=True
    )
    revision_outcome = (
        F.when(~has_key(), "missing_key")
        .when(F.col("revision_id") != F.col("last_revision_id"), "superseded")
        .when(F.col("loaded_at").isNull(), "inserted")
        .when(F.col("revised_at") < F.col("loaded_at"), "stale")
        .otherwise("updated")
    )
    return joined.groupBy(
        utc_date("revised_at").alias("revised_date"), revision_outcome.alias("outcome")
    ).agg(
        F.count("*").alias("revision_count"),
        F.sum("deliveries").alias("delivery_count"),
    )


def _to_versions(
    df: DataFrame, origin: str, time_column: str, sequence_column: str
) -> DataFrame:
    return df.filter(has_key()).select(
        *DAILY_KEY,
        *RECORD_COLUMNS,
        F.col(time_column).alias("version_at"),
        F.lit(origin).alias("origin"),
        "source_file",
        F.col(sequence_column).cast("long").alias("sequence_no"),
        F.lit(origin == LOAD).alias("was_loaded"),
    )
