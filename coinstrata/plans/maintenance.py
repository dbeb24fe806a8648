"""Compaction and deduplication jobs for the silver layer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.errors import VerificationError
from coinstrata.operators import cleaning
from coinstrata.operators.layout import TARGET_FILE_BYTES
from coinstrata.sources.lake import Lake


def compact_prices(
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> dict[date, int]:
    """Compact silver partitions and remove exact duplicates; return the original row count per date.

    Before any old file is deleted, the staged rows, weighted by their occurrence counts, must match
    the original row count and checksum for every date.
    """
    table = lake.prices
    table.recover()
    dates = table.dates(start, end)
    before = compute_checksums(table.read_dates(dates), table.columns, F.lit(1))

    def verify_checksums(staged: DataFrame) -> None:
        after = compute_checksums(staged, table.columns, F.col("copies"))
        if mismatched_dates := sorted(
            day for day in before | after if before.get(day) != after.get(day)
        ):
            raise VerificationError(
                f"Compaction would change the rows of {', '.join(map(str, mismatched_dates))}"
            )

    table.rewrite(dates, cleaning.collapse_repeats, verify_checksums, target_file_bytes)
    return {day: row_count for day, (row_count, _) in before.items()}


def write_daily_latest(lake: Lake, history: DataFrame) -> int:
    """Write ``history`` deduplicated to one row per coin and date; return the row count."""
    return lake.daily_latest.replace(cleaning.dedupe_by_date(history))


def compute_checksums(
    df: DataFrame, columns: list[str], weight: Column
) -> dict[date, tuple[int, int]]:
    """Return the row count and an order-independent checksum per date, counting each row ``weight`` times."""
    checksum = F.sum(F.hash(*columns).cast("long") * weight.cast("decimal(18,0)"))
    totals = df.groupBy("snapshot_date").agg(F.sum(weight), checksum).collect()
    return {day: (row_count, int(hash_sum)) for day, row_count, hash_sum in totals}
