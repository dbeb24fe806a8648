"""The price history that feeds gold: silver loads, overridden by any newer versions in the daily table."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.operators import versions
from coinstrata.sources.lake import Lake


class CorrectedHistory:
    """Price history with only the latest version per coin for dates in the daily table. Other dates are as loaded.

    A daily table partition can be labelled with the digest of the loads merged into it. While that label still
    matches, the partition already contains the latest versions and is read without a shuffle.
    """

    def __init__(self, lake: Lake):
        self._loads = lake.prices
        self._daily = lake.daily_prices

    def digests(self, end: date | None = None) -> dict[date, str]:
        load_digests = self._loads.digests(end)
        daily_digests = self._daily.digests(end)
        return {
            day: load_digests.get(day, "") + daily_digests.get(day, "")
            for day in load_digests | daily_digests
        }

    def is_daily(self, end: date | None = None) -> bool:
        """Return whether the daily table covers all loaded dates up to ``end``, ensuring one row per coin and date."""
        return set(self._loads.dates(end=end)) <= set(self._daily.dates(end=end))

    def read_between(self, start: date | None, end: date | None) -> DataFrame:
        loads = self._loads.read_between(start, end)
        corrected_dates = set(self._daily.dates(start, end))
        if not corrected_dates:
            return loads
        current_dates = self._current_dates(corrected_dates)
        latest = self._daily.read_dates(current_dates)
        if unverified_dates := corrected_dates - current_dates:
            # Read loads from their source table, which may have been reloaded since the daily table was written.
            changes = self._daily.read_dates(unverified_dates).filter(
                F.col("origin") != versions.LOAD
            )
            load_versions = versions.from_loads(
                loads.filter(F.col("snapshot_date").isin(unverified_dates))
            )
            latest = latest.unionByName(versions.upsert(load_versions, changes))
        uncorrected = loads.filter(~F.col("snapshot_date").isin(corrected_dates))
        return uncorrected.unionByName(
            versions.to_history(latest), allowMissingColumns=True
        )

    def merge_loads(self, merge: Callable[[DataFrame], list[date]]) -> list[date]:
        """Upsert all loads into the daily table using ``merge``; label and return the dates it reports as written."""
        stored_dates = set(self._daily.dates())
        # These partitions may contain rows from a load that has since been replaced, and upserts never delete rows.
        unverified_dates = stored_dates - self._current_dates(stored_dates)
        digests = self._loads.digests()
        written_dates = merge(versions.from_loads(self._loads.read()))
        for day in set(written_dates) - unverified_dates:
            self._daily.label(day, digests.get(day, ""))
        return written_dates

    def _current_dates(self, dates: set[date]) -> set[date]:
        """Return the subset of ``dates`` whose daily table label matches the current load digest."""
        labels = {
            day: self._daily.label_of(day)
            for day in dates - self._daily.unsettled_dates()
        }
        labelled_dates = [day for day, label in labels.items() if label is not None]
        digests = self._loads.digests(max(labelled_dates)) if labelled_dates else {}
        return {day for day in labelled_dates if labels[day] == digests.get(day, "")}
