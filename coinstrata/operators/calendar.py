"""Date helpers. Table size is driven by coins and ticks, so the list of distinct dates is always small."""

import operator
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from coinstrata.errors import NoDataError
from coinstrata.functions import ColumnOrName
from coinstrata.functions.times import from_micros
from coinstrata.sources.scratch import create_local_df

DATE_PARTS = ("year", "month", "day")


def get_distinct_dates(
    df: DataFrame, column: ColumnOrName = "snapshot_date"
) -> list[date]:
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def get_latest_date(df: DataFrame, column: ColumnOrName = "snapshot_date") -> date:
    latest = df.agg(F.max(column)).first()[0]
    if latest is None:
        raise NoDataError("There is no dated row")
    return latest


def get_latest_timestamp(df: DataFrame, column: ColumnOrName) -> datetime:
    """Return the latest timestamp in a column as a timezone-aware datetime."""
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    if micros is None:
        raise NoDataError("There is no timed row")
    return from_micros(micros)


def get_dates_between(
    dates: Iterable[date], start: date | None, end: date | None
) -> list[date]:
    """Return the dates between ``start`` and ``end``. Both bounds are inclusive and optional."""
    return [day for day in dates if (start or date.min) <= day <= (end or date.max)]


def filter_by_date_range(
    df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to snapshot dates between ``start`` and ``end``. Both bounds are inclusive and optional.

    If the ``DATE_PARTS`` columns the date was derived from are still present, they are also filtered to enable
    predicate pushdown, then dropped.
    """
    year, month, day = map(F.col, DATE_PARTS)
    for bound, compare in ((start, operator.gt), (end, operator.lt)):
        if bound and set(DATE_PARTS) <= set(df.columns):
            day_filter = compare(day, bound.day) | (day == bound.day)
            month_filter = compare(month, bound.month) | (
                (month == bound.month) & day_filter
            )
            df = df.filter(
                compare(year, bound.year) | ((year == bound.year) & month_filter)
            )
    if start:
        df = df.filter(F.col("snapshot_date") >= start)
    if end:
        df = df.filter(F.col("snapshot_date") <= end)
    return df.drop(*DATE_PARTS)


def build_date_index(
    spark: SparkSession, dates: Sequence[date], column: str = "snapshot_date"
) -> DataFrame:
    """Build a broadcast lookup table mapping sorted dates to their zero-based index, ``date_no``."""
    return F.broadcast(
        create_local_df(spark, list(enumerate(dates)), f"date_no int, {column} date")
    )


def date_at(dates: Sequence[date], date_no: ColumnOrName) -> Column:
    """Return the date for an index from ``build_date_index``, or null if it is out of range."""
    date_strings = F.split(F.lit(" ".join(day.isoformat() for day in dates)), " ")
    return F.get(date_strings.try_cast("array<date>"), date_no)


def global_date_window(column: ColumnOrName) -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use only when the number of rows per date is bounded."""
    return Window.orderBy(F.unix_date(column))
