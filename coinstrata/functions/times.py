"""UTC calendar arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstrata.functions import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def time_bucket(timestamp: ColumnOrName, width: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``width`` microseconds that contains the timestamp."""
    micros = F.unix_micros(timestamp)
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def is_on_utc_date(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a timestamp falls on a UTC date, using a range filter that supports predicate pushdown."""
    midnight = datetime.combine(day, time.min, UTC)
    return (as_column(timestamp) >= midnight) & (
        as_column(timestamp) < midnight + timedelta(days=1)
    )


def format_utc_time(timestamp: ColumnOrName) -> Column:
    """Format the UTC time of day as ``HHMMSS``."""
    units = ((HOUR, 24), (MINUTE, 60), (SECOND, 60))
    time_parts = [
        F.pmod(time_bucket(timestamp, width), F.lit(modulus))
        for width, modulus in units
    ]
    return F.format_string("%02d%02d%02d", *time_parts)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
