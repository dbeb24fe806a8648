"""Expressions for building lake paths and extracting partition dates from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstrata.functions import ColumnOrName
from coinstrata.functions.times import utc_date, format_utc_time

# Date partition directories of the three layers. Each pattern captures year, month and day.
RAW_DATE_PATTERN = r"(\d{4})/(\d{2})/(\d{2})/"
SILVER_PARTITION_PATTERN = r"year=(\d{4})/month=(\d{2})/day=(\d{2})/"
GOLD_PARTITION_PATTERN = r"report_date=(\d{4})-(\d{2})-(\d{2})/"


def extract_path_date(path: ColumnOrName, pattern: str) -> Column:
    """Extract a date from the pattern's three capture groups; null if there is no match or the date is invalid."""
    parts = [F.regexp_extract(path, pattern, group) for group in (1, 2, 3)]
    return F.try_to_date(F.concat_ws("-", *parts))


def raw_file_date(path: ColumnOrName) -> Column:
    """Extract the date from a ``raw/YYYY/MM/DD/*.json`` path; null for any other path."""
    return extract_path_date(path, rf"\Araw/{RAW_DATE_PATTERN}[^/]*\.json\z")


def raw_file_path(polled_at: ColumnOrName, page: Column) -> Column:
    """Build the landing path for one page of a poll. Paths sort by poll time and then by page."""
    return F.concat(
        F.lit("raw/"),
        F.date_format(utc_date(polled_at), "yyyy/MM/dd"),
        F.lit("/top_100_crypto_"),
        format_utc_time(polled_at),
        F.when(page > 1, F.format_string("_%07d", page)).otherwise(""),
        F.lit(".json"),
    )


def relative_path(uri: ColumnOrName, root: str) -> Column:
    """Strip the fully qualified ``root`` prefix from a file URI reported by Spark."""
    return F.substr(uri, F.lit(len(root.rstrip("/")) + 2))
