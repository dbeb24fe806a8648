"""Numeric expressions for market data, where values can be null, NaN, infinite, zero or negative."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstrata.functions import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def is_positive(value: ColumnOrName) -> Column:
    """Check that the value is finite and positive, in a form that supports Parquet predicate pushdown."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), as_column(value))


def clip(value: ColumnOrName, lower: Column | float, upper: Column | float) -> Column:
    """Clip the value to the given bounds, preserving nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from ``base``, rounded to 2 decimals; null if either is null or the base is 0."""
    return F.round(F.try_divide(as_column(value) - as_column(base), base) * 100, 2)


def rounded_liquidity() -> Column:
    """Return the published volume-to-market-cap ratio, rounded to 4 decimals; null if the market cap is 0."""
    return F.round(F.try_divide("volume_24h", "market_cap_usd"), 4)


def valid_liquidity() -> Column:
    """Return the unrounded volume-to-market-cap ratio where the cap is positive and the volume is non-negative."""
    return F.when(
        finite_or_null("volume_24h") >= 0,
        F.col("volume_24h") / positive_or_null("market_cap_usd"),
    )


def sorted_median(values: ColumnOrName) -> Column:
    """Return the exact median of a sorted array; null if it is empty."""
    size = F.size(values)
    lower = F.get(values, F.floor((size - 1) / 2).cast("int"))
    upper = F.get(values, F.floor(size / 2).cast("int"))
    return (lower + upper) / 2
