"""Lower limits for the compression ratio, fitted on the corpus per language and length.

Fixed bands must accept prose in any script, so they also accept word lists and symbol spam, which compress only 10%
better than comparable prose. Among texts of the same language and length, that difference makes them outliers.

All documents are aggregated into a histogram of length and ratio. Each narrow length bin then gets equal weight, so a
group of duplicates cannot skew a limit, however large it is. The upper limits stay fixed, because names, numbers and
quotations make legitimate prose compress worse than similar texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.sources.scratch import materialize

# Bins per doubling of the length and of the ratio. A task covers three doublings of length for one language.
_LENGTH_BINS_PER_DOUBLING = 32
_RATIO_BINS_PER_DOUBLING = 256
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Floor of 1% on the standard deviation, in log2 units.
_MIN_STDDEV = np.log2(1.01)
# Small-sample correction: a standard deviation estimated from only this many length bins is doubled.
_BORDERLINE_BINS = 8


def fit_limits(assessed: DataFrame, n_stddevs: float = 3.0) -> DataFrame:
    """Fit and materialize ``lowest_ratio`` per ``lang`` and ``length_class`` from the rows ``assess_quality`` kept.

    Each limit is ``n_stddevs`` robust standard deviations below the expected ratio, estimated from texts of half to
    twice the length. Fewer populated bins in that window give a lower limit. Null is treated as its own language, and
    duplicate rows share their bin's weight. Empty input yields no limits.
    """
    ratio_bin = F.round(F.log2("compression_ratio") * _RATIO_BINS_PER_DOUBLING).alias(
        "ratio_class"
    )
    language = F.col("lang").cast("string").alias("lang")
    histogram = (
        assessed.filter("kept")
        .groupBy(language, _length_bin().alias("length_class"), ratio_bin)
        .count()
    )
    doubling = F.floor(F.col("length_class") / _LENGTH_BINS_PER_DOUBLING)
    with_neighbours = histogram.withColumn(
        "doubling", F.explode(F.sequence(doubling - 1, doubling + 1))
    )
    schema = "lang string, length_class bigint, lowest_ratio double"

    def fit_group_limits(group: pa.Table) -> pa.Table:
        return _fit_local_limits(group, n_stddevs)

    return materialize(
        with_neighbours.groupBy("lang", "doubling").applyInArrow(
            fit_group_limits, schema
        )
    )


def apply_limits(assessed: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``lowest_ratio`` to every row, and reject kept rows with a lower compression ratio as ``repetitive``.

    The limit is inclusive. Rows with no limit for their language and length keep their status and get a null limit.
    """
    binned = assessed.select(
        F.struct("*").alias("row"), _length_bin().alias("own_class")
    )
    join_condition = F.col("row.lang").cast("string").eqNullSafe(F.col("lang")) & (
        F.col("own_class") == F.col("length_class")
    )
    is_below_limit = F.col("row.kept") & F.coalesce(
        F.col("row.compression_ratio") < F.col("lowest_ratio"), F.lit(False)
    )
    updated_row = (
        F.col("row")
        .withField("kept", F.col("row.kept") & ~is_below_limit)
        .withField(
            "reason",
            F.when(is_below_limit, "repetitive").otherwise(F.col("row.reason")),
        )
        .withField("lowest_ratio", F.col("lowest_ratio"))
    )
    return (
        binned.join(limits, join_condition, "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _length_bin() -> Column:
    return F.floor(F.log2("n_bytes") * _LENGTH_BINS_PER_DOUBLING)


def _fit_local_limits(histogram: pa.Table, n_stddevs: float) -> pa.Table:
    """Fit the limits for one doubling of length, from a histogram that also covers both adjacent doublings."""
    histogram = histogram.sort_by(
        [("length_class", "ascending"), ("ratio_class", "ascending")]
    )
    length_bins, ratio_bins, counts = (
        histogram[name].to_numpy() for name in ("length_class", "ratio_class", "count")
    )
    unique_bins, bin_indices = np.unique(length_bins, return_inverse=True)
    weights = counts / np.bincount(bin_indices, counts)[bin_indices]
    unique_bins = unique_bins[
        unique_bins // _LENGTH_BINS_PER_DOUBLING == histogram["doubling"][0].as_py()
    ]
    min_ratios = np.empty(len(unique_bins))
    for i, target_bin in enumerate(unique_bins):
        window = slice(
            *np.searchsorted(
                length_bins,
                [
                    target_bin - _LENGTH_BINS_PER_DOUBLING,
                    target_bin + _LENGTH_BINS_PER_DOUBLING + 1,
                ],
            )
        )
        intercept, stddev = _fit_resistant_line(
            length_bins[window] - target_bin,
            ratio_bins[window] / _RATIO_BINS_PER_DOUBLING,
            weights[window],
        )
        min_ratios[i] = 2 ** (intercept - n_stddevs * stddev)
    return pa.table(
        {
            "lang": histogram["lang"][: len(unique_bins)],
            "length_class": unique_bins,
            "lowest_ratio": min_ratios,
        }
    )


def _fit_resistant_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a line through the medians of both halves; return its intercept and robust residual standard deviation."""
    is_lower = x <= (x[0] + x[-1]) / 2
    if not is_lower.all():
        dy, dx = (
            _weighted_median(coords[~is_lower], weights[~is_lower])
            - _weighted_median(coords[is_lower], weights[is_lower])
            for coords in (y, x)
        )
        y = y - x * dy / dx
    intercept = _weighted_median(y, weights)
    stddev = max(
        _MAD_TO_STDDEV * _weighted_median(np.abs(y - intercept), weights), _MIN_STDDEV
    )
    return intercept, stddev * (1 + _BORDERLINE_BINS / weights.sum())


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
