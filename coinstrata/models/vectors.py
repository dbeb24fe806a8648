"""Per-coin return vectors indexed by date. The matrix is tall and skinny: many coins, few dates."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.operators.calendar import get_distinct_dates
from coinstrata.sources.scratch import materialize


def build_return_series(returns: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return one row per coin with its dated returns in ``series``, plus the sorted distinct return dates."""
    series = materialize(
        returns.groupBy("coin_id").agg(
            F.collect_list(F.struct("snapshot_date", "log_return")).alias("series")
        )
    )
    return series, get_distinct_dates(series, F.explode("series.snapshot_date"))


def to_matrix(series: pa.Array, dates: Sequence[date]) -> np.ndarray:
    """Convert a batch of series to a coin-by-date matrix, filling missing returns with 0."""
    entries = series.flatten()
    row_indices = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy())
    entry_dates = entries.field("snapshot_date").to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(series), len(dates)))
    matrix[row_indices, np.array(dates, "datetime64[D]").searchsorted(entry_dates)] = (
        entries.field("log_return").to_numpy()
    )
    return matrix


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
