"""Co-movement of coin returns: pairwise correlations of the largest coins, market betas and a common factor."""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import clip
from coinstrata.models.vectors import matrix_to_lists, build_return_series, to_matrix
from coinstrata.operators.history import (
    RETURN_LIMIT,
    compute_clipped_returns,
    compute_daily_returns,
    drop_null_coin_ids,
)
from coinstrata.operators.leaders import market_leaders
from coinstrata.operators.market import TOP_COINS, compute_price_index
from coinstrata.sources.scratch import materialize, create_local_df

MIN_SHARED_DATES = 20


def compute_leader_correlations(history: DataFrame) -> DataFrame:
    """Compute long-format daily return correlations for the ``TOP_COINS`` largest coins on the latest date.

    The history is filtered to those coins before the self-join, so the size of the correlation matrix
    does not grow with the market.
    """
    valid_rows = drop_null_coin_ids(history)
    latest_rows = valid_rows.filter(
        F.col("snapshot_date") == valid_rows.agg(F.max("snapshot_date")).scalar()
    )
    leaders = F.broadcast(market_leaders(latest_rows, TOP_COINS).select("coin_id"))
    returns = materialize(
        compute_daily_returns(valid_rows.join(leaders, "coin_id", "left_semi"))
    )

    x = F.col("a.log_return")
    y = F.col("b.log_return")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        returns.alias("a")
        .join(returns.alias("b"), "snapshot_date")
        .filter(F.col("a.coin_id") < F.col("b.coin_id"))
        .groupBy(F.col("a.coin_id").alias("coin_a"), F.col("b.coin_id").alias("coin_b"))
        .agg(
            F.count("*").cast("int").alias("shared_dates"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .filter(F.col("shared_dates") >= MIN_SHARED_DATES)
    )


def compute_market_betas(history: DataFrame) -> DataFrame:
    """Regress each coin's daily returns on the market index returns using least squares.

    ``beta`` is the slope: a coin with a beta of 2 moves twice as much as the market. ``alpha`` is the
    intercept: the expected daily return when the market return is zero.
    """
    market_return = clip(F.log("growth"), -RETURN_LIMIT, RETURN_LIMIT).alias(
        "market_return"
    )
    # One row per date, so small enough to broadcast.
    market = F.broadcast(
        materialize(compute_price_index(history).select("snapshot_date", market_return))
    )
    return (
        compute_clipped_returns(history)
        .join(market, "snapshot_date")
        .groupBy("coin_id")
        .agg(
            F.count("*").cast("int").alias("return_count"),
            F.regr_slope("log_return", "market_return").alias("beta"),
            F.regr_intercept("log_return", "market_return").alias("alpha"),
        )
        .filter(F.col("return_count") >= MIN_SHARED_DATES)
    )


def market_factor(returns: DataFrame) -> DataFrame:
    """Compute the dominant common factor of daily returns and the share of total squared returns it explains.

    The factor is the leading right singular vector of the coin-by-date matrix. Each task computes a partial
    date-by-date Gram matrix, Spark sums them, and only that sum is decomposed on the driver.
    """
    series, dates = build_return_series(returns)
    schema = "snapshot_date date, factor_value double, explained_share double"
    if not dates:
        return create_local_df(returns.sparkSession, [], schema)
    gram_rows = (
        series.select("series")
        .mapInArrow(
            partial(_compute_partial_gram, dates),
            "date_no bigint, products array<double>",
        )
        .groupBy("date_no")
        .agg(Summarizer.sum(array_to_vector(F.col("products"))).alias("products"))
        .collect()
    )
    gram = np.array(
        [
            row.products.toArray()
            for row in sorted(gram_rows, key=lambda row: row.date_no)
        ]
    )
    if not gram.any():
        return create_local_df(returns.sparkSession, [], schema)

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    factor = eigenvectors[:, -1]
    # Round so that the earliest date determines the sign when entries tie in magnitude.
    factor = factor * np.sign(factor[np.abs(factor).round(12).argmax()])
    explained_share = float(eigenvalues[-1] / gram.trace())
    rows = [
        (day, float(value), explained_share)
        for day, value in zip(dates, factor, strict=True)
    ]
    return create_local_df(returns.sparkSession, rows, schema)


def _compute_partial_gram(
    dates: Sequence[date], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(dates), len(dates)))
    for batch in batches:
        matrix = to_matrix(batch["series"], dates)
        gram += matrix.T @ matrix
    yield pa.record_batch(
        {"date_no": np.arange(len(dates)), "products": matrix_to_lists(gram)}
    )
