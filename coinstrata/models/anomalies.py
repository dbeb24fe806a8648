"""Anomaly detection on daily moves, used to flag quotes that are likely wrong.

Each move is measured against the median of the coin's previous few snapshots, so the recovery after a
bad quote is not flagged. When there are too few, as on a coin's first days, the following snapshots fill
the baseline. The model stores the median and a robust spread for each move type; bad quotes in the
training data are too rare to skew either.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import finite_or_null, positive_or_null, sorted_median
from coinstrata.operators.history import (
    DAILY_KEY,
    LOAD_ORDER,
    coin_date_window,
    drop_null_coin_ids,
)
from coinstrata.operators.selection import latest_per_key, top_per_group
from coinstrata.schemas import METRIC_COLUMNS

# Supply is implied by market cap / price. It catches price jumps with no matching change in market cap.
MOVES = ("price_move", "cap_move", "volume_move", "supply_move")
# Rows with a robust z-score at or above this value are anomalies.
THRESHOLD = 10.0
# Scores for missing metrics. Market cap and volume are often missing for days, so they score below the threshold.
MISSING_SCORES = {
    "missing_price": THRESHOLD,
    "missing_market_cap": THRESHOLD / 2,
    "missing_volume": THRESHOLD / 4,
}

_BASELINE_ROWS = 3
# Distance between the 5th and 95th percentiles of a normal distribution, in standard deviations.
_CENTRAL_90_WIDTH = 3.29
_MIN_SPREAD = 0.05


def get_raw_daily_snapshots(history: DataFrame) -> DataFrame:
    """Return the latest metrics per coin and date as stored, including NaN and infinite values."""
    return latest_per_key(
        drop_null_coin_ids(history), DAILY_KEY, LOAD_ORDER, METRIC_COLUMNS
    )


def baseline_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each coin's latest few snapshots, regardless of age, as the baseline for scoring later ones."""
    return top_per_group(
        snapshots, ["coin_id"], [F.desc("snapshot_date")], _BASELINE_ROWS
    ).drop("rank")


def compute_daily_moves(
    history: DataFrame, prior_snapshots: DataFrame | None = None
) -> DataFrame:
    """Compute the log ``MOVES`` per daily snapshot, divided by the square root of the gap in days to its neighbour.

    ``prior_snapshots`` holds snapshots that predate ``history``.
    """
    snapshots = (
        get_raw_daily_snapshots(history)
        if prior_snapshots is None
        else get_raw_daily_snapshots(history).unionByName(prior_snapshots)
    )
    window = coin_date_window()
    offsets = range(1, _BASELINE_ROWS + 1)
    neighbours = F.array(
        *(
            shift("levels", offset).over(window)
            for shift in (F.lag, F.lead)
            for offset in offsets
        )
    )
    nearest_date = F.get(F.array_compact("neighbours.snapshot_date"), 0)
    log_price, log_cap, log_volume = (
        F.log(positive_or_null(name)) for name in METRIC_COLUMNS
    )
    levels = [
        level.alias(name)
        for name, level in zip(
            MOVES, (log_price, log_cap, log_volume, log_cap - log_price), strict=True
        )
    ]

    def compute_move(name: str) -> Column:
        return (
            (F.col("levels")[name] - sorted_median(f"usual_{name}"))
            / F.sqrt("days_apart")
        ).alias(name)

    def get_baseline(name: str) -> Column:
        return F.sort_array(
            F.slice(F.array_compact(f"neighbours.{name}"), 1, _BASELINE_ROWS)
        )

    return (
        snapshots.withColumn("levels", F.struct("snapshot_date", *levels))
        .withColumn("neighbours", neighbours)
        .withColumns({f"usual_{name}": get_baseline(name) for name in MOVES})
        .withColumn("days_apart", F.abs(F.datediff("snapshot_date", nearest_date)))
        .select(*DAILY_KEY, *map(compute_move, MOVES), *METRIC_COLUMNS)
    )


def fit(moves: DataFrame) -> dict[str, tuple[float, float]]:
    """Estimate the median and robust spread of each move type."""
    quantiles = moves.agg(
        *(F.percentile_approx(name, [0.05, 0.5, 0.95]) for name in MOVES)
    ).first()
    model = {}
    for name, move_quantiles in zip(MOVES, quantiles, strict=True):
        p05, median, p95 = move_quantiles or (0.0, 0.0, 0.0)
        model[name] = (median, max((p95 - p05) / _CENTRAL_90_WIDTH, _MIN_SPREAD))
    return model


def score(moves: DataFrame, model: dict[str, tuple[float, float]]) -> DataFrame:
    """Score each row by its largest absolute robust z-score and report that move as ``main_cause``.

    Invalid values, such as negative or infinite ones, score at least the threshold. Null or NaN metrics
    score at least their ``MISSING_SCORES`` entry. Any other row without a baseline scores 0.
    """

    def build_cause(name: str | None, anomaly_score: Column) -> Column:
        return F.struct(
            anomaly_score.alias("anomaly_score"),
            F.lit(name).cast("string").alias("main_cause"),
        )

    price, cap, volume = map(F.col, METRIC_COLUMNS)
    is_infinite = F.exists(
        F.array(*METRIC_COLUMNS), lambda metric: F.abs(metric) == math.inf
    )
    missing_flags = [
        finite_or_null(name).isNull() & ~F.abs(name).eqNullSafe(math.inf)
        for name in METRIC_COLUMNS
    ]
    main_cause = F.greatest(
        build_cause(None, F.lit(0.0)),
        build_cause(
            "impossible_value",
            F.when(is_infinite | (price <= 0) | (cap < 0) | (volume < 0), THRESHOLD),
        ),
        *(
            build_cause(name, F.when(is_missing, MISSING_SCORES[name]))
            for name, is_missing in zip(MISSING_SCORES, missing_flags)
        ),
        *(
            build_cause(name, F.abs(F.col(name) - median) / spread)
            for name, (median, spread) in model.items()
        ),
    )
    return (
        moves.withColumn("worst", main_cause)
        .select(*DAILY_KEY, *MOVES, "worst.*")
        .withColumn("is_anomaly", F.col("anomaly_score") >= THRESHOLD)
    )
