"""Silver data quality jobs: aggregate quality metrics and per-quote anomaly detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.errors import NoDataError, QualityError
from coinstrata.models import anomalies
from coinstrata.operators import quality
from coinstrata.plans.running import compute_running_summary
from coinstrata.plans.silver import read_history
from coinstrata.sources.lake import Lake
from coinstrata.sources.scratch import materialize, create_local_df


def write_quality_metrics(lake: Lake, history: DataFrame) -> int:
    """Write quality metrics for each date in ``history`` and return the row count."""
    return lake.quality_metrics.replace(quality.quality_metrics(history))


def check_quality(lake: Lake, run_date: date) -> None:
    """Write a date's quality metrics and raise if any check's failure rate is well above its baseline.

    Run this between the silver and gold jobs to prevent a bad load from being published. Silver rows for
    baseline dates are read only if their metrics have not been stored yet.
    """
    *previous_dates, latest_date = lake.prices.dates(end=run_date) or [None]
    if latest_date != run_date:
        raise NoDataError(f"No silver rows for {run_date}")
    baseline_dates = set(previous_dates[-quality.BASELINE_DATES :])
    dates_without_metrics = baseline_dates.difference(lake.quality_metrics.dates())
    write_quality_metrics(
        lake, lake.prices.read_dates({*dates_without_metrics, run_date})
    )

    alerts = quality.detect_quality_alerts(
        _merge_price_checks(
            lake.quality_metrics.read_dates({*baseline_dates, run_date})
        )
    )
    alert_messages = [
        f"{alert.check_name} on {alert.failed_share:.1%} of rows instead of {alert.usual_share:.1%}"
        for alert in alerts.filter(F.col("snapshot_date") == run_date).collect()
    ]
    if alert_messages:
        raise QualityError(
            f"Silver for {run_date} has {'; '.join(sorted(alert_messages))}"
        )


def train_anomaly_model(lake: Lake, history: DataFrame | None = None) -> DataFrame:
    """Fit the anomaly model on daily moves, publish it as a new version, and return all scored snapshots."""
    moves = materialize(anomalies.compute_daily_moves(read_history(lake, history)))
    model = anomalies.fit(moves)
    rows = [(feature, centre, spread) for feature, (centre, spread) in model.items()]
    lake.anomaly_model.publish(create_local_df(lake.spark, rows, schemas.ANOMALY_MODEL))
    return anomalies.score(moves, model)


def score_quotes(lake: Lake, run_date: date) -> int:
    """Score a date's coin snapshots with the latest anomaly model, write the scores, and return the row count.

    Each coin's recent snapshots are maintained incrementally, so only the new date is read.
    """
    model = {
        feature: (centre, spread)
        for feature, centre, spread in lake.anomaly_model.read().collect()
    }
    if not model:
        raise NoDataError("The anomaly model has not been trained")
    previous_snapshots = compute_running_summary(
        lake.prices,
        lake.recent_snapshots,
        run_date - timedelta(days=1),
        lambda df: anomalies.baseline_snapshots(anomalies.get_raw_daily_snapshots(df)),
        anomalies.baseline_snapshots,
    )
    moves = anomalies.compute_daily_moves(
        lake.prices.read_dates([run_date]), previous_snapshots
    )
    scores = anomalies.score(moves.filter(F.col("snapshot_date") == run_date), model)
    return lake.anomaly_scores.replace(scores, [run_date])


def _merge_price_checks(metrics: DataFrame) -> DataFrame:
    """Combine the missing and nonpositive price checks, since zero-filling makes missing prices nonpositive."""
    check_name = F.col("check_name")
    merged_name = F.when(
        check_name.isin("missing_price", "nonpositive_price"), "unusable_price"
    ).otherwise(check_name)
    return metrics.groupBy(
        "snapshot_date", "total_rows", merged_name.alias("check_name")
    ).agg(
        F.sum("failed_rows").alias("failed_rows"),
        F.sum("failed_share").alias("failed_share"),
    )
