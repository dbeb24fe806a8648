"""Segment coins into peer groups by market cap and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.errors import LakeError
from coinstrata.operators.history import get_daily_snapshots
from coinstrata.sources.scratch import materialize

SEGMENT_COUNT = 5

_FEATURES = ("log_cap", "log_liquidity")
# Means of identical values can differ by floating-point error, so features are rounded to this many decimals.
_DECIMALS = 10
_SEEDS = range(1, 11)


def coin_segments(history: DataFrame, segment_count: int = SEGMENT_COUNT) -> DataFrame:
    """Cluster coins by standardised mean log cap and log liquidity. Segment 1 holds the smallest coins."""
    cap = F.col("market_cap_usd")
    volume = F.col("volume_24h")
    profiles = materialize(
        get_daily_snapshots(history, "market_cap_usd", "volume_24h")
        .filter((cap > 0) & (volume > 0))
        .groupBy("coin_id")
        .agg(
            F.avg(F.log(cap)).alias("log_cap"),
            F.avg(F.log(volume / cap)).alias("log_liquidity"),
        )
    )
    clustered = _assign_clusters(
        profiles.withColumn("point", _standardise_features(profiles)), segment_count
    )
    mean_caps = dict(clustered.groupBy("cluster").agg(F.avg("log_cap")).collect())
    clusters_by_cap = F.lit(sorted(mean_caps, key=mean_caps.get)).cast("array<string>")
    return clustered.select(
        *profiles.columns,
        F.array_position(clusters_by_cap, F.col("cluster"))
        .cast("int")
        .alias("segment"),
    )


def _standardise_features(profiles: DataFrame) -> Column:
    features = [F.round(name, _DECIMALS) for name in _FEATURES]
    moments = profiles.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    pairs = zip(features, moments, strict=True)
    return F.array(
        *(
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in pairs
        )
    )


def _assign_clusters(points: DataFrame, cluster_count: int) -> DataFrame:
    """Assign each point a ``cluster`` using k-means, retrying with a new seed if any cluster is empty."""
    if points.select("point").distinct().count() <= cluster_count:
        return points.withColumn("cluster", F.col("point").cast("string"))
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    for seed in _SEEDS:
        model = KMeans(
            k=cluster_count, initSteps=1 + seed, maxIter=300, tol=2e-3, seed=seed
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == cluster_count:
            return model.transform(vectors).withColumn(
                "cluster", F.col("prediction").cast("string")
            )
    raise LakeError(f"Found no {cluster_count} non-empty segments")
