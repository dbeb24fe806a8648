"""Validate models against brute-force NumPy reference implementations and on holdout dates."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coinstrata.models import anomalies, comovement, segments, similarity
from coinstrata.queries import models
from coinstrata.queries.shared_sql import CLOSES_CTES, HISTORY_CTES
from coinstrata.sources.scratch import create_local_df
from tests.builders import day, history, price
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


def build_return_matrix(market: str) -> pd.DataFrame:
    returns = run_sql(market, f"WITH {CLOSES_CTES} SELECT * FROM returns").to_pandas()
    return returns.pivot(index="coin_id", columns="snapshot_date", values="clipped")


def make_returns_df(spark, matrix: pd.DataFrame):
    rows = [
        (coin_id, day(day_num), value)
        for (coin_id, day_num), value in matrix.stack().items()
    ]
    return create_local_df(
        spark, rows, "coin_id string, snapshot_date date, log_return double"
    )


def assert_neighbours_near_optimal(result_df, matrix: pd.DataFrame) -> None:
    eligible = matrix[
        (matrix.count(axis=1) >= 20) & (matrix.abs().sum(axis=1) > 0)
    ].fillna(0)
    unit_vectors = eligible.div(np.linalg.norm(eligible, axis=1), axis=0)
    cosines = (unit_vectors @ unit_vectors.T).mask(
        np.eye(len(unit_vectors), dtype=bool)
    )
    neighbours = result_df.toPandas().set_index("coin_id")
    assert sorted(neighbours.index) == sorted(eligible.index)
    for coin_id, neighbour_id, cosine in neighbours.dropna().itertuples():
        assert cosine == pytest.approx(cosines.at[coin_id, neighbour_id], abs=1e-12)
    max_cosines = cosines.max()[lambda values: values >= 0.8]
    assert (
        neighbours.similarity[max_cosines.index] >= max_cosines - 0.02
    ).sum() >= 0.95 * len(max_cosines)


def load_examples(market: str) -> pd.DataFrame:
    statement = f"""
        WITH {CLOSES_CTES}
        SELECT c.coin_id, c.snapshot_date AS target_date, p.clipped AS x, c.clipped AS y,
               c.snapshot_date > (SELECT max(snapshot_date) FROM history) - 14 AS is_test
        FROM returns c JOIN returns p ON p.coin_id = c.coin_id AND p.snapshot_date = c.snapshot_date - 1"""
    return run_sql(market, statement).to_pandas()


def join_examples(result_df, market: str) -> pd.DataFrame:
    joined = result_df.toPandas().merge(load_examples(market), "outer", validate="1:1")
    assert not joined.isna().any(axis=None)
    return joined


def write_price_extract(spark, folder, prices: list[float]) -> str:
    history_df = history(
        spark, *(price("a", day_num, value) for day_num, value in enumerate(prices))
    )
    partition_funcs = {"year": F.year, "month": F.month, "day": F.day}
    extract_df = history_df.withColumns(
        {name: func("snapshot_date") for name, func in partition_funcs.items()}
    )
    pq.write_table(extract_df.toArrow(), folder / "silver_prices.parquet")
    return str(folder)


def test_market_factor_is_leading_singular_vector(spark, market):
    matrix = build_return_matrix(market).fillna(0)
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    factor = vectors[0] * np.sign(vectors[0][np.abs(vectors[0]).argmax()])
    dates, values, explained_ratios = zip(
        *to_sorted_rows(models.market_factor(spark, market)), strict=True
    )
    assert list(dates) == list(matrix.columns)
    assert values == pytest.approx(factor, abs=1e-9)
    assert list(set(explained_ratios)) == [
        pytest.approx(singular_values[0] ** 2 / (singular_values**2).sum())
    ]


@pytest.mark.parametrize("days", [0, 25])
def test_flat_market_has_no_factor_or_similar_coins(spark, days):
    returns_df = make_returns_df(spark, pd.DataFrame(np.zeros((2, days)), ["a", "b"]))
    assert comovement.market_factor(returns_df).isEmpty()
    assert similarity.find_most_similar_coins(returns_df).isEmpty()


def test_similarity_search_is_near_optimal(spark, market):
    assert_neighbours_near_optimal(
        models.approx_similar_coins(spark, market), build_return_matrix(market)
    )


def test_similarity_search_is_near_optimal_with_many_near_duplicates(spark):
    rng = np.random.default_rng(0)
    base_returns = rng.normal(size=(100, 30))
    correlated_returns = base_returns + 0.5 * rng.normal(size=base_returns.shape)
    near_duplicates = base_returns[0] + 0.01 * rng.normal(size=base_returns.shape)
    matrix = pd.DataFrame(
        np.vstack([base_returns, correlated_returns, near_duplicates]),
        [f"coin-{n}" for n in range(300)],
    )
    assert_neighbours_near_optimal(
        similarity.find_most_similar_coins(
            make_returns_df(spark, matrix), tile_size=32
        ),
        matrix,
    )


@pytest.mark.parametrize(("strongest_beta", "growth"), [(1.0, 25), (1.3, 40)])
def test_candidate_pairs_grow_subquadratically_in_correlated_market(
    spark, monkeypatch, strongest_beta, growth
):
    """A quarter of the coins form highly correlated pairs. Larger betas add chance matches, raising the search cost."""
    search_tiles = similarity.search_tiles
    pair_counts = []

    def search_tiles_spy(*args):
        tiles_df = search_tiles(*args)
        tile_sizes_df = tiles_df.groupBy("cell", "query_block", "target_block").agg(
            F.count_if("is_query") * F.count_if("is_target")
        )
        pair_counts.append(sum(row[-1] for row in tile_sizes_df.collect()))
        return tiles_df

    monkeypatch.setattr(similarity, "search_tiles", search_tiles_spy)
    rng = np.random.default_rng(0)
    market_returns = rng.normal(size=60)
    for num_coins in (400, 4000):
        returns = rng.uniform(
            0.3, strongest_beta, (num_coins, 1)
        ) * market_returns + rng.normal(size=(num_coins, 60))
        returns[::8] = returns[1::8] + 0.3 * rng.normal(size=(num_coins // 8, 60))
        matrix = pd.DataFrame(returns, [f"coin-{n}" for n in range(num_coins)])
        assert_neighbours_near_optimal(
            similarity.find_most_similar_coins(make_returns_df(spark, matrix)), matrix
        )
    assert pair_counts[1] < growth * pair_counts[0] and pair_counts[1] < 0.05 * 4000**2


def test_coins_with_identical_returns_are_mutual_nearest_neighbours(spark):
    returns_df = make_returns_df(
        spark, pd.DataFrame(np.outer([1, 2, 1], np.arange(20.0)), ["a", "b", "c"])
    )
    assert to_sorted_rows(similarity.find_most_similar_coins(returns_df)) == [
        ("a", "c", 1.0),
        ("b", "a", 1.0),
        ("c", "a", 1.0),
    ]


def test_single_coin_has_no_neighbour(spark):
    returns_df = make_returns_df(spark, pd.DataFrame(np.ones((1, 20)), ["a"]))
    assert to_sorted_rows(similarity.find_most_similar_coins(returns_df)) == [
        ("a", None, None)
    ]


def test_return_model_matches_linear_regression_baseline(spark, market):
    examples = join_examples(models.next_day_price_model(spark, market), market)
    baseline = np.polynomial.Polynomial.fit(
        examples.x[~examples.is_test], examples.y[~examples.is_test], 1
    )
    assert np.allclose(examples.actual_return, examples.y)
    for _, split in examples.groupby("is_test"):
        assert ((split.predicted_return - split.y) ** 2).mean() <= 1.001 * (
            (baseline(split.x) - split.y) ** 2
        ).mean()


def test_direction_model_matches_logistic_regression_baseline(spark, market):
    examples = join_examples(models.price_direction_model(spark, market), market)
    features = np.c_[np.ones(len(examples)), examples.x]
    train_mask = ~examples.is_test.to_numpy()
    weights = np.zeros(2)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ (features * (train_mask * probs * (1 - probs))[:, None])
        weights += np.linalg.solve(
            hessian, features.T @ (train_mask * (examples.went_up - probs))
        )
    assert (examples.went_up == (examples.y > 0)).all()
    for _, split in examples.assign(yardstick=probs).groupby("is_test"):
        model_loss, baseline_loss = (
            -np.log(p.where(split.went_up, 1 - p)).mean()
            for p in (split.up_probability, split.yardstick)
        )
        assert model_loss <= 1.001 * baseline_loss


def test_models_without_training_rows_predict_no_change(spark, tmp_path):
    folder = write_price_extract(spark, tmp_path, [1.0, 1.1, 1.0])
    assert models.next_day_price_model(spark, folder).first().predicted_return == 0
    assert models.price_direction_model(spark, folder).first().up_probability == 0.5


def test_models_trained_on_constant_price_predict_zero_return_and_small_nonzero_probability(
    spark, tmp_path
):
    folder = write_price_extract(spark, tmp_path, [1.0] * 25)
    assert {
        row.predicted_return
        for row in models.next_day_price_model(spark, folder).collect()
    } == {0}
    assert all(
        0 < row.up_probability < 0.01
        for row in models.price_direction_model(spark, folder).collect()
    )


def test_segments_are_converged_compact_and_ordered_by_market_cap(spark, market):
    segments_df = models.coin_segments(spark, market)
    features_sql = f"""WITH {HISTORY_CTES}
        SELECT coin_id, avg(ln(market_cap_usd)) AS log_cap, avg(ln(volume_24h / market_cap_usd)) AS log_liquidity
        FROM daily WHERE market_cap_usd > 0 AND volume_24h > 0 GROUP BY coin_id"""
    assert_same_rows(segments_df.drop("segment"), run_sql(market, features_sql))

    coins = segments_df.toPandas()
    features = coins[["log_cap", "log_liquidity"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(coins.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(coins)), coins.segment - 1]
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.log_cap.is_monotonic_increasing
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 0.5 * (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    ("caps", "expected"),
    [
        ([], []),
        ([7, 7], [1, 1]),
        ([9, 1, 9, 3], [3, 1, 3, 2]),
        ([1, 1.001, 1.002, 1e6, 1e9], [1, 2, 3, 4, 5]),
    ],
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(
    spark, caps, expected
):
    history_df = history(
        spark,
        *(
            price(f"coin-{n}", 1, market_cap_usd=float(cap))
            for n, cap in enumerate(caps)
        ),
    )
    assert [
        row[-1] for row in to_sorted_rows(segments.coin_segments(history_df))
    ] == expected


def test_anomaly_model_flags_only_injected_anomalies_on_holdout_dates(spark):
    rng = np.random.default_rng(0)
    rows = {}
    for coin_num in range(40):
        for day_num, value in enumerate(np.exp(rng.normal(0, 0.04, 40).cumsum())):
            metrics = {
                "market_cap_usd": value * 1e6,
                "volume_24h": rng.lognormal(10, 0.3),
            }
            rows[coin_num, day_num] = price(
                f"coin-{coin_num}", day_num, value, **metrics
            )
    rows[1, 32]["price_usd"] *= 100
    rows[2, 33]["market_cap_usd"] /= 1000
    rows[3, 34]["volume_24h"] *= 1000
    rows[4, 35]["price_usd"] = -1.0

    moves_df = anomalies.compute_daily_moves(history(spark, *rows.values()))
    scored_df = anomalies.score(
        moves_df, anomalies.fit(moves_df.where(F.col("snapshot_date") < day(30)))
    )
    assert to_sorted_rows(
        scored_df.where("is_anomaly").select("coin_id", "snapshot_date", "main_cause")
    ) == [
        ("coin-1", day(32), "supply_move"),
        ("coin-2", day(33), "supply_move"),
        ("coin-3", day(34), "volume_move"),
        ("coin-4", day(35), "impossible_value"),
    ]


def test_anomaly_model_scores_every_snapshot(spark, market):
    scored_df = models.quote_anomaly_model(spark, market).where(
        F.col("anomaly_score").between(0, 1e6)
    )
    snapshots = run_sql(
        market, f"WITH {HISTORY_CTES} SELECT coin_id, snapshot_date FROM daily"
    )
    assert_same_rows(scored_df.select("coin_id", "snapshot_date"), snapshots)
