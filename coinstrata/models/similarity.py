"""Approximate nearest-neighbour search over coin returns by cosine similarity.

Coins share a market factor, so their return vectors concentrate in a few directions. The inverted file (IVF)
index is therefore trained on the data, using spherical k-means on mean-centred vectors, so that dense regions get
proportionally more cells. Each coin searches its nearest cells exhaustively, and the number of cells to probe is
tuned with a brute-force search for a sample of coins.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.models.vectors import (
    lists_to_matrix,
    matrix_to_lists,
    build_return_series,
    to_matrix,
)
from coinstrata.operators.selection import latest_per_key
from coinstrata.sources.scratch import materialize

log = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]

MIN_RETURNS = 20
# Of the sampled coins whose true nearest neighbour reaches TARGET_SIMILARITY, a TARGET_RECALL fraction must find
# a match within TOLERANCE of that neighbour's similarity.
TARGET_SIMILARITY = 0.8
TARGET_RECALL = 0.95
TOLERANCE = 0.02
CELL_SIZE, TILE_SIZE = 32, 2048
# Centroids are sent to every task. They are fitted on at most eight coins per cell; tuning uses another sample.
MAX_CELLS, TUNING_COINS = 16_384, 1000

_FITTING_COINS_PER_CELL = 8
_FITTING_PASSES = 6
_MIN_PROBES = 2
_ROWS_AT_ONCE = 512
_MATCHES = "coin_id string, similar_coin_id string, similarity double"


class _IvfIndex(NamedTuple):
    origin: np.ndarray
    centres: np.ndarray

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest cells for each vector, nearest first."""
        count, chunks = min(count, len(self.centres)), []
        for start in range(0, len(vectors), _ROWS_AT_ONCE):
            distances = (
                self.origin - vectors[start : start + _ROWS_AT_ONCE]
            ) @ self.centres.T
            nearest_cells = distances.argpartition(count - 1, axis=1)[:, :count]
            order = np.take_along_axis(distances, nearest_cells, axis=1).argsort(axis=1)
            chunks.append(
                np.take_along_axis(nearest_cells, order, axis=1).astype(np.int32)
            )
        return np.concatenate(chunks)


def find_most_similar_coins(
    returns: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the approximate nearest neighbour and its cosine similarity for each coin with enough returns."""
    series, dates = build_return_series(returns)
    has_nonzero_return = F.exists("series.log_return", lambda value: value != 0)
    eligible = series.filter((F.size("series") >= MIN_RETURNS) & has_nonzero_return)
    direction_hash = F.xxhash64(
        F.transform("vector", lambda value: F.floor(value * 1e7 + 0.5))
    )
    vectors = eligible.mapInArrow(
        partial(_to_unit_vectors, dates), "coin_id string, vector array<double>"
    )
    coins = materialize(vectors.withColumn("direction", direction_hash))

    # Identical unit vectors cannot be split across cells. Match them to each other and index one representative.
    points = materialize(
        coins.groupBy("direction")
        .agg(
            F.min("coin_id").alias("first"),
            F.max("coin_id").alias("last"),
            F.min_by("vector", "coin_id").alias("vector"),
        )
        .withColumn("searches", F.col("first") == F.col("last"))
    )
    exact_matches = coins.join(
        points.filter(~F.col("searches")).drop("vector"), "direction"
    ).select(
        "coin_id",
        F.coalesce(F.nullif("first", "coin_id"), "last").alias("similar_coin_id"),
        F.lit(1.0).alias("similarity"),
    )
    tiles = search_tiles(
        points.select(F.col("first").alias("coin_id"), "vector", "searches"), tile_size
    )
    candidates = tiles.groupBy("cell", "query_block", "target_block").applyInArrow(
        _find_nearest_in_tile, _MATCHES
    )
    return latest_per_key(
        candidates, ["coin_id"], ["similarity", "similar_coin_id"]
    ).unionByName(exact_matches)


def search_tiles(points: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Assign each point to its own cell as a target and, if ``searches`` is true, to its probed cells as a query.

    Cells with too many queries or targets for one task are split into tiles that cover every query-target pair.
    """
    cells = _fit_ivf_index(points)
    probes = _estimate_probe_count(points, cells)
    log.info("Searching %d of %d cells per coin", probes, len(cells.centres))
    assigned = points.mapInArrow(
        partial(_assign_cells, cells, probes),
        points.withColumn("cells", F.lit([0])).schema,
    )
    members = (
        materialize(assigned)
        .select(
            "coin_id",
            "vector",
            "searches",
            F.posexplode("cells").alias("probe", "cell"),
        )
        .withColumn("is_home", F.col("probe") == 0)
        .filter(F.col("is_home") | F.col("searches"))
    )
    block_counts = members.groupBy("cell").agg(
        *(
            F.greatest(F.ceil(F.count_if(role_col) / tile_size), F.lit(1))
            for role_col in ("searches", "is_home")
        )
    )
    query_block_id, target_block_id = (
        F.pmod(F.xxhash64("coin_id"), F.col(name))
        for name in ("query_blocks", "target_blocks")
    )

    def build_tile_key(query_block: Column, target_block: Column) -> Column:
        return F.struct(
            query_block.alias("query_block"), target_block.alias("target_block")
        )

    def list_blocks(count_col: str, role_col: str) -> Column:
        return F.when(
            F.col(role_col), F.sequence(F.lit(0), F.col(count_col) - 1)
        ).otherwise(F.array())

    target_tiles = F.transform(
        list_blocks("query_blocks", "is_home"),
        lambda block: build_tile_key(block, target_block_id),
    )
    query_tiles = F.transform(
        list_blocks("target_blocks", "searches"),
        lambda block: build_tile_key(query_block_id, block),
    )
    return (
        members.join(block_counts.toDF("cell", "query_blocks", "target_blocks"), "cell")
        .select("*", F.inline(F.array_union(target_tiles, query_tiles)))
        .withColumn(
            "is_query", F.col("searches") & (F.col("query_block") == query_block_id)
        )
        .withColumn(
            "is_target", F.col("is_home") & (F.col("target_block") == target_block_id)
        )
        .select(
            "cell",
            "query_block",
            "target_block",
            "coin_id",
            "vector",
            "is_query",
            "is_target",
        )
    )


def _sample(points: DataFrame, count: int, seed: int) -> pa.Table:
    return points.orderBy(F.xxhash64("coin_id", F.lit(seed))).limit(count).toArrow()


def _fit_ivf_index(points: DataFrame) -> _IvfIndex:
    cell_count = min(points.count() // CELL_SIZE + 1, MAX_CELLS)
    sample = _sample(points, cell_count * _FITTING_COINS_PER_CELL, seed=1)
    if not sample.num_rows:
        return _IvfIndex(np.empty(0), np.empty((0, 0)))
    vectors = lists_to_matrix(sample["vector"]).astype(np.float32)
    origin = vectors.mean(axis=0)

    def build_index(directions: np.ndarray) -> _IvfIndex:
        return _IvfIndex(
            origin,
            directions / np.linalg.norm(directions, axis=1, keepdims=True).clip(1e-12),
        )

    cells = build_index(vectors[:cell_count] - origin)
    for _ in range(_FITTING_PASSES):
        # Give the previous centroid a small weight so that empty cells keep their position.
        sums = cells.centres * 1e-3
        np.add.at(sums, cells.nearest(vectors, 1)[:, 0], vectors - origin)
        cells = build_index(sums)
    return cells


def _estimate_probe_count(points: DataFrame, cells: _IvfIndex) -> int:
    """Estimate the probe count needed for sampled coins to reach the target recall, in one pass over all points."""
    queries = _sample(points.filter("searches"), TUNING_COINS, seed=2)
    if not queries.num_rows:
        return 1
    vectors = lists_to_matrix(queries["vector"])
    find_candidates = partial(
        _find_neighbour_candidates, queries["coin_id"].to_pylist(), vectors, cells
    )
    candidates = points.mapInArrow(
        find_candidates, "query bigint, probes bigint, similarity double"
    )
    max_similarity = F.max("similarity").over(Window.partitionBy("query"))
    required_probes = (
        candidates.groupBy("query", "probes")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("suffices", F.col("similarity") >= max_similarity - TOLERANCE)
        .groupBy("query")
        .agg(
            F.min(F.when(F.col("suffices"), F.col("probes"))).alias("probes"),
            F.max("similarity").alias("best"),
        )
        .filter(F.col("best") >= TARGET_SIMILARITY)
    )
    probe_counts = [row.probes for row in required_probes.collect()] or [1]
    return max(
        int(np.quantile(probe_counts, TARGET_RECALL, method="higher")), _MIN_PROBES
    )


def _find_neighbour_candidates(
    query_ids: list[str], queries: np.ndarray, cells: _IvfIndex, batches: Batches
) -> Batches:
    """Yield each query's nearest-neighbour candidates with the number of probes needed to reach them."""
    probe_ranks = (
        cells.nearest(queries, len(cells.centres)).argsort(axis=1).astype(np.int32) + 1
    )
    for batch in batches:
        vectors = lists_to_matrix(pa.chunked_array([batch["vector"]]))
        cosines = queries @ vectors.T
        _, self_rows, self_cols = np.intersect1d(
            query_ids, batch["coin_id"].to_pylist(), return_indices=True
        )
        cosines[self_rows, self_cols] = -np.inf
        query_idx, point_idx = np.nonzero(
            cosines
            >= cosines.max(axis=1, keepdims=True).clip(TARGET_SIMILARITY) - TOLERANCE
        )
        probes = probe_ranks[query_idx, cells.nearest(vectors, 1)[point_idx, 0]].astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "query": query_idx,
                "probes": probes,
                "similarity": cosines[query_idx, point_idx],
            }
        )


def _to_unit_vectors(dates: Sequence[date], batches: Batches) -> Batches:
    for batch in batches:
        matrix = to_matrix(batch["series"], dates)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        yield pa.record_batch(
            {"coin_id": batch["coin_id"], "vector": matrix_to_lists(matrix)}
        )


def _assign_cells(cells: _IvfIndex, probes: int, batches: Batches) -> Batches:
    for batch in batches:
        vectors = lists_to_matrix(pa.chunked_array([batch["vector"]]))
        yield batch.append_column(
            "cells", matrix_to_lists(cells.nearest(vectors, probes))
        )


def _find_nearest_in_tile(tile: pa.Table) -> pa.Table:
    """Return each query's most similar target, excluding self-matches, or nulls if the tile has none."""
    vectors = lists_to_matrix(tile["vector"])
    queries, targets = (
        np.flatnonzero(tile[role_col].to_numpy())
        for role_col in ("is_query", "is_target")
    )
    neighbours = queries
    similarities = np.full(len(queries), -np.inf)
    if len(targets):
        cosines = vectors[queries] @ vectors[targets].T
        _, self_rows, self_cols = np.intersect1d(
            queries, targets, assume_unique=True, return_indices=True
        )
        cosines[self_rows, self_cols] = -np.inf
        best_idx = cosines.argmax(axis=1)
        neighbours = targets[best_idx]
        similarities = cosines[np.arange(len(queries)), best_idx]
    is_unmatched = np.isinf(similarities)
    return pa.table(
        {
            "coin_id": tile["coin_id"].take(queries),
            "similar_coin_id": tile["coin_id"].take(
                pa.array(neighbours, mask=is_unmatched)
            ),
            "similarity": pa.array(similarities.clip(-1, 1), mask=is_unmatched),
        }
    )
