"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Subject to each source's target word count, the sampling rates that minimise KL divergence from a uniform rate of 1
are ``min(max_copies, exp(tilt * size))``, with one ``tilt`` per source. The tilts minimise a convex dual whose
gradient is the sampled word count minus the target. Downsampling therefore drops long documents first and
upsampling repeats them first, so that as few documents as possible are affected.

Documents with the same source and size form a cell and share a rate, so the solver runs on pre-aggregated counts.
A source of ``n`` words has at most ``sqrt(2 n)`` distinct sizes, regardless of its document count.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from coinstrata.errors import LakeError
from coinstrata.operators.selection import rank_within
from coinstrata.sources.scratch import materialize

_STEPS_PER_PASS = 8
_MAX_PASSES = 25
_TOLERANCE = 1e-6
# Hash buckets per source and size for row numbering, to limit skew from large groups such as duplicate documents.
_NUM_BUCKETS = 1024


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = rank_within(
        materialize(docs.select("source").distinct()), [], [F.asc_nulls_last("source")]
    )
    return ranked.select(
        "source",
        F.lit(list(cycle))[((F.col("rank") - 1) % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


def compute_source_targets(
    sources: DataFrame, fraction: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Add a ``target`` word count per source, allocating ``fraction`` of the total ``source_size`` by ``weight``.

    Each target is capped at ``max_copies`` times the source size. Any excess is redistributed by weight until
    no target exceeds its cap or all sources are capped. Null, NaN and negative weights are treated as 0.
    """
    sources = materialize(sources)
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = (F.col("source_size") * max_copies).cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum("source_size") * fraction - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).collect()[0][0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and integer ``copies`` columns to each document.

    ``docs`` needs ``doc_id``, ``source`` and ``size``; ``weights`` needs ``source`` and ``weight``. Weights are summed
    per source and default to 0. Null is treated as its own source. Each rate is rounded up or down to a copy count
    so that the source's word count is close to its target. Within each source and size, a hash of ``doc_id`` and
    ``seed`` selects the rows to round up. Duplicate rows count separately. Null or non-positive sizes get no copies.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("key"),
        F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
        F.pmod(sample_hash, F.lit(_NUM_BUCKETS)).alias("lot"),
        sample_hash.alias("draw"),
    )
    bucket_counts = materialize(
        keyed_docs.groupBy("key", "size", "lot").agg(F.count("*").alias("in_lot"))
    )
    sizes = bucket_counts.groupBy("key").agg(
        F.sum(F.col("size") * F.col("in_lot")).alias("source_size")
    )
    source_weights = weights.groupBy(F.struct("source").alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    targets = compute_source_targets(
        sizes.join(source_weights, "key", "left"), fraction, max_copies
    ).drop("weight")

    cells = (
        bucket_counts.groupBy("key", "size")
        .agg(F.sum("in_lot").alias("documents"))
        .join(targets, "key")
    )
    cell_rates = _fit_sampling_rates(cells, max_copies).withColumn(
        "all_copies", F.lit(0).cast("bigint")
    )
    cell_copies = cell_rates.groupBy("key").applyInArrow(
        _round_rates, cell_rates.schema
    )

    offset_window = (
        Window.partitionBy("key", "size")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = bucket_counts.withColumn(
        "before", F.coalesce(F.sum("in_lot").over(offset_window), F.lit(0))
    )
    row_num = F.col("before") + F.row_number().over(
        Window.partitionBy("key", "size", "lot").orderBy("draw")
    )
    copies = F.expr("all_copies div documents") + (
        row_num <= F.col("all_copies") % F.col("documents")
    ).cast("int")
    mix_plan = keyed_docs.join(
        materialize(bucket_offsets.join(cell_copies, ["key", "size"])),
        ["key", "size", "lot"],
    )
    output_struct = F.col("row")
    for name in ("source_size", "target", "rate", "copies"):
        output_struct = output_struct.withField(name, F.col(name))
    return (
        mix_plan.withColumn("copies", copies.cast("int"))
        .select(output_struct.alias("row"))
        .select("row.*")
    )


def expand_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered from 1 in ``copy_no``."""
    return mix_plan.filter(F.col("copies") > 0).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _fit_sampling_rates(cells: DataFrame, max_copies: int) -> DataFrame:
    """Add each cell's sampling ``rate``. Each pass runs several Newton steps for all sources with a single shuffle."""
    window = (
        Window.partitionBy("key")
        .orderBy("size")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    size = F.col("size")
    tilt = F.col("tilt")
    gradient = F.col("gradient")
    cell_words = F.col("documents") * size.cast("double")
    rate = F.when(
        (size > 0) & (F.col("target") > 0),
        F.least(F.exp(tilt * size), F.lit(max_copies)),
    ).otherwise(0.0)
    converged = F.abs(gradient) <= _TOLERANCE * F.col("target")

    # If all documents had the same size, the tilt would be log_ratio / size.
    log_ratio = F.log(F.try_divide("target", "source_size"))
    bounds = [
        F.try_divide(log_ratio, agg_fn(F.when(size > 0, size)).over(window))
        for agg_fn in (F.min, F.max)
    ]
    tilt_estimate = F.try_divide(
        log_ratio * F.col("source_size"), F.sum(cell_words * size).over(window)
    )
    initial_tilt = F.when(
        F.col("target") >= F.col("source_size") * max_copies, bounds[0]
    ).otherwise(tilt_estimate)
    state = cells.withColumns(
        {"tilt": initial_tilt, "low": F.least(*bounds), "high": F.greatest(*bounds)}
    )

    derivatives = {
        "gradient": F.sum(cell_words * rate).over(window) - F.col("target"),
        "curvature": F.sum(F.when(rate < max_copies, cell_words * size * rate)).over(
            window
        ),
    }
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide("gradient", "curvature")
    # The rate cap makes the curvature discontinuous, so fall back to bisection if a Newton step leaves the bracket.
    next_tilt = (
        F.when(converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_PASS):
            state = state.withColumns(derivatives).withColumns(
                {"tilt": next_tilt, "low": low, "high": high}
            )
        observation = Observation()
        state = materialize(
            state.observe(observation, F.count_if(~converged).alias("unsolved"))
        )
        if state.isEmpty() or not observation.get["unsolved"]:
            return state.select(*cells.columns, rate.alias("rate"))
    raise LakeError("The sampling rates did not converge")


def _round_rates(cells: pa.Table) -> pa.Table:
    """Round one source's rates to integer copies per cell, carrying the error forward in descending size order."""
    cells = cells.sort_by([("size", "descending")])
    sizes, counts, rates = (
        cells[name].to_numpy() for name in ("size", "documents", "rate")
    )
    residual = cells["target"][0].as_py() - math.fsum(sizes * rates * counts)
    all_copies = np.zeros(len(cells), np.int64)
    for idx, (size, count, rate) in enumerate(
        zip(sizes.tolist(), counts.tolist(), rates.tolist(), strict=True)
    ):
        residual += size * rate * count
        all_copies[idx] = min(
            max(round(residual / max(size, 1)), count * math.floor(rate)),
            count * math.ceil(rate),
        )
        residual -= size * all_copies[idx]
    return cells.set_column(
        cells.schema.get_field_index("all_copies"),
        cells.field("all_copies"),
        pa.array(all_copies),
    )
