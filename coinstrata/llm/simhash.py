"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact tile-by-tile comparison of fingerprints.

The Hamming distance between two fingerprints is at least the difference of their popcounts. Fingerprints are
therefore grouped into tiles by popcount, and only tiles whose popcounts are within the radius are compared, using
XOR and bit counts. To keep tiles small as the corpus grows, fingerprints are further partitioned by their
prefix bits. Each prefix bit in which two tiles differ uses up one bit of the radius, so the number of comparisons
per tile grows polylogarithmically with corpus size rather than linearly.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coinstrata.llm.words import (
    Batches,
    Words,
    apply_text_udf,
    positions_in_groups,
    segment_sums,
)
from coinstrata.operators.components import connected_components
from coinstrata.operators.joins import salted_join
from coinstrata.operators.selection import earliest_per_key
from coinstrata.sources.scratch import materialize

_HASH_SEED = 42
# Approximate fraction of random fingerprints that have the most common popcount.
_MODAL_SHARE = 0.1
# Rows of one tile compared against the other tile at a time, so that the result fits in the CPU cache.
_BLOCK_ROWS = 16
_PART_BITS = 28


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a bigint. A bit is 1 if it is set in the XXH64 of over half of the shingles.

    Shingles are word n-grams, with A-Z lowercased, joined by spaces; duplicates are counted. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text, or one without words, returns 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame, radius: int = 3, shingle_words: int = 3, tile_size: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    smallest id in the connected component. Texts without words all have fingerprint 0, so they share a group.
    A row with a null id connects others like any row, but is ignored when choosing ``component_id``.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), radius, tile_size)


def drop_near_duplicates(
    docs: DataFrame, radius: int = 3, shingle_words: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are each evaluated on their own text; those that also share a fingerprint are deduplicated.
    A row with a null id is kept only if every id in its group is null.
    """
    groups = find_near_duplicate_groups(docs, radius, shingle_words)
    keep_flags = materialize(
        groups.withColumn("stays", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
    id_stats = keep_flags.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or("stays").alias("any_stays")
    )
    # Nearly all rows can be filtered by id alone. Only rows with a duplicate id need their fingerprint recomputed.
    duplicate_or_dropped_ids = materialize(
        id_stats.filter((F.col("rows") > 1) | ~F.col("any_stays"))
    )
    duplicate_ids = materialize(duplicate_or_dropped_ids.filter("any_stays"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique_id_rows = _null_safe_join(
        rows, duplicate_or_dropped_ids, ["doc_id"], "left_anti"
    )

    keys = ["doc_id", "fingerprint"]
    duplicate_id_rows = _null_safe_join(rows, duplicate_ids, ["doc_id"]).withColumn(
        "fingerprint", fingerprint("row.text", shingle_words)
    )
    candidates = _null_safe_join(
        duplicate_id_rows,
        _null_safe_join(keep_flags.filter("stays"), duplicate_ids, ["doc_id"]),
        keys,
    )
    deduplicated = earliest_per_key(candidates, keys, [F.xxhash64(F.to_json("row"))])
    return unique_id_rows.select("row.*").union(deduplicated.select("row.*"))


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_size: int = 4096
) -> DataFrame:
    """Add ``component_id`` to materialized ``(doc_id, fingerprint)`` rows. ``tile_size`` never affects the result."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _build_tile_pairs(distinct_fingerprints, radius, tile_size).mapInArrow(
        partial(_compare_tiles, radius), "a bigint, b bigint"
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = salted_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints, assignments, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "left_semi"
) -> DataFrame:
    """Perform a semi or anti join in which null keys match each other."""
    aliases = [f"other_{key}" for key in keys]
    conditions = [
        F.col(key).eqNullSafe(F.col(alias))
        for key, alias in zip(keys, aliases, strict=True)
    ]
    return left.join(right.select(keys).toDF(*aliases), conditions, how)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    word_offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    is_word_byte = np.ones(word_offsets[-1], bool)
    is_word_byte[word_offsets[1:] - 1] = False
    buffer = np.full(word_offsets[-1], ord(" "), np.uint8)
    buffer[is_word_byte] = words.data[words.in_word]
    normalized = buffer.tobytes().lower()

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_starts = np.repeat(words.bounds[:-1], shingle_counts) + positions_in_groups(
        shingle_counts
    )
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )
    spans = zip(
        word_offsets[shingle_starts].tolist(),
        (word_offsets[shingle_ends] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], _HASH_SEED) for start, end in spans],
        np.uint64,
    )

    bounds = np.concatenate([[0], np.cumsum(shingle_counts)])
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        set_bit_counts = segment_sums((hashes.view(np.int64) >> bit) & 1, bounds)
        fingerprints |= (2 * set_bit_counts > shingle_counts).astype(np.int64) << bit
    return pa.array(fingerprints)


def _build_tile_pairs(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return the ``left`` and ``right`` fingerprints of every tile pair that may contain a match, including self-pairs.

    A bucket holds the fingerprints with the same prefix and the same popcount of the remaining bits.
    Buckets that are oversized because of near-duplicates are split into several tiles.
    """
    prefix_bits = math.ceil(
        math.log2(max(distinct_fingerprints.count() * _MODAL_SHARE / tile_size, 2))
    )
    prefix = F.shiftrightunsigned("fingerprint", 64 - prefix_bits)
    popcount = F.bit_count(F.shiftleft("fingerprint", prefix_bits))
    bucketed = distinct_fingerprints.select(
        "fingerprint", prefix.alias("prefix"), popcount.alias("ones")
    )
    buckets = materialize(
        bucketed.groupBy("prefix", "ones").agg(
            F.ceil(F.count("*") / tile_size).alias("parts")
        )
    )
    tiles = (
        salted_join(bucketed, buckets, ["prefix", "ones"])
        .groupBy(
            _encode_tile_key(
                "prefix", "ones", F.pmod(F.xxhash64("fingerprint"), "parts")
            ).alias("tile")
        )
        .agg(F.collect_list("fingerprint"))
    )

    neighbours = buckets.select(
        "*", F.inline(_neighbour_offsets(radius, prefix_bits))
    ).withColumns(
        {
            "other_prefix": F.col("prefix").bitwiseXOR(F.col("flips")),
            "other_ones": F.col("ones") + F.col("more_ones"),
        }
    )
    pairs = (
        neighbours.join(
            buckets.toDF("other_prefix", "other_ones", "other_parts"),
            ["other_prefix", "other_ones"],
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))
        )
        .select(
            _encode_tile_key("prefix", "ones", F.col("part")).alias("tile"),
            _encode_tile_key("other_prefix", "other_ones", F.col("other_part")).alias(
                "other_tile"
            ),
        )
        .filter(F.col("tile") <= F.col("other_tile"))
    )
    # The comparison costs far more than its input size suggests, so AQE must not coalesce these partitions.
    n_partitions = int(
        distinct_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with_left = pairs.join(tiles.toDF("tile", "left"), "tile").repartition(
        n_partitions, "other_tile"
    )
    return with_left.join(tiles.toDF("other_tile", "right"), "other_tile").select(
        "left", "right"
    )


def _encode_tile_key(prefix_col: str, popcount_col: str, part: Column) -> Column:
    """Encode a tile key as a single integer. A struct key would be cast for each join and lose its partitioning."""
    return F.shiftleft(F.col(prefix_col) * 65 + F.col(popcount_col), _PART_BITS) + part


def _neighbour_offsets(radius: int, prefix_bits: int) -> Column:
    """Return every combination of prefix bit flips and popcount delta that fits within the radius."""
    offsets = [
        f"named_struct('flips', {sum(1 << bit for bit in flipped_bits)}L, 'more_ones', {popcount_delta})"
        for n_flips in range(radius + 1)
        for flipped_bits in combinations(range(prefix_bits), n_flips)
        for popcount_delta in range(n_flips - radius, radius - n_flips + 1)
    ]
    return F.expr(f"array({', '.join(offsets)})")


def _compare_tiles(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            a, b = _find_spanning_edges(
                *(tile.values.to_numpy().view(np.uint64) for tile in (left, right)),
                radius,
            )
            if len(a):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest of the matches between two tiles with union-find, at most one edge per fingerprint."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    for start in range(0, len(left), _BLOCK_ROWS):
        distances = np.bitwise_count(left[start : start + _BLOCK_ROWS, None] ^ right)
        if distances.min() > radius:
            continue
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        a = node_indices[start + rows]
        b = node_indices[len(left) + columns]
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return nodes[roots[has_parent]], nodes[has_parent]
