"""Substring deduplication: find passages that are near-duplicates of a passage in an earlier document.

1. Compact windows assign every window of ``min_words`` words a MinHash under each of several hash functions, and
   interval joins across the functions of an LSH band combine those into one signature per text span.
2. Each span is paired only with the span of the first document with the same signature, so a passage shared by a
   million documents produces just a million candidate pairs.
3. Both spans are extracted from their texts and verified by comparing shingles.
4. The first document may share a signature by chance without containing the passage. Unmatched windows are then
   compared against the other documents using prefix filtering: two similar windows must share one of their rarest
   shingles. Those are the join key instead of the signature, which a frequent line can give to many unrelated texts.
5. Each window is checked against its candidates in rounds of increasing size, until one matches or none remain.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coinstrata.llm.compact_windows import compute_signature_intervals
from coinstrata.llm.words import (
    Batches,
    Words,
    ngram_hashes,
    positions_in_groups,
    run_starts,
    slice_batches,
)
from coinstrata.operators.joins import salted_join
from coinstrata.sources.scratch import materialize, materialized

_SIGNATURE_SPANS_SCHEMA = "signature bigint, doc_id bigint, start int, end int, leads boolean, has_followers boolean"
_OWN = ("doc_id", "start", "end")
_SOURCE = ("source_id", "source_start", "source_end")
_SPAN_BOUND_AGGS = {
    "start": F.min,
    "end": F.max,
    "source_start": F.min,
    "source_end": F.max,
}
# Verification emits passage rows, which have a source, and outcome rows for windows starting from ``start`` to ``end``.
_PASSAGE = (*_OWN, *_SOURCE, "similarity")
_OUTCOME = (*_OWN, "outcome")
_MATCH_RESULTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*_OWN, *_SOURCE, "outcome"), pa.int64()),
        "similarity": pa.float64(),
    }
)
_UNTRIED, _UNMATCHED, _SIMILAR, _EQUAL = range(4)
# A segment is identified by its document id and start offset.
_SEGMENT_ID_COLUMNS = ["doc_id", "segment"]
_SEGMENTS_SCHEMA = (
    "doc_id bigint, segment bigint, text binary, unmatched array<boolean>"
)
_PREFIX_KEYS_SCHEMA = "doc_id bigint, segment bigint, start bigint, end bigint, shingle bigint, size int, rest int, seeks boolean"
_ROUND_GROWTH_FACTOR = 16.0
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WINDOWS_PER_BATCH = 20_000


@dataclass(frozen=True)
class PassageRule:
    """Two windows of ``min_words`` words match if their shingle sets have at least this Jaccard ``similarity``.

    Windows are compared if all MinHashes of one band agree, which always holds for identical windows. With the
    defaults, a single window at the threshold has a 95% chance, and a longer passage gets that chance many times.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in a window."""
        return self.min_words - self.shingle_words + 1

    @property
    def needed(self) -> int:
        """The number of shared shingles that guarantees two windows meet the similarity threshold."""
        return math.ceil(
            2 * self.width * self.similarity / (1 + self.similarity) - 1e-9
        )

    def is_met(
        self, overlap: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        return overlap >= self.similarity * union - 1e-9


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return one row per duplicate passage and source document (one with a smaller id) it was matched to.

    Columns: ``doc_id``, ``start`` and ``end`` (offsets in UTF-8 bytes, end exclusive), ``source_id``,
    ``source_start``, ``source_end``, and ``similarity``, a lower bound for the passage's least similar window.
    A passage is a chain of matching windows, trimmed of leading and trailing words missing from the source.
    Whitespace and repeats within a document are ignored. Null texts, short texts and rows without an id yield no
    passages. Rows that share an id must be exact duplicates and are counted once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    signature_spans = texts.mapInArrow(
        partial(_compute_signature_spans, rule), _SIGNATURE_SPANS_SCHEMA
    )
    with _shuffle_cleanup_enabled(spark):
        with materialized(signature_spans, spark) as materialized_spans:
            pairs = materialize(_generate_candidate_pairs(materialized_spans))
        match_results = _verify_pairs(_join_span_texts(pairs, texts), rule)
        segments = _get_unmatched_segments(match_results, texts, rule)
        match_results = reduce(
            DataFrame.unionByName, _match_in_rounds(segments, rule), match_results
        )
        return materialize(
            match_results.dropna(subset="source_id").select(*_PASSAGE).distinct()
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows of ``docs`` with ``passages`` removed from ``text``, keeping each only in its first document.

    Adds ``removed_bytes`` and ``source_ids``, the documents that contain the removed passages. Texts without
    passages, including nulls, are unchanged.
    """
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    retained_range = F.when(F.col("start") > F.col("reach"), F.struct("reach", "start"))
    retained_ranges = (
        passages.withColumn(
            "reach", F.coalesce(F.max("end").over(preceding_rows), F.lit(0))
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(retained_range)).alias("pieces"),
            F.max("end").alias("tail"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
    )
    rows = docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        F.col("text").cast("binary").alias("bytes"),
    )
    fragments = F.transform(
        "pieces",
        lambda bounds: _slice_content("bytes", bounds["reach"], bounds["start"]).cast(
            "string"
        ),
    )
    tail = _slice_content("bytes", F.col("tail"), F.length("bytes")).cast("string")
    text = F.coalesce(F.concat(F.array_join(fragments, ""), tail), "row.text")
    cleaned = rows.join(retained_ranges, "doc_id", "left").withColumn("text", text)
    result = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField(
            "removed_bytes",
            F.coalesce(F.length("bytes") - F.octet_length("text"), F.lit(0)).cast(
                "bigint"
            ),
        )
        .withField(
            "source_ids", F.coalesce("source_ids", F.array().cast("array<bigint>"))
        )
    )
    return cleaned.select(result.alias("row")).select("row.*")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each step's shuffle files once its result is materialized, to limit peak disk usage."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _slice_content(column_name: str, start: Column, end: Column) -> Column:
    return F.substring(column_name, (start + 1).cast("int"), (end - start).cast("int"))


def _compute_signature_spans(rule: PassageRule, batches: Batches) -> Batches:
    """Yield one row per document and signature. ``leads`` flags each signature's first document in a batch slice."""
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"])
        shingles = ngram_hashes(words.hashes, rule.shingle_words)
        ranges = words.bounds[:-1], words.bounds[1:] - rule.shingle_words + 1
        seeds = (
            np.arange(rule.bands * rule.hashes_per_band)
            .reshape(rule.bands, -1)
            .tolist()
        )
        band_intervals = [
            compute_signature_intervals(shingles, *ranges, rule.width, band_seeds)
            for band_seeds in seeds
        ]
        signature, first, last = map(np.concatenate, zip(*band_intervals, strict=True))
        if not len(signature):
            continue
        rows = words.rows[first]
        doc_id = batch["doc_id"].to_numpy()[rows]
        start = words.starts[first] - words.offsets[rows]
        end = words.ends[last + rule.min_words - 1] - words.offsets[rows]

        order = np.lexsort((doc_id, signature))
        group_starts = np.flatnonzero(run_starts(signature[order], doc_id[order]))
        first_indices = order[group_starts]
        is_leader = run_starts(signature[first_indices])
        signature_spans = {
            "signature": signature[first_indices].view(np.int64),
            "doc_id": doc_id[first_indices],
            "start": np.minimum.reduceat(start[order], group_starts).astype(np.int32),
            "end": np.maximum.reduceat(end[order], group_starts).astype(np.int32),
            "leads": is_leader,
            "has_followers": is_leader & ~np.append(is_leader[1:], True),
        }
        yield pa.record_batch(signature_spans).take(np.argsort(first_indices))


def _generate_candidate_pairs(signature_spans: DataFrame) -> DataFrame:
    """Pair each document with the first document of each of its signatures, merging the spans of each pair.

    To limit skew, only one row per batch slice is shuffled to a signature's partition. The remaining rows get their
    source through a join that adaptive query execution can split.
    """
    signature_window = (
        Window.partitionBy("signature")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    source_columns = dict(zip(_SOURCE, _OWN, strict=True))
    leaders = signature_spans.where("leads").withColumns(
        {
            name: F.first(column).over(signature_window)
            for name, column in source_columns.items()
        }
    )
    is_duplicate = F.col("doc_id") != F.col("source_id")
    leaders = materialize(leaders.where(is_duplicate | F.col("has_followers")))
    sources = materialize(
        leaders.where("has_followers").select("signature", *source_columns).distinct()
    )
    followers = signature_spans.where(~F.col("leads")).join(sources, "signature")
    return (
        leaders.unionByName(followers)
        .where(is_duplicate)
        .groupBy("doc_id", "source_id")
        .agg(
            *(agg_func(name).alias(name) for name, agg_func in _SPAN_BOUND_AGGS.items())
        )
    )


def _join_span_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add both spans as ``text`` and ``source_text``. One join extracts them all, so the corpus is shuffled once."""
    contents = texts.select(
        F.col("doc_id").alias("holder"), F.col("text").cast("binary")
    )
    pair_sides = pairs.withColumn("holder", F.explode(F.array("doc_id", "source_id")))
    is_target = F.col("holder") == F.col("doc_id")
    start, end = (
        F.when(is_target, F.col(name)).otherwise(F.col(f"source_{name}"))
        for name in ("start", "end")
    )
    span_texts = materialize(
        salted_join(pair_sides, contents, ["holder"]).withColumn(
            "text", _slice_content("text", start, end)
        )
    )
    sources = span_texts.where(~is_target).select(
        "doc_id", "source_id", F.col("text").alias("source_text")
    )
    return span_texts.where(is_target).join(sources, ["doc_id", "source_id"])


def _verify_pairs(pairs: DataFrame, rule: PassageRule) -> DataFrame:
    return materialize(
        pairs.mapInArrow(
            partial(_verify_batches, rule), from_arrow_schema(_MATCH_RESULTS_SCHEMA)
        )
    )


def _get_unmatched_segments(
    match_results: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the text of consecutive verified windows with no exact match, with an ``unmatched`` flag per window.

    No other windows are needed as candidates: a signature's first document has already been compared with all later
    ones, and an exact duplicate is represented by its source.
    """
    outcomes = (
        match_results.dropna(subset="outcome")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.array("outcome", "start", "end")).alias("outcomes"),
            F.min("outcome").alias("worst"),
        )
        .where(F.col("worst") < _EQUAL)
    )
    return materialize(
        texts.join(outcomes, "doc_id").mapInArrow(
            partial(_extract_segments, rule), _SEGMENTS_SCHEMA
        )
    )


def _extract_segments(rule: PassageRule, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        words, segments = Words(batch["text"]), []
        for row, doc in enumerate(batch.select(["doc_id", "outcomes"]).to_pylist()):
            word_slice = slice(*words.bounds[row : row + 2])
            offset = words.offsets[row]
            starts = words.starts[word_slice] - offset
            ends = words.ends[word_slice] - offset
            best_outcomes = np.full(len(starts), _UNTRIED)
            for outcome, first, last in sorted(doc["outcomes"]):
                best_outcomes[
                    starts.searchsorted(first) : starts.searchsorted(last) + 1
                ] = outcome
            boundaries = np.diff(
                (best_outcomes == _UNMATCHED) | (best_outcomes == _SIMILAR),
                prepend=False,
                append=False,
            )
            for first, stop in np.flatnonzero(boundaries).reshape(-1, 2):
                text = words.data[
                    offset + starts[first] : offset + ends[stop + rule.min_words - 2]
                ].tobytes()
                segments.append(
                    (
                        doc["doc_id"],
                        starts[first],
                        text,
                        best_outcomes[first:stop] == _UNMATCHED,
                    )
                )
        if segments:
            yield pa.record_batch(
                list(map(pa.array, zip(*segments, strict=True))),
                [*_SEGMENT_ID_COLUMNS, "text", "unmatched"],
            )


def _match_in_rounds(segments: DataFrame, rule: PassageRule) -> Iterator[DataFrame]:
    """Yield the match results of each round. Matched windows are excluded from the later, larger rounds."""
    probe_keys, index_keys = _build_probe_and_index_keys(
        _build_prefix_keys(segments, rule), rule
    )
    segment_ids = (
        probe_keys.select(*_SEGMENT_ID_COLUMNS)
        .union(index_keys.select("source_id", "source_segment"))
        .distinct()
    )
    texts = materialize(
        segments.join(segment_ids, _SEGMENT_ID_COLUMNS, "semi").select(
            *_SEGMENT_ID_COLUMNS, "text"
        )
    )
    source_texts = texts.toDF("source_id", "source_segment", "source_text")
    span_text_columns = {
        f"{side}text": _slice_content(
            f"{side}text",
            *(
                F.col(side + bound) - F.col(f"{side}segment")
                for bound in ("start", "end")
            ),
        )
        for side in ("", "source_")
    }
    for round_index in count():
        if probe_keys.isEmpty():
            return
        pairs = (
            probe_keys.join(
                index_keys.where(F.col("wave") == round_index),
                ["shingle", "source_size"],
            )
            .where(_passes_positional_filter(rule))
            .groupBy(*_SEGMENT_ID_COLUMNS, "source_id", "source_segment")
            .agg(
                F.collect_set("start").alias("runs"),
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in _SPAN_BOUND_AGGS.items()
                ),
            )
            .join(source_texts, ["source_id", "source_segment"])
            .join(texts, _SEGMENT_ID_COLUMNS)
        )
        match_results = _verify_pairs(pairs.withColumns(span_text_columns), rule)
        yield match_results
        matched = (
            match_results.where(F.col("outcome") > _UNMATCHED)
            .select(*_OWN)
            .toDF("matched_id", "first", "last")
        )
        is_matched = (F.col("doc_id") == F.col("matched_id")) & F.col("start").between(
            F.col("first"), F.col("last")
        )
        probe_keys = materialize(
            probe_keys.where(F.col("last_wave") > round_index).join(
                matched, is_matched, "anti"
            )
        )


def _passes_positional_filter(rule: PassageRule) -> Column:
    """Check the overlap bound: if the key is two windows' rarest shared shingle, overlap is at most either ``rest``."""
    max_overlap = F.least("rest", "source_rest")
    return (F.col("source_id") < F.col("doc_id")) & rule.is_met(
        max_overlap, F.col("size") + F.col("source_size") - max_overlap
    )


def _build_probe_and_index_keys(
    keys: DataFrame, rule: PassageRule
) -> tuple[DataFrame, DataFrame]:
    """Return the probe keys of unmatched windows and all their index entries, each with its round (``wave``).

    A key's first document is in round 0. The others are assigned to rounds by hash, so no task has to sort them all.
    """

    def get_round(position: Column) -> Column:
        return 1 + F.floor(F.log(_ROUND_GROWTH_FACTOR, position))

    group_columns = ["shingle", "source_size"]
    source_columns = (
        F.col(name).alias(f"source_{name}")
        for name in ("segment", "start", "end", "size", "rest")
    )
    all_index_keys = keys.where(~F.col("seeks")).select(
        "shingle", F.col("doc_id").alias("source_id"), *source_columns
    )
    bounds = F.min("source_id").alias("source_id"), F.max("source_rest").alias(
        "source_rest"
    )
    group_stats = materialize(
        all_index_keys.groupBy(*group_columns).agg(
            *bounds, F.count("*").alias("members")
        )
    )
    probe_keys = materialize(
        keys.where("seeks")
        .join(group_stats, "shingle")
        .where(_passes_positional_filter(rule))
        .select(
            *_OWN,
            "segment",
            "size",
            "rest",
            *group_columns,
            "members",
            F.col("source_id").alias("first_id"),
        )
        .withColumn("last_wave", get_round(F.col("members")))
    )
    hash_position = 1 + F.floor((F.hash("source_id") / 2**32 + 0.5) * F.col("members"))
    index_keys = (
        all_index_keys.join(
            materialize(
                probe_keys.select(*group_columns, "members", "first_id").distinct()
            ),
            group_columns,
        )
        .withColumn(
            "wave",
            F.when(F.col("source_id") == F.col("first_id"), 0).otherwise(
                get_round(hash_position)
            ),
        )
        .drop("members", "first_id")
    )
    return probe_keys, materialize(index_keys)


def _build_prefix_keys(segments: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each window's prefix filter keys: its rarest shingles, one more than a similar window can be missing.

    ``size`` is the window's distinct shingle count, and ``rest`` counts those from the key onward, rarest first.
    Unmatched windows get their own probe rows, flagged by ``seeks``. Each of the other rows is an index entry
    covering all windows of a segment with that key and size.
    """
    shingles = segments.drop("unmatched").mapInArrow(
        partial(_extract_segment_shingles, rule),
        "doc_id bigint, segment bigint, shingle bigint",
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("uses"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
        )
        .where(F.col("first_id") < F.col("last_id"))
        .drop("last_id")
    )
    shingle_stats = F.collect_list(F.struct("shingle", "uses", "first_id")).alias(
        "shared"
    )
    segments_with_stats = segments.join(
        shingles.join(shared_shingles, "shingle")
        .groupBy(*_SEGMENT_ID_COLUMNS)
        .agg(shingle_stats),
        _SEGMENT_ID_COLUMNS,
    )
    return materialize(
        segments_with_stats.mapInArrow(
            partial(_select_prefix_keys, rule), _PREFIX_KEYS_SCHEMA
        )
    )


def _extract_segment_shingles(rule: PassageRule, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"])
        positions = words.ngram_starts(rule.shingle_words)
        shingles = ngram_hashes(words.hashes, rule.shingle_words)[positions].view(
            np.int64
        )
        yield batch.select(_SEGMENT_ID_COLUMNS).take(
            words.rows[positions]
        ).append_column("shingle", pa.array(shingles))


def _select_prefix_keys(rule: PassageRule, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        words, shingle_stats = Words(batch["text"]), batch["shared"].flatten()
        shingles, shingle_ids = np.unique(
            ngram_hashes(words.hashes, rule.shingle_words).view(np.int64),
            return_inverse=True,
        )
        stats_indices = _find_first_indices(
            shingles, shingle_stats.field("shingle").to_numpy()
        )
        frequencies = np.where(
            stats_indices >= 0, shingle_stats.field("uses").to_numpy()[stats_indices], 0
        )
        first_id = np.where(
            stats_indices >= 0,
            shingle_stats.field("first_id").to_numpy()[stats_indices],
            np.iinfo(np.int64).max,
        )
        frequency_order = np.argsort(frequencies, kind="stable")
        ranks = sliding_window_view(
            np.argsort(frequency_order).astype(np.int32)[shingle_ids], rule.width
        )

        doc_id, segment = (
            batch[name].to_numpy()[words.rows] for name in _SEGMENT_ID_COLUMNS
        )
        offset_shift = segment - words.offsets[words.rows]
        window_counts = _count_first_occurrence_windows(shingle_ids, rule.width)
        sizes, shared_counts, earlier_counts = (
            _count_distinct_per_window(np.flatnonzero(mask), window_counts, len(ranks))
            for mask in (
                window_counts,
                frequencies[shingle_ids],
                first_id[shingle_ids] < doc_id[: len(shingle_ids)],
            )
        )
        windows = words.ngram_starts(rule.min_words)
        is_probe = rule.is_met(earlier_counts, sizes)
        is_probe[windows] &= batch["unmatched"].flatten().to_numpy(zero_copy_only=False)
        windows = windows[rule.is_met(shared_counts[windows], sizes[windows])]
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            window_batch = windows[start : start + _WINDOWS_PER_BATCH]
            sorted_ids = frequency_order[np.sort(ranks[window_batch])]
            is_distinct = np.diff(sorted_ids, prepend=-1) != 0
            suffix_sizes = sizes[window_batch, None] + 1 - is_distinct.cumsum(axis=1)
            is_key = (
                is_distinct
                & (frequencies[sorted_ids] > 0)
                & rule.is_met(suffix_sizes, sizes[window_batch, None])
            )
            key_windows = window_batch[np.nonzero(is_key)[0]]
            key_ids = sorted_ids[is_key]
            keys = {
                "doc_id": doc_id[key_windows],
                "segment": segment[key_windows],
                "start": words.starts[key_windows] + offset_shift[key_windows],
                "end": words.ends[key_windows + rule.min_words - 1]
                + offset_shift[key_windows],
                "shingle": shingles[key_ids],
                "size": sizes[key_windows].astype(np.int32),
                "rest": suffix_sizes[is_key].astype(np.int32),
                "seeks": is_probe[key_windows]
                & (first_id[key_ids] < doc_id[key_windows]),
            }
            max_earlier_overlap = np.minimum(
                keys["rest"], earlier_counts[key_windows]
            ).astype(np.int32)
            yield pa.record_batch(keys | {"rest": max_earlier_overlap}).filter(
                keys["seeks"]
            )
            yield _aggregate_index_keys(keys)


def _aggregate_index_keys(keys: dict[str, np.ndarray]) -> pa.RecordBatch:
    group_columns = [keys[name] for name in ("size", "shingle", "segment", "doc_id")]
    order = np.lexsort(group_columns)
    group_starts = np.flatnonzero(
        run_starts(*(column[order] for column in group_columns))
    )
    first_values = {name: column[order[group_starts]] for name, column in keys.items()}
    max_values = {
        name: np.maximum.reduceat(keys[name][order], group_starts)
        for name in ("end", "rest")
    }
    return pa.record_batch(
        first_values | max_values | {"seeks": np.zeros(len(group_starts), bool)}
    )


def _count_first_occurrence_windows(shingles: np.ndarray, width: int) -> np.ndarray:
    """For each position, count the windows in which it is the first occurrence of its shingle."""
    order = np.argsort(shingles, kind="stable")
    duplicates = np.flatnonzero(~run_starts(shingles[order]))
    window_counts = np.full(len(shingles), width)
    window_counts[order[duplicates]] = np.minimum(
        order[duplicates] - order[duplicates - 1], width
    )
    return window_counts


def _count_distinct_per_window(
    positions: np.ndarray, window_counts: np.ndarray, num_windows: int
) -> np.ndarray:
    """Count each window's distinct shingles from a subset, given all ``positions`` at which that subset occurs."""
    increments = np.bincount(
        np.maximum(positions + 1 - window_counts[positions], 0), minlength=num_windows
    )
    return np.cumsum(
        increments[:num_windows]
        - np.bincount(positions + 1, minlength=num_windows)[:num_windows]
    )


class _CandidateSpans:
    """The tokenized and hashed spans for one side of a batch of candidate pairs."""

    def __init__(self, texts: pa.Array, starts: pa.Array, rule: PassageRule):
        self._rule = rule
        self._words = Words(texts)
        self._shift = starts.to_numpy() - self._words.offsets[:-1]
        self._hashes = {
            size: ngram_hashes(self._words.hashes, size)
            for size in (rule.shingle_words, rule.min_words)
        }

    def ngrams(self, row: int, size: int) -> np.ndarray:
        first, stop = self._words.bounds[row : row + 2]
        return self._hashes[size][first : max(stop - size + 1, first)]

    @cached_property
    def _reaches(self) -> np.ndarray:
        return _count_first_occurrence_windows(
            self._hashes[self._rule.shingle_words], self._rule.width
        )

    def reach(self, row: int) -> np.ndarray:
        first, stop = self._words.bounds[row : row + 2]
        return self._reaches[first : stop - self._rule.shingle_words + 1]

    def byte_span(
        self, row: int, first: np.ndarray | int, last: np.ndarray | int
    ) -> tuple:
        """Return the start and end byte offsets in the document of shingles ``first`` through ``last``."""
        words = self._words
        offset = self._words.bounds[row]
        start = words.starts[offset + first]
        end = words.ends[offset + last + self._rule.shingle_words - 1]
        return start + self._shift[row], end + self._shift[row]


def _verify_batches(rule: PassageRule, batches: Batches) -> Batches:
    """Verify all windows of each span or, if there is a ``runs`` column, only those starting at its offsets."""
    for batch in slice_batches(batches, "text", "source_text"):
        target = _CandidateSpans(batch["text"], batch["start"], rule)
        source = _CandidateSpans(batch["source_text"], batch["source_start"], rule)
        passages, outcomes = [], []
        for row, pair in enumerate(batch.select(["doc_id", "source_id"]).to_pylist()):
            source_positions = _find_first_indices(
                target.ngrams(row, rule.shingle_words),
                source.ngrams(row, rule.shingle_words),
            )
            target_windows = target.ngrams(row, rule.min_words)
            source_windows = source.ngrams(row, rule.min_words)
            exact_matches = _find_first_indices(target_windows, source_windows)
            overlap, match_indices = _find_fast_path_matches(
                rule, source_positions, exact_matches, len(source_windows)
            )
            similarity = np.where(
                overlap >= rule.needed, overlap / (2 * rule.width - overlap), 0
            )
            starts, _ = target.byte_span(row, np.arange(len(target_windows)), 0)
            is_unmatched = similarity == 0
            if "runs" in batch.schema.names:
                is_requested = np.isin(starts, batch["runs"][row].values.to_numpy())
                similarity = similarity * is_requested
                is_unmatched = is_unmatched & is_requested
            if is_unmatched.any():
                for window, closest, jaccard in _find_closest_windows(
                    rule, target, source, row, source_positions, is_unmatched
                ):
                    match_indices[window], similarity[window] = closest, jaccard

            matched = np.flatnonzero(similarity)
            for windows in filter(
                len,
                np.split(
                    matched, np.flatnonzero(np.diff(matched) > rule.min_words) + 1
                ),
            ):
                shingle_bounds = (
                    windows[0]
                    + np.flatnonzero(
                        source_positions[windows[0] : windows[-1] + rule.width] >= 0
                    )[[0, -1]]
                )
                source_span = source.byte_span(
                    row,
                    match_indices[windows].min(),
                    match_indices[windows].max() + rule.width - 1,
                )
                passage = pair["doc_id"], *target.byte_span(row, *shingle_bounds)
                passages.append(
                    (
                        *passage,
                        pair["source_id"],
                        *source_span,
                        similarity[windows].min(),
                    )
                )

            outcome = np.where(
                similarity > 0,
                np.where(exact_matches >= 0, _EQUAL, _SIMILAR),
                _UNMATCHED,
            )
            for first, stop in pairwise(
                [*np.flatnonzero(run_starts(outcome)), len(outcome)]
            ):
                outcomes.append(
                    (pair["doc_id"], starts[first], starts[stop - 1], outcome[first])
                )
        yield _build_results_batch(passages, _PASSAGE)
        yield _build_results_batch(outcomes, _OUTCOME)


def _build_results_batch(
    rows: list[tuple], column_names: tuple[str, ...]
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(column_names, row, strict=True)) for row in rows],
        _MATCH_RESULTS_SCHEMA,
    )


def _find_fast_path_matches(
    rule: PassageRule,
    source_positions: np.ndarray,
    exact_matches: np.ndarray,
    num_source_windows: int,
) -> tuple[np.ndarray, ...]:
    """Return the shingle overlap and source window index for each window that matches without a full search.

    ``source_positions`` and ``exact_matches`` give the first source index of each shingle and each whole window.
    A window with no exact match qualifies if enough of its distinct shingles fall within a single source window.
    """
    match_indices = exact_matches.copy()
    overlap = np.where(match_indices >= 0, rule.width, 0)
    cumulative_hits = np.concatenate([[0], np.cumsum(source_positions >= 0)])
    candidates = np.flatnonzero(
        (cumulative_hits[rule.width :] - cumulative_hits[: -rule.width] >= rule.needed)
        & (match_indices < 0)
    )
    for start in range(0, len(candidates), _WINDOWS_PER_BATCH):
        window_batch = candidates[start : start + _WINDOWS_PER_BATCH]
        sorted_positions = np.sort(
            sliding_window_view(source_positions, rule.width)[window_batch]
        )
        sorted_positions[:, 1:][
            sorted_positions[:, 1:] == sorted_positions[:, :-1]
        ] = -1
        sorted_positions.sort()
        for overlap_size in range(rule.needed, rule.width + 1):
            min_positions = sorted_positions[:, : rule.width - overlap_size + 1]
            max_positions = sorted_positions[:, overlap_size - 1 :]
            source_starts = np.where(
                max_positions - min_positions < rule.width, min_positions, -1
            ).max(axis=1)
            is_match = source_starts >= 0
            overlap[window_batch[is_match]] = overlap_size
            match_indices[window_batch[is_match]] = np.minimum(
                source_starts[is_match], num_source_windows - 1
            )
    return overlap, match_indices


def _find_closest_windows(
    rule: PassageRule,
    target: _CandidateSpans,
    source: _CandidateSpans,
    row: int,
    source_positions: np.ndarray,
    mask: np.ndarray,
) -> Iterator[tuple[int, int, float]]:
    """Yield each matching window in ``mask`` with its closest source window and their exact Jaccard similarity."""
    window_counts = target.reach(row)
    sizes = _count_distinct_per_window(
        np.arange(len(window_counts)), window_counts, len(mask)
    )
    max_overlap = _count_distinct_per_window(
        np.flatnonzero(source_positions >= 0), window_counts, len(mask)
    )
    if not (mask & rule.is_met(max_overlap, sizes)).any():
        return
    source_window_counts = source.reach(row)
    source_shingles = source.ngrams(row, rule.shingle_words)
    source_sizes = _count_distinct_per_window(
        np.arange(len(source_window_counts)),
        source_window_counts,
        len(source_window_counts) - rule.width + 1,
    )
    candidates = np.flatnonzero(
        mask
        & rule.is_met(
            max_overlap, sizes + np.maximum(source_sizes.min() - max_overlap, 0)
        )
    )
    order = np.argsort(source_shingles)
    sorted_source_shingles = source_shingles[order]
    shingles = target.ngrams(row, rule.shingle_words)
    match_cache = {}
    for window, window_hash in zip(
        candidates.tolist(),
        target.ngrams(row, rule.min_words)[candidates].tolist(),
        strict=True,
    ):
        if window_hash not in match_cache:
            distinct_shingles = np.unique(shingles[window : window + rule.width])
            first = sorted_source_shingles.searchsorted(distinct_shingles)
            counts = (
                sorted_source_shingles.searchsorted(distinct_shingles, "right") - first
            )
            hit_positions = order[
                np.repeat(first, counts) + positions_in_groups(counts)
            ]
            search_start = max(hit_positions.min() - rule.width + 1, 0)
            nearby_sizes = source_sizes[search_start : hit_positions.max() + 1]
            overlap = _count_distinct_per_window(
                hit_positions - search_start,
                source_window_counts[search_start:],
                len(nearby_sizes),
            )
            jaccard = overlap / (len(distinct_shingles) + nearby_sizes - overlap)
            match_cache[window_hash] = search_start + jaccard.argmax(), jaccard.max()
        closest, similarity = match_cache[window_hash]
        if rule.is_met(similarity, 1):
            yield window, closest, similarity


def _find_first_indices(queries: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each query hash's first occurrence in ``values``, or -1 if it is absent."""
    if not len(values):
        return np.full(len(queries), -1, np.int32)
    order = np.argsort(values, kind="stable")
    nearest = order[
        np.minimum(np.searchsorted(values[order], queries), len(values) - 1)
    ]
    return np.where(values[nearest] == queries, nearest, -1).astype(np.int32)
