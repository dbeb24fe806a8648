"""Benchmark decontamination: find documents that contain an approximate match of a benchmark item.

An item that allows ``k`` word edits is split into ``k + 1`` pieces. By the pigeonhole principle, every match
contains at least one piece unchanged. Only the text around these exact hits is verified, using the bit-parallel
edit distance algorithm of Myers (1999). The corpus is scanned without a shuffle.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coinstrata.llm.words import (
    Batches,
    HashIndex,
    Words,
    ngram_hashes,
    run_starts,
    slice_batches,
)
from coinstrata.sources.scratch import materialize

_MATCH_COLUMNS = ("item_id", "distance", "item_words", "start", "end")


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds: a span matches an item if it is within ``floor(error_rate * item word count)`` edits.

    An edit is a word insertion, deletion or substitution. Case and punctuation are ignored. Items with fewer than
    ``min_item_words`` words, such as "Yes", are too short to indicate contamination and never match.
    """

    error_rate: float = 0.2
    min_item_words: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_item_words < 1:
            raise ValueError(
                "error_rate must be at least 0 and below 1, and min_item_words at least 1"
            )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per matching pair of a ``docs`` row and a benchmark item in ``items`` (``item_id``, ``text``).

    Columns: ``doc_id``, ``item_id``, the minimum word edit ``distance``, ``item_words``, and the UTF-8 byte offsets
    ``start`` and ``end`` of the first, shortest match at that distance. Null and empty texts on either side never
    match. Items are deduplicated and sent to tasks in blocks of about ``block_bytes``, with one corpus scan per block.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *_MATCH_COLUMNS))
    unique_items = materialize(
        items.select(F.col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    block_matches = [
        materialize(
            texts.mapInArrow(
                partial(_match_benchmark_items, _PieceIndex(block, rule)), schema
            )
        )
        for block in _iter_item_blocks(unique_items.toLocalIterator(), block_bytes)
    ]
    return reduce(DataFrame.union, block_matches)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop contaminated documents, keeping all columns. Rows sharing a ``doc_id``, even null, are dropped together."""
    matches = find_contamination(docs, items, rule)
    return docs.join(matches, docs["doc_id"].eqNullSafe(matches["doc_id"]), "left_anti")


def find_closest_match(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        best_match = min(best_match, (distance, end))
    return best_match


def _iter_item_blocks(items: Iterable[Row], block_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more blocks of items. Only a single-item block can exceed ``block_bytes``."""
    block, current_bytes = [], 0
    for item in items:
        item_bytes = len(item.text.encode())
        if block and current_bytes + item_bytes > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append(item)
        current_bytes += item_bytes
    yield block


class _PieceIndex:
    """Hash index over the pieces of a block of benchmark items, grouped by piece length in words."""

    def __init__(self, items: list[Row], rule: MatchRule):
        words = Words(
            pa.array([item.text for item in items], pa.large_string()), normalise=True
        )
        self.item_ids = [item.item_id for item in items]
        self.budgets = np.floor(words.counts * rule.error_rate + 1e-9).astype(np.int64)
        self._hashes = words.hashes
        self._bounds = words.bounds
        starts_by_length = defaultdict(list)
        for item in np.flatnonzero(words.counts >= rule.min_item_words):
            n_pieces = self.budgets[item] + 1
            for start, end in pairwise(
                words.bounds[item]
                + np.arange(n_pieces + 1) * words.counts[item] // n_pieces
            ):
                starts_by_length[int(end - start)].append(start)
        self._pieces = {
            length: (
                HashIndex(ngram_hashes(words.hashes, length)[starts]),
                np.array(starts),
                words.rows[starts],
            )
            for length, starts in starts_by_length.items()
        }

    def words_of(self, item: int) -> list[int]:
        return self._hashes[self._bounds[item] : self._bounds[item + 1]].tolist()

    def regions(self, words: Words) -> list[list[int]]:
        """Return candidate word ranges around exact piece hits as ``[row, item, start, end]``, merging overlaps."""
        hits = [np.empty((4, 0), np.int64)]
        for length, (index, piece_starts, piece_items) in self._pieces.items():
            positions, piece_ids = index.matches(ngram_hashes(words.hashes, length))
            row = words.rows[positions]
            item = piece_items[piece_ids]
            shift = positions - piece_starts[piece_ids]
            start = np.maximum(
                self._bounds[item] + shift - self.budgets[item], words.bounds[row]
            )
            end = np.minimum(
                self._bounds[item + 1] + shift + self.budgets[item],
                words.bounds[row + 1],
            )
            hits.append(np.stack([row, item, start, end]))
        all_hits = np.concatenate(hits, axis=1)
        row, item, start, end = all_hits[:, np.lexsort(all_hits[::-1])]
        offsets = np.flatnonzero(run_starts(row, item) | (start > np.roll(end, 1)))
        return np.stack(
            [
                row[offsets],
                item[offsets],
                start[offsets],
                np.maximum.reduceat(end, offsets),
            ],
            axis=1,
        ).tolist()


def _match_benchmark_items(index: _PieceIndex, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"], normalise=True)
        best_matches: dict[tuple[int, int], tuple[int, ...]] = {}
        for row, item, start, stop in index.regions(words):
            pattern = index.words_of(item)
            region = words.hashes[start:stop].tolist()
            distance, end = find_closest_match(pattern, region)
            if distance <= index.budgets[item]:
                _, length = find_closest_match(pattern[::-1], reversed(region[:end]))
                span = (
                    np.array(
                        [
                            words.starts[start + end - length],
                            words.ends[start + end - 1],
                        ]
                    )
                    - words.offsets[row]
                )
                match = (distance, len(pattern), *span.tolist())
                best_matches[row, item] = min(
                    match, best_matches.get((row, item), match)
                )
        if best_matches:
            matches = [
                (index.item_ids[item], *match)
                for (_, item), match in best_matches.items()
            ]
            columns = [
                pa.array(column, pa.int64()) for column in zip(*matches, strict=True)
            ]
            doc_ids = batch["doc_id"].take([row for row, _ in best_matches])
            yield pa.record_batch(
                [doc_ids, *columns], names=["doc_id", *_MATCH_COLUMNS]
            )
