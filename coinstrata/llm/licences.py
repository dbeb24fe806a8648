"""Licence detection: match passages against licence templates using the Dice coefficient of their word bigrams.

To reach a coefficient of ``t``, both the smaller bigram multiset and the intersection must be at least
``t / (2 - t)`` times the size of the larger multiset. This bound prunes nearly all templates for a document before
any passage is scored, and most of the remaining templates for each passage.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from coinstrata.llm.licence_templates import CATEGORIES, Template, default_templates
from coinstrata.llm.words import HashIndex, Words, ngram_hashes, apply_text_udf

# Spelling variants to normalise before matching.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
    "v": "version",
}
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "licence": "string",
            "category": "string",
            "dice": "double",
            "start": "int64",
            "end": "int64",
        }
    )
)


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Add columns for the ``licences`` detected in ``text`` and the most restrictive ``licence_category``.

    A passage is any contiguous span of words. Case, punctuation, comment markers and line breaks are ignored.
    Each match has ``licence``, ``category``, ``dice``, and the UTF-8 byte offsets ``start`` and ``end``. Overlaps
    are resolved by highest Dice coefficient, then longest passage, then earliest template.
    Null or unmatched texts get an empty array and a null category. No shuffle is required.
    """
    matcher = _LicenceMatcher(
        default_templates() if templates is None else templates, threshold
    )
    scanned = docs.withColumn(
        "licences",
        apply_text_udf(matcher.matches, from_arrow_type(_MATCHES_TYPE).simpleString()),
    )
    matched_categories = F.array_intersect(
        F.lit(list(CATEGORIES)), F.col("licences.category")
    )
    return scanned.withColumn(
        "licence_category", F.try_element_at(matched_categories, F.lit(-1))
    )


class _LicenceMatcher:
    def __init__(self, templates: Sequence[Template], threshold: float):
        variants, canonical = (
            Words(pa.array(list(terms))).hashes
            for terms in (_CANONICAL_SPELLINGS, _CANONICAL_SPELLINGS.values())
        )
        self._variants = HashIndex(variants)
        self._standard = canonical
        self._templates = list(templates)
        self._threshold = threshold
        self._least_ratio = threshold / (2 - threshold) - 1e-9

        words = Words(
            pa.array([template.text for template in templates], pa.string()),
            normalise=True,
        )
        bigrams = self._bigrams(words)
        self._sizes = np.maximum(words.counts - 1, 0)
        self._bags = [
            Counter(bigrams[start : start + size].tolist())
            for start, size in zip(words.bounds, self._sizes)
        ]
        prefixes = Words(
            pa.array([template.lead for template in templates], pa.string()),
            normalise=True,
        )
        prefix_bigrams = self._bigrams(prefixes).tolist()
        prefix_sizes = np.maximum(prefixes.counts - 1, 0)
        self._leads = [
            set(prefix_bigrams[start : start + size])
            for start, size in zip(prefixes.bounds, prefix_sizes)
        ]
        entries = [
            (bigram, idx, count)
            for idx, bag in enumerate(self._bags)
            for bigram, count in bag.items()
        ]
        entry_bigrams, self._entry_templates, self._entry_counts = (
            np.array(entries, np.uint64).reshape(-1, 3).T
        )
        self._known = np.unique(entry_bigrams)
        self._known_index = HashIndex(self._known)
        self._entry_index = HashIndex(entry_bigrams)

    def matches(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, normalise=True)
        bigrams = self._bigrams(words)
        matches_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, pairs in groupby(
            self._possible_templates(words, bigrams), itemgetter(0)
        ):
            matches_by_row[row] = self._best_passages(
                words, bigrams, row, [template_id for _, template_id in pairs]
            )
        return pa.array(matches_by_row, _MATCHES_TYPE)

    def _bigrams(self, words: Words) -> np.ndarray:
        hashes = words.vocabulary_hashes.copy()
        positions, variant_ids = self._variants.matches(hashes)
        hashes[positions] = self._standard[variant_ids]
        return ngram_hashes(hashes[words.ids], 2)

    def _possible_templates(self, words: Words, bigrams: np.ndarray) -> list[list[int]]:
        """Return candidate ``[row, template_id]`` pairs with enough bigram overlap across the whole text."""
        positions, bigram_ids = self._known_index.matches(bigrams)
        rows, bigram_ids = np.divmod(
            np.unique(words.rows[positions] * len(self._known) + bigram_ids),
            max(len(self._known), 1),
        )
        hits, entries = self._entry_index.matches(self._known[bigram_ids])
        pair_keys = rows[hits] * len(self._bags) + self._entry_templates[
            entries
        ].astype(int)
        unique_keys, pair_ids = np.unique(pair_keys, return_inverse=True)
        rows, template_ids = np.divmod(unique_keys, max(len(self._bags), 1))
        is_candidate = (
            np.bincount(pair_ids, self._entry_counts[entries])
            >= self._least_ratio * self._sizes[template_ids]
        )
        return np.stack(
            [rows[is_candidate], template_ids[is_candidate]], axis=1
        ).tolist()

    def _best_passages(
        self, words: Words, bigrams: np.ndarray, row: int, template_ids: list[int]
    ) -> list[tuple]:
        row_slice = slice(*words.bounds[row : row + 2])
        offset = words.offsets[row]
        byte_starts = words.starts[row_slice] - offset
        byte_ends = words.ends[row_slice] - offset
        is_covered = np.zeros(len(byte_starts), bool)
        selected = []
        candidates = self._similar_passages(
            bigrams[row_slice.start : row_slice.stop - 1], template_ids
        )
        for dice, start, end, template_id in sorted(
            candidates, key=lambda x: (-x[0], x[1] - x[2], x[3])
        ):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                template = self._templates[template_id]
                selected.append(
                    (
                        template.licence,
                        template.category,
                        dice,
                        byte_starts[start],
                        byte_ends[end - 1],
                    )
                )
        return sorted(selected, key=itemgetter(3))

    def _similar_passages(
        self, bigrams: np.ndarray, template_ids: list[int]
    ) -> Iterator[tuple]:
        """Yield ``(dice, start, end, template_id)`` for each match that starts and ends with a template bigram.

        Offsets are in words. Any other match contains one of these with a higher Dice coefficient.
        """
        positions, _ = self._known_index.matches(bigrams)
        all_hits = list(
            zip(positions.tolist(), bigrams[positions].tolist(), strict=True)
        )
        for template_id in template_ids:
            bag, size = self._bags[template_id], int(self._sizes[template_id])
            hits = [hit for hit in all_hits if hit[1] in bag]
            for hit_idx, (start, _) in enumerate(hits):
                stop_idx = bisect_right(
                    hits, start - 1 + size / self._least_ratio, key=itemgetter(0)
                )
                if stop_idx - hit_idx < size * self._least_ratio:
                    continue
                remaining_counts = dict(bag)
                overlap = 0
                has_non_prefix_hit = False
                for position, bigram in hits[hit_idx:stop_idx]:
                    if remaining_counts[bigram]:
                        remaining_counts[bigram] -= 1
                        overlap += 1
                        has_non_prefix_hit = (
                            has_non_prefix_hit or bigram not in self._leads[template_id]
                        )
                        dice = 2 * overlap / (position - start + 1 + size)
                        if has_non_prefix_hit and dice >= self._threshold:
                            yield dice, start, position + 2, template_id
