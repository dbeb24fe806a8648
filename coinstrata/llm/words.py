"""Vectorised word tokenisation and hashing with NumPy, plus helpers for processing texts in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

Batches = Iterator[pa.RecordBatch]

# Bounds memory per task, since intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 1 << 20
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A batch of texts tokenised into words and stored as flat arrays. Null texts have no words.

    Words are delimited by ASCII whitespace. With ``normalise``, punctuation is also a delimiter and words are
    case-folded. ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` begins at byte ``offsets[i]``
    and spans word indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, normalise: bool = False):
        self.normalise = normalise
        self.data, self.offsets = flatten_to_bytes(texts)
        self.in_word = (
            _is_alphanumeric(self.data)
            if normalise
            else (self.data != 32) & (self.data - 9 > 4)
        )
        is_text_boundary = np.zeros(len(self.data) + 1, bool)
        is_text_boundary[self.offsets] = True
        padded = np.concatenate([[False], self.in_word, [False]])
        self.starts = np.flatnonzero(padded[1:] & (is_text_boundary | ~padded[:-1]))
        self.ends = np.flatnonzero(padded[:-1] & (is_text_boundary | ~padded[1:]))
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self.in_word])]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()

    @cached_property
    def vocabulary(self) -> list[bytes]:
        """One entry per distinct raw token. Case folding may produce duplicate entries."""
        tokens = self._encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if not self.normalise:
            return tokens
        return [token.decode(errors="replace").casefold().encode() for token in tokens]

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary), np.uint64, len(self.vocabulary)
        )

    @cached_property
    def ids(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        return self.vocabulary_hashes[self.ids]

    def ngram_starts(self, length: int) -> np.ndarray:
        """Return the start indices of all n-grams of ``length`` words that do not cross a text boundary."""
        end_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one flat byte array, along with their boundary offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Flag bytes of ASCII alphanumerics and of all non-ASCII characters except Latin-1, general and CJK punctuation."""
    mask = ((data | 32) - 97 < 26) | (data - 48 < 10) | (data > 127)
    lead_offsets = np.flatnonzero(data[:-1] >= 0xC2)
    latin = lead_offsets[data[lead_offsets] == 0xC2]
    wide = lead_offsets[
        ((data[lead_offsets] | 1) == 0xE3) & (data[lead_offsets + 1] == 0x80)
    ]
    mask[
        np.concatenate(
            [latin, latin + 1, wide, wide + 1, np.minimum(wide + 2, len(data) - 1)]
        )
    ] = False
    return mask


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of each window of ``length`` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, length):
        combined *= GOLDEN
        combined += hashes[offset : offset + count]
    return combined


def mix_hash(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded, bijective hash function to 64-bit values."""
    mixed = (values ^ np.uint64(xxh3_64_intdigest(b"", seed))) * GOLDEN
    mixed ^= mixed >> np.uint64(32)
    return mixed * GOLDEN


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. ``bounds`` must run from 0 to ``len(values)``. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return sums


def positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and wherever any key differs from the previous row."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


class HashIndex:
    """Sorted index for hash lookups, with a bitmap prefilter that rejects most misses before the binary search."""

    _FLAG_BITS = 22

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]

    @cached_property
    def _flags(self) -> np.ndarray:
        flags = np.zeros(1 << self._FLAG_BITS, bool)
        flags[self._slots(self._sorted)] = True
        return flags

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._FLAG_BITS)).view(np.int64)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``hashes`` and the entry index of every match, ordered by position."""
        positions = np.flatnonzero(self._flags[self._slots(hashes)])
        starts = np.searchsorted(self._sorted, hashes[positions])
        counts = np.searchsorted(self._sorted, hashes[positions], "right") - starts
        return (
            np.repeat(positions, counts),
            self._order[np.repeat(starts, counts) + positions_in_groups(counts)],
        )


def row_slices(*columns: pa.Array) -> list[slice]:
    """Split rows into contiguous slices of at most ``SLICE_BYTES`` of text, not counting each slice's last row."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def slice_batches(batches: Iterable[pa.RecordBatch], *text_columns: str) -> Batches:
    """Split record batches into smaller batches of bounded text size."""
    for batch in batches:
        for rows in row_slices(*(batch[name] for name in text_columns)):
            yield batch[rows]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to size-bounded slices of a text column as an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in row_slices(texts)])

    return apply_in_slices(text)
