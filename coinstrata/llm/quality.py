"""Quality rules based on word and line repetition and on compression ratio bands for prose.

Repetitive text compresses far better than prose, and encoded or random text far worse. Short texts compress less
than long ones, so the limits depend on length. Fixed-size chunks catch junk that surrounding prose would mask.
These bands cover any prose; ``quality_limits`` tightens them for a given corpus.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from coinstrata.llm.words import (
    Words,
    ngram_hashes,
    apply_text_udf,
    mix_hash,
    segment_sums,
)

# Size in bytes, then the minimum and maximum ratio of compressed to raw size for prose of that size. The
# bands are wide enough for two-byte alphabets, which compress best, and for Chinese, which compresses worst.
PROSE_BANDS = (
    (16, 0.70, 1.70),
    (64, 0.55, 1.35),
    (256, 0.36, 1.05),
    (1024, 0.27, 0.77),
    (4096, 0.22, 0.69),
    (16384, 0.18, 0.63),
    (65536, 0.15, 0.59),
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 5
_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "n_bytes": "bigint",
    "compression_ratio": "double",
    "n_chunks": "bigint",
    "n_odd_chunks": "bigint",
    "reason": "string",
}


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Between the sizes in ``bands``, limits are interpolated on a logarithmic scale."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    zstd_level: int = 3

    def limits(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratios for the given text sizes."""
        band_sizes, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(band_sizes), min_ratios), np.interp(
            log_sizes, np.log(band_sizes), max_ratios
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and a pass/fail flag to each row, computed only from its full ``text``, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in 5-grams that occur more than once;
    - ``base_failed``: too few words, or too many repeated ones;
    - ``n_bytes``, ``compression_ratio``, ``n_chunks`` and ``n_odd_chunks`` (chunks outside the ratio band);
    - ``kept`` and, for rejected rows, ``reason`` (the first failed rule).

    Limits are inclusive. Null and empty texts get zero counts and a null ratio, and are rejected as too short.
    """
    result_type = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    metrics = apply_text_udf(partial(_compute_quality_metrics, rules), result_type)
    return docs.withColumns({name: metrics[name] for name in _METRIC_TYPES})


def _compute_quality_metrics(rules: QualityRules, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    compress = zstandard.ZstdCompressor(
        level=rules.zstd_level, write_content_size=False
    ).compress
    sizes = np.diff(words.offsets)
    ratio = np.array([len(compress(content)) for content in contents]) / np.maximum(
        sizes, 1
    )
    min_ratio, max_ratio = rules.limits(sizes)

    chunks = [_chunks(content, rules.chunk_bytes) for content in contents]
    min_bytes, max_bytes = (
        float(limit) * rules.chunk_bytes for limit in rules.limits(rules.chunk_bytes)
    )
    n_chunks = np.array([len(doc_chunks) for doc_chunks in chunks], np.int64)
    compressed_sizes = [
        [len(compress(chunk)) for chunk in doc_chunks] for doc_chunks in chunks
    ]
    n_outlier_chunks = np.array(
        [
            sum(not min_bytes <= size <= max_bytes for size in chunk_sizes)
            for chunk_sizes in compressed_sizes
        ],
        np.int64,
    )

    n_repeat_words = _count_repeated_words(words)
    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "odd_chunks": n_outlier_chunks > rules.max_odd_chunk_share * n_chunks,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    metrics = {
        "n_words": words.counts,
        "word_chars": segment_sums(
            words.in_word & (words.data >> 6 != 0b10), words.offsets
        ),
        "n_symbols": sizes
        - np.array(
            [len(content.translate(None, _SYMBOLS)) for content in contents], np.int64
        ),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(content) for content in contents], np.int64
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reason == "",
        "n_bytes": sizes,
        "compression_ratio": pa.array(ratio, mask=sizes == 0),
        "n_chunks": n_chunks,
        "n_odd_chunks": n_outlier_chunks,
        "reason": pa.array(reason, pa.string(), mask=reason == ""),
    }
    return pa.record_batch(metrics).to_struct_array()


def _chunks(content: bytes, size: int) -> list[bytes]:
    """Split content into chunks of exactly ``size`` bytes; the last may overlap. Shorter content yields no chunks."""
    last_start = len(content) - size
    starts = [*range(0, last_start, size), last_start] if last_start >= 0 else []
    return [content[start : start + size] for start in starts]


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams, sorting by hash to find candidates and verifying them word by word."""
    starts = words.ngram_starts(_REPEAT_NGRAM_SIZE)
    doc_word_hashes = mix_hash((words.rows << 32 | words.ids).view(np.uint64), 0)
    keys = ngram_hashes(doc_word_hashes, _REPEAT_NGRAM_SIZE)[starts]
    order = np.argsort(keys)
    candidates = np.flatnonzero(np.diff(keys[order]) == 0)
    left, right = (
        starts[order[candidates + offset], None] + np.arange(_REPEAT_NGRAM_SIZE)
        for offset in (0, 1)
    )
    is_match = (doc_word_hashes[left] == doc_word_hashes[right]).all(axis=1)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[left[is_match]] = is_repeated[right[is_match]] = True
    return segment_sums(is_repeated, words.bounds)
