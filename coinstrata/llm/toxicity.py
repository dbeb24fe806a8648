"""Toxicity scoring with a bidirectional gated recurrent network with attention, trained in NumPy.

Each word is represented by byte trigram embeddings and a word embedding. Two additional evidence features measure
how strongly the word and its stem (prefix) are associated with toxicity in the labelled texts. Texts are split into
overlapping windows, and a text's score is its maximum window score. Labels are only available at the text level, so
each training pass first selects the highest-scoring window of every text and then trains on those windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from coinstrata.llm import recurrent
from coinstrata.llm.words import (
    Words,
    flatten_to_bytes,
    ngram_hashes,
    apply_text_udf,
    positions_in_groups,
    row_slices,
    run_starts,
    mix_hash,
)
from coinstrata.sources.scratch import materialize

_TRIGRAM_BITS = 14
_WINDOWS_AT_ONCE = 256
# Smoothing pseudo-count: treat each word as if it also occurred in this many texts at the base toxicity rate.
_PRIOR_TEXTS = 4
_EVIDENCE_SCALE = 4
_STEM_BYTES = 6
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions, training schedule and sample size limits.

    Texts are sampled by hash, up to ``texts_per_label`` texts and ``bytes_per_label`` bytes for each label.
    ``label_noise`` is the assumed fraction of incorrect labels, which keeps the model from memorising noisy ones.
    """

    texts_per_label: int = 2500
    bytes_per_label: int = 8 << 20
    window_words: int = 32
    stride_words: int = 24
    word_features: int = 7
    character_features: int = 8
    hidden: int = 8
    passes: int = 3
    steps_per_pass: int = 70
    batch_size: int = 96
    rate: float = 0.02
    embedding_rate: float = 0.3
    label_noise: float = 0.05
    seed: int = 7


@dataclass
class ToxicityModel:
    """Toxicity classifier with its embedding and evidence lookup tables.

    ``known_words`` holds sorted word and stem hashes. Row ``i + 1`` of the word tables maps to ``known_words[i]``.
    """

    settings: TrainingConfig
    known_words: np.ndarray
    evidence: np.ndarray
    word_vectors: np.ndarray
    trigram_vectors: np.ndarray
    weights: recurrent.Weights

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text, or 0 for a text with no words."""
        words = Words(texts, normalise=True)
        windows = _Windows(words, self.settings)
        table_rows = self.table_rows(words)
        evidence = self.evidence[table_rows].take(words.ids, axis=0)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits,
            windows.rows,
            self.window_logits(words, windows, table_rows[:, 0], evidence),
        )
        return pa.array(recurrent.sigmoid(max_logits))

    def table_rows(self, words: Words) -> np.ndarray:
        """Return the lookup table rows for each vocabulary word and its stem, or 0 if out of vocabulary."""
        hashes = _hash_words_and_stems(words)
        rows = np.searchsorted(self.known_words, hashes, "right")
        return np.where(
            np.append(np.uint64(0), self.known_words)[rows] == hashes, rows, 0
        )

    def embed(self, word_rows: np.ndarray, trigrams: "_Trigrams") -> np.ndarray:
        """Build one input vector per word, reserving the first two features for evidence."""
        char_vectors = np.add.reduceat(
            self.trigram_vectors.take(trigrams.buckets, axis=1), trigrams.starts, axis=1
        )
        parts = [
            np.zeros((len(word_rows), 2)),
            self.word_vectors[word_rows],
            (char_vectors * trigrams.scale).T,
        ]
        return np.concatenate(parts, axis=1, dtype=np.float32)

    def window_logits(
        self,
        words: Words,
        windows: "_Windows",
        word_rows: np.ndarray,
        evidence: np.ndarray,
    ) -> np.ndarray:
        vectors = self.embed(
            word_rows, _Trigrams(pa.array(words.vocabulary, pa.large_binary()))
        )
        logits = np.empty(len(windows.rows))
        for start in range(0, len(logits), _WINDOWS_AT_ONCE):
            batch_slice = slice(start, start + _WINDOWS_AT_ONCE)
            positions, mask = windows.places(batch_slice)
            inputs = _build_inputs(
                vectors, words.ids[positions], evidence.take(positions, axis=0), mask
            )
            logits[batch_slice] = recurrent.forward(self.weights, inputs, mask).logits
        return logits


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return a predicate selecting the 20% of documents held out from training for evaluation."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of the texts labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Held-out documents, other label values and texts with no words are excluded. A text with conflicting labels
    is treated as toxic. If either class is missing, the model predicts a constant score: near 1 if it was trained
    only on toxic texts, and near 0 otherwise. Training is deterministic for the same input rows.
    """
    train_labels = labels.filter(F.col("toxic").isin(0, 1) & ~is_held_out()).select(
        "doc_id", "toxic"
    )
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).filter(
        F.col("text") != ""
    )
    sizes = texts.select("doc_id", "key", F.octet_length("text").alias("size")).join(
        train_labels, "doc_id"
    )
    labelled = materialize(
        sizes.groupBy("key").agg(
            *(F.max(name).alias(name) for name in ("toxic", "size", "doc_id"))
        )
    )
    label_counts = dict(labelled.groupBy("toxic").count().collect())

    strata = [
        labelled.filter(F.col("toxic") == label)
        .orderBy("key")
        .limit(settings.texts_per_label)
        for label in (0, 1)
    ]
    candidates = (
        strata[0].union(strata[1]).filter(F.col("size") <= settings.bytes_per_label)
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("key"))
    selected = candidates.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= settings.bytes_per_label
    )
    sample = (
        texts.join(F.broadcast(selected), ["doc_id", "key"])
        .select("key", "text", "toxic")
        .distinct()
    )
    sorted_sample = sample.toArrow().sort_by("key")
    odds = (label_counts.get(1, 0) + 0.01) / (label_counts.get(0, 0) + 1)
    return fit(
        sorted_sample["text"].combine_chunks(),
        sorted_sample["toxic"].to_numpy(),
        odds,
        settings,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, over the full ``text``) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Null texts and texts with no words score 0. No shuffle is required.
    """
    scored = docs.withColumn("score", apply_text_udf(model.scores, "double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(apply_text_udf(model.scores, "double") < threshold)


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    odds: float,
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train in memory with class-balanced sampling, then adjust the bias for the corpus's prior ``odds``."""
    rng = np.random.default_rng(settings.seed)
    unique_indices = _deduplicate_by_minhash(texts, labels)
    sample = _TrainingSample(texts.take(unique_indices), labels[unique_indices])
    model = ToxicityModel(
        settings,
        sample.known_words,
        sample.evidence(*sample.counts),
        np.zeros((len(sample.known_words) + 1, settings.word_features), np.float32),
        np.zeros((settings.character_features, 1 << _TRIGRAM_BITS), np.float32),
        recurrent.init_weights(
            2 + settings.word_features + settings.character_features,
            settings.hidden,
            rng,
        ),
    )
    if 0 < sample.labels.sum() < len(sample.labels):
        optimiser = recurrent.Adam(model.weights)
        sampling_probs = 0.5 / np.bincount(sample.labels)[sample.labels]
        lr_schedule = np.linspace(
            1, 0.1, settings.passes * settings.steps_per_pass
        ).reshape(settings.passes, -1)
        for pass_index, lr_scales in enumerate(lr_schedule):
            examples = sample.worst_windows(model, by_evidence=pass_index == 0)
            for lr_scale in lr_scales:
                batch = rng.choice(
                    len(sampling_probs), settings.batch_size, p=sampling_probs
                )
                _train_step(
                    model,
                    optimiser,
                    examples,
                    batch,
                    sample.labels[batch],
                    float(lr_scale),
                )
    model.weights["bias"] += np.log(odds)
    return model


class _Windows:
    """Sliding windows covering every word of each text. Only texts shorter than one window need padding."""

    def __init__(self, words: Words, settings: TrainingConfig):
        max_offsets = np.maximum(words.counts - settings.window_words, 0)
        window_counts = np.where(
            words.counts > 0, -(-max_offsets // settings.stride_words) + 1, 0
        )
        self.rows = np.repeat(np.arange(len(window_counts)), window_counts)
        offsets = np.minimum(
            positions_in_groups(window_counts) * settings.stride_words,
            max_offsets[self.rows],
        )
        self._first, self._beyond = (
            words.bounds[self.rows] + offsets,
            words.bounds[self.rows + 1],
        )
        self._steps = np.arange(settings.window_words)[:, None]

    def places(
        self, window_indices: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word positions and a mask that is False for padding, both shaped (steps, windows)."""
        positions = self._first[window_indices] + self._steps
        return (
            np.minimum(positions, self._beyond[window_indices] - 1),
            positions < self._beyond[window_indices],
        )


class _Trigrams:
    """Hash buckets for the trigram centred on each byte, zero-padded at word boundaries."""

    def __init__(self, tokens: pa.Array):
        data, offsets = flatten_to_bytes(tokens)
        middle = data.astype(np.uint64)
        before = np.roll(middle, 1)
        after = np.roll(middle, -1)
        before[offsets[:-1]] = after[offsets[1:] - 1] = 0
        self.buckets = (
            mix_hash(before << 16 | middle << 8 | after, 0) >> 64 - _TRIGRAM_BITS
        ).view(np.int64)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.scale = (self.lengths**-0.5).astype(np.float32)


def _hash_words_and_stems(words: Words) -> np.ndarray:
    stem_hashes = np.array(
        [xxh3_64_intdigest(word[:_STEM_BYTES], 1) for word in words.vocabulary],
        np.uint64,
    )
    return np.stack([words.vocabulary_hashes, stem_hashes], axis=1)


def _build_inputs(
    vectors: np.ndarray, ids: np.ndarray, evidence: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    inputs = vectors.take(ids, axis=0)
    inputs[:, :, :2] = evidence
    inputs[~mask] = 0
    return inputs


@dataclass
class _Examples:
    """One training window per text, indexed by (step, text). ``ids`` index into ``spellings`` and ``word_rows``."""

    ids: np.ndarray
    evidence: np.ndarray
    present: np.ndarray
    spellings: pa.Array
    word_rows: np.ndarray


def _deduplicate_by_minhash(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the index of the first text for each (MinHash, label) pair, skipping texts with no words.

    Near-duplicates are dropped because they provide no independent evidence.
    """
    first_index_by_key: dict[tuple[int, int], int] = {}
    for rows in row_slices(texts):
        words = Words(texts[rows], normalise=True)
        for row in np.flatnonzero(words.counts):
            hashes = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            minhash = ngram_hashes(hashes, min(len(hashes), _SHINGLE_WORDS)).min()
            first_index_by_key.setdefault(
                (minhash, labels[rows.start + row]), rows.start + row
            )
    return np.array(list(first_index_by_key.values()), np.int64)


class _TrainingSample:
    """Labelled texts with at least one word, plus clean and toxic document frequencies for each word and stem."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        self.labels = labels.astype(np.int64)
        self._slices = [(texts[rows], self.labels[rows]) for rows in row_slices(texts)]
        hashes_by_label: tuple[list, list] = [np.empty(0, np.uint64)], [
            np.empty(0, np.uint64)
        ]
        for slice_texts, slice_labels in self._slices:
            words = Words(slice_texts, normalise=True)
            hashes = _hash_words_and_stems(words)
            for ids, label in zip(
                np.split(words.ids, words.bounds[1:-1]), slice_labels
            ):
                sorted_hashes = np.sort(hashes.take(ids, axis=0), axis=None)
                hashes_by_label[label].append(sorted_hashes[run_starts(sorted_hashes)])
        doc_frequencies = [
            np.unique(np.concatenate(hashes), return_counts=True)
            for hashes in hashes_by_label
        ]
        self.known_words = np.union1d(doc_frequencies[0][0], doc_frequencies[1][0])
        self.counts = np.zeros((2, len(self.known_words) + 1), np.float32)
        for label, (hashes, counts) in enumerate(doc_frequencies):
            self.counts[label, np.searchsorted(self.known_words, hashes) + 1] = counts

    def evidence(self, n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
        """Measure how far each word's smoothed toxicity rate exceeds the base rate, squared to suppress noise."""
        prior = (self.labels.sum() + 0.5) / (len(self.labels) + 1)
        excess = (
            (n_toxic + _PRIOR_TEXTS * prior) / (n_toxic + n_clean + _PRIOR_TEXTS)
            - prior
        ) / (1 - prior)
        has_both_classes = 0 < self.labels.sum() < len(self.labels)
        return (has_both_classes * _EVIDENCE_SCALE * np.maximum(excess, 0) ** 2).astype(
            np.float32
        )

    def worst_windows(self, model: ToxicityModel, by_evidence: bool) -> _Examples:
        """Select each text's highest-scoring window. Evidence is leave-one-out to match inference on unseen texts."""
        parts, tokens, word_rows = [], [], []
        for texts, labels in self._slices:
            words = Words(texts, normalise=True)
            windows = _Windows(words, model.settings)
            table_rows = model.table_rows(words)
            n_clean, n_toxic = self.counts[:, table_rows]
            evidence_by_label = np.stack(
                [
                    self.evidence(n_clean - 1, n_toxic),
                    self.evidence(n_clean, n_toxic - 1),
                ]
            )
            evidence = evidence_by_label[labels[words.rows], words.ids]
            if by_evidence:
                scores = evidence.sum(axis=1)[windows.places(slice(None))[0]].max(
                    axis=0
                )
            else:
                scores = model.window_logits(words, windows, table_rows[:, 0], evidence)
            top_windows = np.lexsort((-scores, windows.rows))[
                np.searchsorted(windows.rows, np.arange(len(texts)))
            ]
            positions, mask = windows.places(top_windows)
            unique_ids, ids = np.unique(words.ids[positions], return_inverse=True)
            parts.append((ids + len(tokens), evidence[positions], mask))
            tokens += [words.vocabulary[word_id] for word_id in unique_ids]
            word_rows.append(table_rows[unique_ids, 0])
        window_arrays = (
            np.concatenate(arrays, axis=1) for arrays in zip(*parts, strict=True)
        )
        return _Examples(
            *window_arrays,
            pa.array(tokens, pa.large_binary()),
            np.concatenate(word_rows),
        )


def _train_step(
    model: ToxicityModel,
    optimiser: recurrent.Adam,
    examples: _Examples,
    batch: np.ndarray,
    labels: np.ndarray,
    lr_scale: float,
) -> None:
    """Take one gradient step on the logistic loss. Embeddings use plain SGD so that rare words change little."""
    unique_ids, ids = np.unique(examples.ids[:, batch], return_inverse=True)
    mask = examples.present[:, batch]
    word_rows = examples.word_rows[unique_ids]
    trigrams = _Trigrams(examples.spellings.take(unique_ids))
    inputs = _build_inputs(
        model.embed(word_rows, trigrams), ids, examples.evidence[:, batch], mask
    )
    trace = recurrent.forward(model.weights, inputs, mask)
    label_log_odds = np.log(1 / model.settings.label_noise - 1)
    targets = recurrent.sigmoid(
        trace.logits + np.where(labels, label_log_odds, -label_log_odds)
    )
    d_logits = ((recurrent.sigmoid(trace.logits) - targets) / len(batch)).astype(
        np.float32
    )
    gradients, d_inputs = recurrent.backward(model.weights, trace, d_logits)
    optimiser.step(gradients, lr_scale * model.settings.rate)

    d_vectors = np.stack(
        [
            np.bincount(ids[mask], d_feature, len(unique_ids))
            for d_feature in d_inputs[mask].T[2:]
        ]
    )
    word_step, char_step = np.split(
        lr_scale * model.settings.embedding_rate * d_vectors,
        [model.settings.word_features],
    )
    np.subtract.at(model.word_vectors, word_rows, word_step.T.astype(np.float32))
    for vectors, updates in zip(
        model.trigram_vectors, char_step * trigrams.scale, strict=True
    ):
        vectors -= np.bincount(
            trigrams.buckets, np.repeat(updates, trigrams.lengths), len(vectors)
        )
