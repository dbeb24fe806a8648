"""PII detection and redaction using only built-in SQL functions.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are always detected. In addition,
high-recall patterns generate overlapping candidate spans, boosted trees score each on its format and context, and a
calibrated threshold per kind filters them. The trees are compiled to SQL, so processing a corpus takes one scan with
no shuffle and no Python UDFs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.array_expressions import (
    between,
    encode_fixed_width,
    let,
    prefix_scan,
)
from coinstrata.llm.boosting import BoostedTrees, find_best_threshold
from coinstrata.llm.pii_candidates import (
    FEATURE_COUNT,
    KINDS,
    build_base_spans_sql,
    build_candidates_sql,
)
from coinstrata.llm.pii_examples import create_synthetic_examples
from coinstrata.sources.scratch import materialize

_CALIBRATION_FOLDS = 4
_KIND_ORDER_SQL = "array_position(array({}), span.kind)".format(
    ", ".join(f"'{kind}'" for kind in KINDS)
)
# For each element of the "spans" array, the maximum end offset of the preceding spans.
_RUNNING_MAX_END_BINDINGS = {
    "span_ends": "spans.end",
    "reach": prefix_scan("span_ends", "greatest({}, {})".format),
}


@dataclass(frozen=True)
class Detector:
    trees: BoostedTrees
    thresholds: dict[str, float]


def train(
    annotated_docs: DataFrame, max_candidates: int = 100_000, recall_weight: float = 2.0
) -> Detector:
    """Train a detector on texts whose ``spans`` (``kind``, ``start``, ``end``) list all their PII.

    At most ``max_candidates`` candidate spans, sampled by hash, are collected to the driver. Candidates from a quarter
    of the texts are held out to calibrate the trees and tune the thresholds, weighting a false negative
    ``recall_weight`` times as much as a false positive. Null ``spans`` are treated as empty. The model never reports
    a kind that has no positive examples.
    """
    label_sql = "exists(spans, span -> span.kind = c.kind AND span.start = c.start AND span.end = c.end)"
    candidates = annotated_docs.selectExpr(
        "xxhash64(text) AS key",
        "spans",
        f"explode({_bind_text(build_candidates_sql('body'))}) AS c",
    )
    labelled = candidates.selectExpr(
        "key", "c.*", f"coalesce({label_sql}, false) AS label"
    )
    sample = (
        labelled.orderBy("key", "start", "end", "kind", "label")
        .limit(max_candidates)
        .collect()
    )

    features = np.array([row.features for row in sample]).reshape(-1, FEATURE_COUNT)
    labels = np.array([row.label for row in sample], bool)
    kinds = np.array([row.kind for row in sample], str)
    is_holdout = np.array([row.key % _CALIBRATION_FOLDS == 0 for row in sample], bool)
    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout]).calibrated(
        features[is_holdout], labels[is_holdout]
    )
    probabilities = trees.probabilities(features)
    holdout_masks = {
        kind: is_holdout & (kinds == kind) for kind in KINDS if kind in kinds[labels]
    }
    thresholds = {
        kind: find_best_threshold(probabilities[mask], labels[mask], recall_weight)
        for kind, mask in holdout_masks.items()
    }
    return Detector(trees, thresholds)


def train_default_detector(spark: SparkSession) -> Detector:
    """Train a detector on synthetic sentences. Annotated texts from the target corpus give better calibration."""
    return train(materialize(create_synthetic_examples(spark)))


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``spans`` column with the PII in each row's full ``text``, sorted by start and then ``KINDS`` order.

    Each span has ``kind``, ``start`` and ``end`` (in code points, end exclusive), ``probability``, and a ``base`` flag
    for rule-based matches. Base spans are always kept, even if they overlap. Any other span is dropped if it is
    contained in a longer span or has the same bounds as a base or higher-probability span. Null and empty texts get
    an empty array.
    """
    return docs.withColumn("spans", F.expr(_bind_text(_build_spans_sql(detector))))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace the PII in ``text`` with tags such as ``[EMAIL]``, leaving everything else unchanged.

    Overlapping spans are merged and use the first span's tag. Null texts stay null.
    """
    fragment_sql = f"concat({between('wide', 'reach[i]', 'span.start')}, '[', upper(span.kind), ']')"
    fragments_sql = f"array_join(transform(spans, (span, i) -> if(span.start >= reach[i], {fragment_sql}, '')), '')"
    tail_sql = between("wide", "element_at(reach, -1)", "length(body)")
    redacted_sql = let(
        f"concat({fragments_sql}, {tail_sql})",
        wide=encode_fixed_width("body"),
        **_RUNNING_MAX_END_BINDINGS,
    )
    guarded_sql = let(
        f"if(size(spans) = 0, text, {redacted_sql})", spans=_build_spans_sql(detector)
    )
    return docs.withColumn("text", F.expr(_bind_text(guarded_sql)))


def _bind_text(expression: str) -> str:
    return let(expression, body="coalesce(text, '')")


def _build_spans_sql(detector: Detector) -> str:
    def build_span_lambda(probability: str, is_base: bool) -> str:
        span_fields = "'kind', span.kind, 'start', span.start, 'end', span.end"
        return f"span -> named_struct({span_fields}, 'probability', {probability}, 'base', {is_base})"

    def sort_spans(spans: str, *sort_keys: str) -> str:
        keyed_spans = (
            f"transform({spans}, span -> struct({', '.join(sort_keys)}, span AS span))"
        )
        return f"transform(sort_array({keyed_spans}), s -> s.span)"

    thresholds = ", ".join(
        f"'{kind}', {detector.thresholds.get(kind, 2)}D" for kind in KINDS
    )
    scored_spans = f"transform({build_candidates_sql('body')}, {build_span_lambda(detector.trees.sql('span.features'), False)})"
    accepted_spans = f"filter({scored_spans}, span -> span.probability >= map({thresholds})[span.kind])"
    base_spans = (
        f"transform({build_base_spans_sql('body')}, {build_span_lambda('1D', True)})"
    )
    all_spans = f"concat({base_spans}, {accepted_spans})"
    sorted_spans = sort_spans(
        all_spans, "span.start", "-span.end", "NOT span.base", "-span.probability"
    )
    deduplicated_spans = let(
        "filter(spans, (span, i) -> span.base OR span.end > reach[i])",
        spans=sorted_spans,
        **_RUNNING_MAX_END_BINDINGS,
    )
    return sort_spans(deduplicated_spans, "span.start", _KIND_ORDER_SQL)
