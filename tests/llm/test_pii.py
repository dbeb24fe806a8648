"""All addresses, numbers, names and keys in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from coinstrata.llm import pii, queries
from coinstrata.llm.boosting import BoostedTrees, find_best_threshold
from coinstrata.llm.pii_examples import ANNOTATED_TEXTS_SCHEMA, generate_synthetic_texts
from coinstrata.sources.scratch import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_baseline_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return pii.train_default_detector(spark)


def test_baseline_spans_match_reference_regexes(spark, detector):
    rng = random.Random(3)
    fragments = [
        *"..@@+- ()a0😀",
        "1",
        "25",
        "255",
        "256",
        "007",
        "4242424242424242",
        "4242 4242",
        "x.y",
        "a@b.c",
        "1.2.3.4",
        "+49 30",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f",
        "1.2.3.4@a.b",
        *("".join(rng.choices(fragments, k=25)) for _ in range(600)),
    ]
    rows = index_by_id(pii.find_personal_data(documents(spark, texts), detector))
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in rows[doc_id].spans if span.base
        ] == find_baseline_spans(text), text
    assert {
        span.kind for row in rows.values() for span in row.spans if span.base
    } == set(BASELINE_RULES)


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark, detector):
    texts = [
        "a" * 200_000 + " x@y.z",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "é a@b.cd " * 3000,
    ]
    rows = index_by_id(pii.find_personal_data(documents(spark, texts), detector))
    assert [sum(span.base for span in rows[doc_id].spans) for doc_id in range(4)] == [
        1,
        0,
        1,
        3000,
    ]
    assert rows[3].spans[-1][:3] == ("email", 9 * 2999 + 2, 9 * 2999 + 8)


def test_model_generalizes_to_unseen_sentences(spark, detector):
    examples = generate_synthetic_texts(1000, seed=99)
    rows = index_by_id(
        pii.find_personal_data(
            documents(spark, [example["text"] for example in examples]), detector
        )
    )
    is_detected, is_true_negative = [], []
    for doc_id, example in enumerate(examples):
        spans = rows[doc_id].spans
        for expected in example["spans"]:
            is_detected.append(
                any(
                    span.start <= expected["start"] and span.end >= expected["end"]
                    for span in spans
                )
            )
        if not example["spans"]:
            is_true_negative.append(all(span.base for span in spans))
    assert np.mean(is_detected) > 0.97 and np.mean(is_true_negative) > 0.97


def test_redaction_depends_on_context(spark, detector):
    cases = {
        "call 2025550143 now": "call [PHONE] now",
        "Order 2025550143 left": "Order 2025550143 left",
        'token = "3f9a1c7e5b2d4f6a8c0e1b3d5f7a9c2e4b6d8f0a"': 'token = "[SECRET]"',
        "commit 3f9a1c7e5b2d4f6a8c0e1b3d5f7a9c2e4b6d8f0a": "commit 3f9a1c7e5b2d4f6a8c0e1b3d5f7a9c2e4b6d8f0a",
        "😀 jo [at] example [dot] org\ufeff and 10.0.0.1": "😀 [EMAIL]\ufeff and [IP]",
        "1234567812345678 4242424242424242": "1234567812345678 [CARD]",
        "1.2.3.4@example.com!": "[EMAIL]!",
        "Licensed under the Apache License, Version 2.0.": "Licensed under the Apache License, Version 2.0.",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = index_by_id(
        pii.redact(
            with_conflicting_columns(
                documents(spark, list(cases)), "spans", "span", "body", "wide", "i"
            ),
            detector,
        )
    )
    assert [rows[doc_id].text for doc_id in range(len(cases))] == list(cases.values())
    assert {row[2:] for row in rows.values()} == {("mine",) * 5}


def test_handles_duplicate_rows_and_empty_input(spark, detector):
    docs = with_conflicting_columns(documents(spark, {None: "a@b.cd"}), "spans")
    assert [
        len(row.spans)
        for row in pii.find_personal_data(docs.union(docs), detector).collect()
    ] == [1, 1]
    assert pii.redact(documents(spark, []), detector).isEmpty()


def test_detects_only_baseline_spans_without_training_data(spark):
    baseline_detector = pii.train(create_local_df(spark, [], ANNOTATED_TEXTS_SCHEMA))
    redacted_df = pii.redact(
        documents(spark, ["call 2025550143 or a@b.cd"]), baseline_detector
    )
    assert redacted_df.first().text == "call 2025550143 or [EMAIL]"


def test_boosted_tree_probabilities_match_in_sql_and_numpy(spark):
    features = np.random.default_rng(0).integers(0, 4, (400, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 0)
    trees = BoostedTrees.fit(features[:300], labels[:300], tree_count=10).calibrated(
        features[300:], labels[300:]
    )
    scores_df = create_local_df(
        spark, [(row,) for row in features.tolist()], "f array<int>"
    ).selectExpr(trees.sql("f"))
    assert [row[0] for row in scores_df.collect()] == pytest.approx(
        trees.probabilities(features)
    )
    assert ((trees.probabilities(features) > 0.5) == labels).all()


def test_threshold_decreases_as_recall_weight_increases():
    scores = np.array([0.1, 0.2, 0.3, 0.4, 0.9])
    labels = np.array([False, True, False, False, True])
    assert [
        find_best_threshold(scores, labels, beta) for beta in (0.5, 3)
    ] == pytest.approx([0.5, 0.15])


def test_corpus_query_matches_reference_without_python_udfs_or_shuffle(
    spark, corpus, corpus_texts
):
    result = queries.personal_data(spark, corpus)
    rows = index_by_id(result)
    assert rows.keys() == corpus_texts.keys()
    for doc_id, text in corpus_texts.items():
        spans, row = find_baseline_spans(text), rows[doc_id]
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASELINE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text) or not row.spans
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result._jdf.queryExecution().executedPlan().toString(),
    )
