"""The "insults" in this file are nonsense words used as synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coinstrata.llm import queries, recurrent, toxicity
from coinstrata.sources.scratch import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_prose,
    with_conflicting_columns,
)

INSULTS = ("zorblax", "zorblit", "quaxwit", "gnarfy")
FAST_TRAINING = toxicity.TrainingConfig(passes=1, steps_per_pass=3)


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = make_prose(seed, rng.randint(5, 200)).split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labelled_texts(count: int, first: int = 0) -> tuple[list[str], list[int]]:
    seeds = range(first, first + count)
    texts = [
        make_toxic_text(seed) if seed % 4 == 0 else make_prose(seed, 5 + seed % 200)
        for seed in seeds
    ]
    return texts, [int(seed % 4 == 0) for seed in seeds]


def make_labels_df(spark, labels):
    return create_local_df(spark, list(enumerate(labels)), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(600)
    return toxicity.train(documents(spark, texts), make_labels_df(spark, labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(4, 2, 3))
    mask = np.arange(4)[:, None] < [4, 2]
    d_logits = np.array([1.0, -2.0])
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, mask), d_logits
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    recurrent.forward(weights, inputs, mask).logits @ d_logits
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_model_generalizes_to_unseen_texts(model):
    texts, labels = make_labelled_texts(400, first=1000)
    assert ((model.scores(pa.array(texts)).to_numpy() >= 0.5) == labels).mean() > 0.98


def test_scores_every_window_of_long_text(model):
    words = make_prose(1, 20_011).split()
    texts = [
        " ".join([*words[:index], "Zorblax,", "GNARFY!", *words[index:]])
        for index in (0, 31, 9000, len(words))
    ]
    assert (
        model.scores(pa.array([*texts, " ".join(words)])).to_numpy() >= 0.5
    ).tolist() == [True] * 4 + [False]


def test_scores_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score", "key")
    rows = toxicity.score_toxicity(docs.union(docs), model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 and row.key == "mine" for row in rows
    )
    assert {row.score for row in rows if row.doc_id < 3} == {0}
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()
    filtered_df = toxicity.drop_toxic(
        with_conflicting_columns(documents(spark, [None, make_toxic_text(1)]), "score"),
        model,
    )
    assert filtered_df.collect() == [(0, None, "mine")]


def test_model_is_independent_of_held_out_labels_and_partitioning(spark):
    texts, labels = make_labelled_texts(100)
    flipped = [
        1 - label if zlib.crc32(b"%d" % doc_id) % 5 == 0 else label
        for doc_id, label in enumerate(labels)
    ]
    docs = documents(spark, texts)
    baseline_model = toxicity.train(docs, make_labels_df(spark, labels), FAST_TRAINING)
    retrained_model = toxicity.train(
        with_conflicting_columns(docs.union(docs).repartition(3), "toxic", "size"),
        make_labels_df(spark, flipped),
        FAST_TRAINING,
    )
    assert baseline_model.scores(pa.array(texts)) == retrained_model.scores(
        pa.array(texts)
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    texts, labels = make_labelled_texts(200)
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, labels, *_: (texts.to_pylist(), labels)
    )
    tables = documents(spark, texts), make_labels_df(spark, labels)
    assert np.bincount(
        toxicity.train(*tables, toxicity.TrainingConfig(texts_per_label=7))[1]
    ).tolist() == [7, 7]
    assert (
        0
        < len(
            "".join(
                toxicity.train(*tables, toxicity.TrainingConfig(bytes_per_label=3000))[
                    0
                ]
            ).encode()
        )
        <= 6000
    )


@pytest.mark.parametrize("labels", [[], [None] * 8, [0] * 8])
def test_drops_nothing_without_toxic_training_examples(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert toxicity.drop_toxic(
        docs, toxicity.train(docs, make_labels_df(spark, labels))
    ).count() == len(EDGE_CASE_TEXTS)


def test_corpus_query_classifies_held_out_documents(spark, corpus, corpus_texts):
    rows = index_by_id(queries.toxicity_scores(spark, corpus))
    assert {doc_id: row.held_out for doc_id, row in rows.items()} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in corpus_texts
    }
    labels = [
        label
        for label in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
        if rows[label["doc_id"]].held_out
    ]
    clean_scores, toxic_scores = (
        np.array(
            [rows[label["doc_id"]].score for label in labels if label["toxic"] == n]
        )
        for n in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (toxic_scores >= 0.5).mean() >= 0.5 and (clean_scores >= 0.5).mean() < 0.05
