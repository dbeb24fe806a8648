import math
import random
from collections import Counter, defaultdict

import pytest

from coinstrata.llm import mixing, queries
from coinstrata.sources.scratch import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_conflicting_columns,
    words_of,
)

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def make_weights_df(spark, weights: dict):
    return create_local_df(spark, list(weights.items()), "source string, weight double")


def sum_sampled_by_source(rows) -> Counter:
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.copies * max(row.size or 0, 0)
    return sampled_sizes


def test_iteratively_redistributes_excess_from_capped_sources(spark):
    sources = [
        ("a", 10, 3.0),
        ("b", 120, 2.0),
        ("c", 870, 2.0),
        ("empty", 0, 1.0),
        ("unwanted", 0, None),
    ]
    targets_df = mixing.compute_source_targets(
        create_local_df(
            spark, sources, "source string, source_size bigint, weight double"
        )
    )
    assert {row.source: row.target for row in targets_df.collect()} == {
        "a": 30,
        "b": 360,
        "c": 610,
        "empty": 0,
        "unwanted": 0,
    }


def test_sampling_rates_are_exponential_in_size_and_meet_targets(spark):
    rng = random.Random(1)
    counts = {"hot": 3000, "grows": 800, "nearly_full": 500, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    doc_sizes = [
        (doc_id, source, 77 if doc_id < 1500 else 1 + int(rng.lognormvariate(5, 1)))
        for doc_id, source in enumerate(sources)
    ]
    docs_df = create_local_df(spark, doc_sizes, DOC_SIZE_SCHEMA)
    weights_df = make_weights_df(spark, dict.fromkeys(counts, 1.0))
    rows = index_by_id(mixing.plan_mix(docs_df, weights_df))

    tilts = defaultdict(set)
    expected_sizes = Counter()
    for row in rows.values():
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        expected_sizes[row.source] += row.rate * row.size
        if row.rate < 2.999:
            tilts[row.source].add(round(math.log(row.rate) / row.size, 10))
    targets = {row.source: row.target for row in rows.values()}
    assert all(len(source_tilts) == 1 for source_tilts in tilts.values()) and min(
        tilts["hot"]
    ) < 0 < min(tilts["grows"])
    assert expected_sizes == pytest.approx(targets, rel=1e-5)
    assert sum_sampled_by_source(rows.values()) == pytest.approx(targets, rel=1e-3)
    assert index_by_id(mixing.plan_mix(docs_df.repartition(5), weights_df)) == rows


def test_handles_edge_case_rows(spark):
    doc_sizes = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", None),
        (3, "a", 0),
        (4, "unweighed", 20),
        (5, "void", 0),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, doc_sizes, DOC_SIZE_SCHEMA),
        "row",
        "key",
        "lot",
        "copies",
    )
    plan_df = mixing.plan_mix(
        docs_df, make_weights_df(spark, {"a": 1.0, "void": 1.0, "absent": 5.0})
    )
    assert Counter(
        (row.doc_id, row.copies, row.key) for row in plan_df.collect() if row.copies
    ) == {(1, 2, "mine"): 2}
    assert plan_df.count() == 6
    assert sorted(row.copy_no for row in mixing.expand_copies(plan_df).collect()) == [
        1,
        1,
        2,
        2,
    ]


def test_handles_empty_input(spark):
    docs_df = create_local_df(spark, [], DOC_SIZE_SCHEMA)
    assert mixing.plan_mix(
        docs_df, mixing.assign_round_robin_weights(docs_df)
    ).isEmpty()


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "\uffee", "a", "B", "", "a"]
    weights_df = mixing.assign_round_robin_weights(
        create_local_df(spark, [(source,) for source in sources], "source string")
    )
    assert dict(weights_df.collect()) == {
        "": 1,
        "B": 2,
        "a": 3,
        "\uffee": 1,
        "😀": 2,
        None: 3,
    }


def test_counts_words(spark):
    counts = documents(spark, EDGE_CASE_TEXTS).select(mixing.word_count()).collect()
    assert [count for count, in counts] == [
        len(words_of(text)) for text in EDGE_CASE_TEXTS
    ]


def test_corpus_query_meets_targets_within_tolerance(spark, corpus, corpus_texts):
    rows = index_by_id(queries.source_mix(spark, corpus))
    assert {doc_id: row.size for doc_id, row in rows.items()} == {
        doc_id: len(words_of(text)) for doc_id, text in corpus_texts.items()
    }
    targets = {row.source: row.target for row in rows.values()}
    assert sum(targets.values()) == pytest.approx(
        sum(row.size for row in rows.values())
    )
    assert sum_sampled_by_source(rows.values()) == pytest.approx(targets, rel=0.01)
