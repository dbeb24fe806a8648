"""The insult, email address and benchmark item in this file are synthetic."""

import pytest

import corpus_pipeline
from coinstrata.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    Corpus,
)
from coinstrata.sources.scratch import materialize, create_local_df
from tests.llm.texts import index_by_id, make_prose, with_conflicting_columns

BENCHMARK_ITEM = make_prose(900, 30)
TOXIC_DOCS = {
    doc_id: f"{make_prose(doc_id, 20)} zorblax {make_prose(-doc_id - 0.5, 9)} zorblax"
    for doc_id in range(40)
}
CLEAN_DOCS = {doc_id: make_prose(doc_id, 60) for doc_id in range(40, 200)}
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[50].replace(" ", "\n"),
    201: f"{make_prose(901, 30)} {BENCHMARK_ITEM}",
    202: f"{make_prose(902, 30)} jo@example.org",
    203: None,
    204: "",
    205: make_prose(903, 30_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = TOXIC_DOCS | CLEAN_DOCS | EDGE_CASE_DOCS
    tables = {
        "documents": (
            [
                (n, text, None, (None, "a", "b")[n % 3], len(text or ""))
                for n, text in texts.items()
            ],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(doc_id, None, int(doc_id in TOXIC_DOCS)) for doc_id in texts],
            LABELS_SCHEMA,
        ),
        "benchmark": ([(1, BENCHMARK_ITEM), (2, None)], BENCHMARK_SCHEMA),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, (rows, schema) in tables.items():
        create_local_df(spark, rows, schema).coalesce(2).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_affects_only_targeted_documents(spark, folder):
    docs = with_conflicting_columns(
        Corpus(spark, folder).documents(),
        "score",
        "component_id",
        "distance",
        "spans",
        "key",
    )
    removed_ids, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows_before, docs = index_by_id(docs), materialize(stage(spark, docs, folder))
        removed_ids.append(rows_before.keys() - index_by_id(docs).keys())
        assert docs.columns == columns
    assert removed_ids == [TOXIC_DOCS.keys(), {200, 204}, {201}, set()]
    changed_rows = [
        row for doc_id, row in index_by_id(docs).items() if row != rows_before[doc_id]
    ]
    assert [
        (row.doc_id, row.text[-8:], row.n_chars - len(row.text)) for row in changed_rows
    ] == [(202, " [EMAIL]", 0)]

    mixed_rows = corpus_pipeline.mix_sources(
        spark, docs.filter("doc_id != 205"), folder
    ).collect()
    word_counts = {
        source: sum(row.size for row in mixed_rows if row.source == source)
        for source in ("a", "b", None)
    }
    assert [
        count / word_counts["a"] for count in word_counts.values()
    ] == pytest.approx([1, 2, 3], rel=0.05)
    assert {row.key for row in mixed_rows} == {"mine"}


def test_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, create_local_df(spark, [], DOCUMENTS_SCHEMA), folder
        ).isEmpty()


def test_pipeline_end_to_end(spark, corpus, corpus_texts):
    rows = corpus_pipeline.run(spark, corpus).collect()
    first_copies = [row.text for row in rows if row.copy_no == 1]
    assert len(corpus_texts) / 2 < len(first_copies) == len(set(first_copies))
    assert (
        not any("@" in text for text in first_copies)
        and max(row.copy_no for row in rows) <= 3
    )
