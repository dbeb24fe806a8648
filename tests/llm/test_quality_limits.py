import pyarrow.parquet as pq

from coinstrata.llm import queries
from coinstrata.llm.quality import assess_quality
from coinstrata.llm.quality_limits import apply_limits, fit_limits
from coinstrata.sources.scratch import materialize, create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_prose,
    with_conflicting_columns,
)

PROSE_TEXTS = [make_prose(seed, 300 + 5 * seed) for seed in range(150)]
# Synthetic low-quality text: pipe-delimited words resembling a navigation menu.
MENU_TEXT = make_prose(-1, 500).replace(" ", " | ")
# Simulates a language with two-byte characters, whose prose compresses better than MENU_TEXT.
LATIN_TO_CYRILLIC = str.maketrans("abcdeghiklmnorstu", "абцдегхиклмнорсту")


def fit_and_apply_limits(spark, rows: list[tuple], *extra_columns: str):
    docs = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id bigint, text string, lang string",
    )
    quality_df = materialize(
        assess_quality(with_conflicting_columns(docs, *extra_columns))
    )
    return apply_limits(quality_df, fit_limits(quality_df))


def get_rejection_reasons(result) -> dict[int, str]:
    return {row.doc_id: row.reason for row in result.filter("NOT kept").collect()}


def test_per_language_limits_reject_outlier_within_fixed_limits_and_keep_prose(spark):
    rows = [(text, None) for text in (MENU_TEXT, *PROSE_TEXTS)] + [
        (text.translate(LATIN_TO_CYRILLIC), "xx") for text in PROSE_TEXTS[::10]
    ]
    result = fit_and_apply_limits(spark, rows)
    assert not get_rejection_reasons(assess_quality(result))
    assert get_rejection_reasons(result) == {0: "repetitive"}


def test_large_near_duplicate_group_does_not_skew_limits(spark):
    for original, expect_rejected in ((MENU_TEXT, True), (PROSE_TEXTS[60], False)):
        near_duplicates = [f"{original} {make_prose(seed, 2)}" for seed in range(600)]
        result = fit_and_apply_limits(
            spark, [(text, "xx") for text in (*PROSE_TEXTS, *near_duplicates)]
        )
        assert get_rejection_reasons(result).keys() == set(
            range(150, 750) if expect_rejected else ()
        )


def test_handles_edge_cases_sparse_length_buckets_conflicting_columns_and_empty_input(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, MENU_TEXT, MENU_TEXT, make_prose(1, 100_000)]
    rows = index_by_id(
        fit_and_apply_limits(
            spark,
            [(text, None) for text in texts],
            "row",
            "count",
            "length_class",
            "lowest_ratio",
        )
    )
    assert [rows[n].kept for n in range(len(texts))] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True] * 3
    assert (rows[0].reason, rows[0].lowest_ratio) == ("too_short", None)
    assert {(row.row, row["count"], row.length_class) for row in rows.values()} == {
        ("mine",) * 3
    }
    assert fit_and_apply_limits(spark, []).isEmpty()


def test_corpus_query_agrees_with_unseen_labels(spark, corpus):
    rows = index_by_id(
        queries.document_quality(spark, corpus).filter("NOT base_failed")
    )
    labels = [
        label
        for label in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
        if label["doc_id"] in rows
    ]
    poor_kept, good_kept = (
        [rows[label["doc_id"]].kept for label in labels if label["quality"] == quality]
        for quality in (0, 1)
    )
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(poor_kept) <= 0.5 * len(
        poor_kept
    )
