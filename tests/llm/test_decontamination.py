import random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from coinstrata.llm import queries
from coinstrata.llm.decontamination import (
    find_closest_match,
    drop_contaminated,
    find_contamination,
)
from coinstrata.sources.scratch import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_prose,
    with_conflicting_columns,
)

# A synthetic benchmark item.
QUESTION = "Which river flows through the old town of Élan, and where does it end?"


def benchmark(spark, *items: tuple):
    return create_local_df(spark, items, "item_id bigint, text string")


def reference_closest_match(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, token in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_token in enumerate(pattern, 1):
            column.append(
                min(
                    prev_column[row - 1] + (pattern_token != token),
                    prev_column[row] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dp_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_closest_match(pattern, text)


def test_candidate_filter_has_no_false_negatives_across_blocks(spark):
    rng = random.Random(1)
    items = [rng.choices("abc", k=5 + index % 12) for index in range(20)]
    texts = [rng.choices("aabbccd", k=rng.randrange(120)) for _ in range(150)]
    distances = (
        (doc_id, item_id, reference_closest_match(item, text)[0])
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, item_id, distance in distances
        if distance <= len(items[item_id]) // 5
    ]
    input_dfs = documents(spark, map(" ".join, texts)), benchmark(
        spark, *enumerate(map(" ".join, items))
    )
    assert (
        sorted(
            row[:3] for row in find_contamination(*input_dfs, block_bytes=200).collect()
        )
        == expected
    )
    assert {distance for _, _, distance in expected} >= {0, 1, 2}


def test_locates_item_despite_case_punctuation_and_edits(spark):
    edited = (
        "WHICH river flows | slowly through the town of ÉLAN -\nand where does it end"
    )
    texts = [
        f"{make_prose(1, 100_000)} {edited}. More.",
        edited.replace("where", "how"),
    ]
    (match,) = find_contamination(
        documents(spark, texts), benchmark(spark, (7, QUESTION))
    ).collect()
    assert match[:4] == (0, 7, 2, 14)
    assert texts[0].encode()[match.start : match.end].decode() == edited


def test_handles_edge_case_rows_and_empty_input(spark):
    benchmark_df = benchmark(
        spark, (None, QUESTION), (None, QUESTION), (1, None), (2, ""), (3, "one")
    )
    docs_df = with_conflicting_columns(
        documents(
            spark, dict(enumerate(EDGE_CASE_TEXTS)) | {None: QUESTION, 20: QUESTION}
        ),
        "item_id",
        "start",
    )
    assert find_contamination(docs_df.union(docs_df), benchmark_df).count() == 4
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted(
        index_by_id(clean_df)
    ) == list(range(len(EDGE_CASE_TEXTS)))
    assert drop_contaminated(docs_df, benchmark(spark)).count() == docs_df.count()
    assert drop_contaminated(documents(spark, []), benchmark_df).isEmpty()


def test_report_counts_distinct_items_and_includes_null_doc_ids(spark, tmp_path):
    docs_df = documents(spark, {None: QUESTION, 1: QUESTION, 2: None})
    docs_df.union(docs_df).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark, (7, QUESTION)).write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = queries.benchmark_leaks(spark, str(tmp_path)).collect()
    assert len(rows) == 6 and set(rows) == {
        (None, True, 1, "7", 0),
        (1, True, 1, "7", 0),
        (2, False, 0, "", None),
    }


def test_corpus_query_flags_documents_containing_benchmark_items(
    spark, corpus, corpus_texts
):
    items = pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    exact_match_ids = {
        doc_id
        for doc_id, text in corpus_texts.items()
        if any(item in text for item in items)
    }
    rows = index_by_id(queries.benchmark_leaks(spark, corpus))
    flagged_ids = {doc_id for doc_id, row in rows.items() if row.contaminated}
    assert (
        rows.keys() == corpus_texts.keys()
        and exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
