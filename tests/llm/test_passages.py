from collections import defaultdict

import numpy as np
import pytest

from coinstrata.llm import passages, queries
from coinstrata.llm.compact_windows import (
    build_compact_windows,
    compute_signature_intervals,
)
from coinstrata.llm.words import mix_hash
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_prose,
    with_conflicting_columns,
    words_of,
)

SHARED_PASSAGE = make_prose(100, 120)


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def runs(text: str) -> list[set[tuple]]:
    words = words_of(text)
    return [shingles(words[start : start + 50]) for start in range(len(words) - 49)]


def cut(text: str, start: int, end: int) -> str:
    return text.encode()[start:end].decode()


@pytest.mark.parametrize("alphabet", [1, 5, 10_000])
def test_each_long_subsequence_maps_to_one_compact_window_with_its_min_hash(alphabet):
    hashes = mix_hash(
        np.random.default_rng(alphabet).integers(0, alphabet, 90).astype(np.uint64), 1
    )
    windows = list(
        zip(
            *build_compact_windows(
                hashes, np.array([0, 40, 43]), np.array([40, 43, 90]), 6
            )
        )
    )
    for doc_start, doc_end in ((0, 40), (43, 90)):
        for start in range(doc_start, doc_end):
            for end in range(start + 6, doc_end + 1):
                window_hashes = [
                    hashes[centre]
                    for left, centre, right in windows
                    if left <= start <= centre < end <= right
                ]
                assert window_hashes == [hashes[start:end].min()]


def test_subsequences_share_signature_iff_all_min_hashes_match():
    tokens = mix_hash(
        np.random.default_rng(0).integers(0, 30, 400).astype(np.uint64), 9
    )
    intervals = zip(
        *compute_signature_intervals(tokens, np.array([0]), np.array([400]), 8, [1, 2])
    )
    signature_starts = [
        (signature, start)
        for signature, first, last in intervals
        for start in range(first, last + 1)
    ]
    assert [start for _, start in signature_starts] == list(range(393))
    pairs = {
        (
            signature,
            tuple(mix_hash(tokens[start : start + 8], seed).min() for seed in (1, 2)),
        )
        for signature, start in signature_starts
    }
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


def test_finds_only_exact_and_near_duplicate_passages(spark):
    words = SHARED_PASSAGE.split()
    texts = {
        1: f"{make_prose(1, 80)} {SHARED_PASSAGE} {make_prose(2, 80)}",
        2: f"{make_prose(3, 30_000)}\n" + "\n\t".join(words),
        3: " ".join(
            "edited" if index % 50 == 25 else word for index, word in enumerate(words)
        ),
        4: " ".join([*words[:40], "inserted", *words[40:85], *words[86:]]),
        5: " ".join(words[30:80]),
        6: f"{make_prose(4, 60)} {' '.join(words[:40])} {make_prose(5, 60)}",
        7: " ".join(
            "edited" if index % 8 == 0 else word for index, word in enumerate(words)
        ),
        8: f"{make_prose(6, 70)} {make_prose(6, 70)}",
    }
    matches = passages.find_repeated_passages(documents(spark, texts)).collect()
    assert {row.doc_id for row in matches} == {2, 3, 4, 5}
    max_match_lengths = dict(
        sorted(
            (row.doc_id, len(cut(texts[row.doc_id], row.start, row.end).split()))
            for row in matches
        )
    )
    assert max_match_lengths == {2: 120, 3: 120, 4: 120, 5: 50}
    for row in matches:
        doc_windows = runs(cut(texts[row.doc_id], row.start, row.end))
        source_windows = runs(
            cut(texts[row.source_id], row.source_start, row.source_end)
        )
        for window in (doc_windows[0], doc_windows[-1]):
            assert (
                max(
                    len(window & other) / len(window | other)
                    for other in source_windows
                )
                >= row.similarity
                >= 0.8
            )


def test_finds_duplicate_when_all_signatures_collide_with_earlier_documents(spark):
    # With one hash per band, the passage's signatures first occur in decoys that each contain one of its shingles.
    words = SHARED_PASSAGE.split()[:50]
    decoys = [
        " ".join(words[start : start + 5] + [filler] * 45)
        for start in range(46)
        for filler in "abcdef"
    ]
    docs_df = documents(spark, [*decoys, " ".join(words), " ".join(words)])
    matches_df = passages.find_repeated_passages(
        docs_df, passages.PassageRule(hashes_per_band=1)
    ).filter(f"doc_id >= {len(decoys)}")
    assert [(row.doc_id, row.source_id, row.start) for row in matches_df.collect()] == [
        (len(decoys) + 1, len(decoys), 0)
    ]


def test_finds_near_duplicate_when_all_signatures_collide_with_earlier_documents(spark):
    # Synthetic decoys, plus a copy of the passage with one word replaced.
    words = SHARED_PASSAGE.split()[:50]
    decoys = [
        " ".join(words[start : start + 5] + [filler] * 45)
        for start in range(46)
        for filler in "abcdef"
    ]
    edited = " ".join([*words[:25], "edited", *words[26:]])
    docs_df = documents(spark, [*decoys, " ".join(words), edited])
    matches_df = passages.find_repeated_passages(
        docs_df, passages.PassageRule(hashes_per_band=1)
    ).filter(f"doc_id >= {len(decoys)}")
    assert [
        (row.doc_id, row.source_id, cut(edited, row.start, row.end))
        for row in matches_df.collect()
    ] == [(len(decoys) + 1, len(decoys), edited)]


def test_finds_only_true_match_among_many_candidates_with_shared_shingles(spark):
    # Synthetic texts: each rotation has most of the passage's shingles, but too few per window to match the last text.
    words = SHARED_PASSAGE.split()[:50]
    rotations = [
        " ".join(words[offset:] + words[:offset]) for offset in (10, 15, 35, 40)
    ] * 10
    variants = [
        f"{text} {index}".split(" ", 1)[1] for index, text in enumerate(rotations)
    ]
    texts = [*variants, " ".join(words), " ".join([*words[:25], "edited", *words[26:]])]
    matches_df = passages.find_repeated_passages(documents(spark, texts)).filter(
        f"doc_id = {len(texts) - 1}"
    )
    assert [row.source_id for row in matches_df.collect()] == [len(variants)]


def test_near_duplicates_with_repeated_shingles_use_exact_jaccard_similarity(spark):
    # Synthetic texts, each followed by a copy of its passage with one word replaced.
    line = make_prose(8, 5)
    repeated_line_text = f"{line} {make_prose(9, 40)} {line}"
    words = SHARED_PASSAGE.split()[:50]
    repeated_fragments_text = " ".join(
        [*words[30:], "and", *words[:25], make_prose(10, 40), *words]
    )
    copies = [
        " ".join([*tokens[:25], "edited", *tokens[26:]])
        for tokens in (repeated_line_text.split(), words)
    ]
    texts = [repeated_line_text, copies[0], repeated_fragments_text, copies[1]]
    matches = sorted(passages.find_repeated_passages(documents(spark, texts)).collect())
    assert [
        (row.source_id, cut(texts[row.doc_id], row.start, row.end)) for row in matches
    ] == list(zip((0, 2), copies))
    for row in matches:
        (window,) = runs(texts[row.doc_id])
        max_similarity = max(
            len(window & other) / len(window | other)
            for other in runs(texts[row.source_id])
        )
        assert row.similarity == pytest.approx(max_similarity)


def test_emits_one_pair_per_duplicate_regardless_of_partitioning(spark):
    docs_df = documents(spark, [SHARED_PASSAGE] * 300)
    for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(7)):
        matches = passages.find_repeated_passages(partitioned_df).collect()
        assert sorted(
            (row.doc_id, row.source_id, row.similarity) for row in matches
        ) == [(doc_id, 0, 1) for doc_id in range(1, 300)]


def test_removal_keeps_first_occurrence_and_handles_edge_case_rows(spark):
    second_passage = make_prose(7, 60)
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        20: SHARED_PASSAGE,
        21: second_passage,
        22: f"ü {SHARED_PASSAGE} between {second_passage} é",
        23: "a " * 60,
        None: SHARED_PASSAGE,
    }
    docs_df = with_conflicting_columns(
        documents(spark, texts), "start", "row", "bytes", "source_ids"
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 22"))
    rows = passages.remove_passages(
        docs_df, passages.find_repeated_passages(docs_df)
    ).collect()
    assert len(rows) == len(texts) + 1 and {
        (row.start, row.row, row.bytes) for row in rows
    } == {("mine",) * 3}
    assert {row.doc_id: row.text for row in rows} == texts | {
        22: "ü  between  é",
        23: " ",
    }
    assert {row.doc_id: row.source_ids for row in rows if row.removed_bytes} == {
        22: [20, 21],
        23: [6],
    }


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert passages.remove_passages(
        docs_df, passages.find_repeated_passages(docs_df)
    ).isEmpty()


def test_corpus_query_finds_all_exact_duplicates(spark, corpus, corpus_texts):
    ngram_indexes = {size: defaultdict(set) for size in (12, 50)}
    for doc_id, words in (
        (doc_id, words_of(text)) for doc_id, text in corpus_texts.items()
    ):
        for size, doc_ids_by_ngram in ngram_indexes.items():
            for start in range(len(words) - size + 1):
                doc_ids_by_ngram[hash(tuple(words[start : start + size]))].add(doc_id)
    rows = index_by_id(queries.deduplicated_passages(spark, corpus))
    duplicate_ids, overlapping_ids = (
        {doc_id for ids in ngram_indexes[size].values() for doc_id in ids - {min(ids)}}
        for size in (50, 12)
    )
    assert rows.keys() == corpus_texts.keys()
    assert (
        duplicate_ids
        and duplicate_ids
        <= {doc_id for doc_id, row in rows.items() if row.removed_bytes}
        <= overlapping_ids
    )
    assert all(
        row.text == corpus_texts[doc_id]
        for doc_id, row in rows.items()
        if not row.has_repeat
    )
