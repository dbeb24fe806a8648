import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from coinstrata.llm import queries, simhash
from coinstrata.sources.scratch import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_prose,
    with_conflicting_columns,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    hashes = [
        xxh64_intdigest(b" ".join(words[n : n + 3]), 42)
        for n in range(max(len(words) - 2, bool(words)))
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_groups(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    groups: dict[int, int] = {}
    for component_id in sorted(fingerprints):
        stack = [component_id]
        while stack:
            if (doc_id := stack.pop()) not in groups:
                groups[doc_id] = component_id
                stack += [
                    n
                    for n, bits in fingerprints.items()
                    if (bits ^ fingerprints[doc_id]).bit_count() <= radius
                ]
    return groups


def make_fingerprints_df(spark, fingerprints: dict[int, int]):
    rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints.items()
    ]
    return create_local_df(spark, rows, "doc_id bigint, fingerprint bigint")


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of votes", "É é A a", make_prose(1, 100_000)]
    rows = documents(spark, texts).select(simhash.fingerprint()).collect()
    assert [bits % 2**64 for bits, in rows] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 4096), (3, 4), (1, 16)])
def test_groups_match_all_pairs_comparison(spark, radius, tile_size):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(700):
        parent = rng.choice([values[2], rng.choice(values), values[-1]])
        values.append(
            parent
            ^ sum(
                1 << bit
                for bit in rng.sample(
                    rng.choice([range(64), range(57, 64)]), rng.randint(0, 5)
                )
            )
        )
    rng.shuffle(values)
    fingerprints = dict(enumerate(values))
    rows = index_by_id(
        simhash.group_fingerprints(
            make_fingerprints_df(spark, fingerprints), radius, tile_size
        )
    )
    assert {
        doc_id: row.component_id for doc_id, row in rows.items()
    } == reference_groups(fingerprints, radius)


def test_deduplication_keeps_one_document_per_group(spark):
    text = make_prose(2, 5000)
    texts = {
        5: text,
        3: f"{text} more",
        4: text.replace(" ", "\n"),
        6: make_prose(3, 50),
        7: None,
        8: " ",
        None: text,
    }
    docs = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id"
    )
    deduplicated_df = simhash.drop_near_duplicates(
        docs.union(docs.filter("doc_id = 6"))
    )
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [3, 6, 7]


def test_deduplication_keeps_one_document_per_group_with_duplicate_or_null_ids(spark):
    first, second, third, fourth = (make_prose(seed, 200) for seed in range(4))
    rows = [
        (1, first),
        (2, first),
        (2, second),
        (3, second),
        (2, third),
        (2, f"{third} "),
        *[(None, fourth)] * 2,
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string"),
        "row",
        "stays",
        "other_doc_id",
    )
    result, repartitioned_result = (
        simhash.drop_near_duplicates(df).collect() for df in (docs, docs.repartition(3))
    )
    assert len(result) == 4 and set(result) == set(repartitioned_result)
    assert {(row.doc_id, row.text.strip()) for row in result} == {
        (1, first),
        (2, second),
        (2, third),
        (None, fourth),
    }


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_corpus_query_matches_reference(spark, corpus, corpus_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in corpus_texts.items()
    }
    groups = reference_groups(fingerprints, 3)
    expected = {
        doc_id: (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    }
    assert index_by_id(queries.near_duplicates(spark, corpus)) == expected
