import base64
import random
from collections import Counter

from coinstrata.llm import queries
from coinstrata.llm.corpus import Corpus
from coinstrata.llm.quality import assess_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_prose,
    with_conflicting_columns,
    words_of,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e",
        "x\n \n \nx\nx\r\n",
        make_prose(1, 200_000),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "é#\n", "\n", "<\t"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    rows = index_by_id(assess_quality(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert tuple(rows[doc_id][name] for name in COUNT_COLUMNS) == reference_counts(
            text
        )
        assert not (rows[doc_id].base_failed and rows[doc_id].kept)
    assert rows[0].compression_ratio is None and rows[0].reason == "too_short"


def test_compression_limits_reject_low_quality_text_and_keep_prose_of_any_length(spark):
    # Synthetic low-quality text: templated log entries with a counter, and base64-encoded random bytes.
    log = " ".join(
        f"/var/spool/queue/incoming/message/{number}" for number in range(300)
    )
    noise = base64.encodebytes(random.Random(2).randbytes(9000)).decode()
    texts = [
        log,
        noise,
        f"{make_prose(3, 2000)} {log}",
        *(make_prose(4, size) for size in (10, 30, 100, 1000, 50_000)),
    ]
    rows = index_by_id(assess_quality(documents(spark, texts)))
    assert [rows[doc_id].reason for doc_id in range(8)] == [
        "repetitive",
        "incompressible",
        "odd_chunks",
        *[None] * 5,
    ]


def test_exactly_20_percent_repeated_words_passes(spark):
    texts = [
        f"a b c d e {make_prose(5, filler_count)} a b c d e"
        for filler_count in (40, 39)
    ]
    assert [
        row.base_failed for row in assess_quality(documents(spark, texts)).collect()
    ] == [False, True]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, {None: make_prose(6, 50)}), "kept", "measures"
    )
    assert [
        (row.kept, row.measures) for row in assess_quality(docs.union(docs)).collect()
    ] == [(True, "mine")] * 2
    assert assess_quality(documents(spark, [])).isEmpty()


def test_corpus_query_matches_reference_in_single_pass(spark, corpus, corpus_texts):
    result = queries.document_quality(spark, corpus)
    actual = {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in index_by_id(result).items()
    }
    assert actual == {
        doc_id: reference_counts(text) for doc_id, text in corpus_texts.items()
    }
    quality_df = assess_quality(Corpus(spark, corpus).documents())
    assert "in_slices(" not in result._jdf.queryExecution().executedPlan().toString()
    assert (
        quality_df._jdf.queryExecution().executedPlan().toString().count("in_slices(")
        == 1
    )
