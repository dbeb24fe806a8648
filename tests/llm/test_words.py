import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coinstrata.llm import words as words_module
from coinstrata.llm.words import HashIndex, Words, row_slices
from tests.llm.texts import words_of


def to_word_lists(words: Words) -> list[list[str]]:
    decoded = [words.vocabulary[word_id].decode() for word_id in words.ids]
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é😀\t\n\x0b\x0c\r\x08\x0e\u00a0")))
def test_tokenizes_on_ascii_whitespace(texts):
    assert to_word_lists(Words(pa.array(["skipped", *texts], pa.string())[1:])) == [
        words_of(text) for text in texts
    ]


def test_normalised_words_ignore_case_and_punctuation():
    assert to_word_lists(
        Words(pa.array(["“Él” said—WHY\u00a0not?!", "a_b、c"]), normalise=True)
    ) == [
        ["él", "said", "why", "not"],
        ["a", "b", "c"],
    ]


def test_row_slices_cover_all_rows_with_bounded_size(monkeypatch):
    monkeypatch.setattr(words_module, "SLICE_BYTES", 10)
    assert row_slices(pa.array(["x" * 4, None, "x" * 30, "x", "x" * 9, ""])) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_hash_index_returns_all_matches():
    query_indices, entry_indices = HashIndex(
        np.array([7, 2**63, 7], np.uint64)
    ).matches(np.array([1, 7, 2**63], np.uint64))
    assert list(zip(query_indices, entry_indices)) == [(1, 0), (1, 2), (2, 1)]
