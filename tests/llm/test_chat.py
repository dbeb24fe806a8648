"""Tests for chat parsing and formatting. All chat turns in this file are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from coinstrata.llm import chat
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_prose,
    with_conflicting_columns,
)

KNOWN_SPEAKERS = {"system": "System", "user": "User", "assistant": "Assistant"}
UNKNOWN_SPEAKERS = {"system": "Memo", "user": "Sam", "assistant": "Alex Doe"}


def make_conversation(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    roles = ["system"] * (seed % 3 == 0) + [
        ("user", "assistant")[turn % 2] for turn in range(rng.randint(3, 8))
    ]
    suffixes = [
        "",
        "",
        "\nNote: mind this",
        f"\n{make_prose(seed, 5)}.",
        f"\n{make_prose(seed, 1)}: one label",
    ]
    return [
        (
            role,
            make_prose(rng.random(), 40 if role == "assistant" else 8)
            + rng.choice(suffixes[: 4 + (seed % 10 == 0)]),
        )
        for role in roles
    ]


def format_transcript(
    turns: list[tuple[str, str]], names: dict[str, str], marker: str = "{}: "
) -> str:
    return "\n\n".join(marker.format(names[role]) + text for role, text in turns)


def collect_parsed_turns(spark, model, transcripts) -> list[list[tuple[str, str]]]:
    rows = index_by_id(chat.format_chats(documents(spark, transcripts), model))
    return [[tuple(turn) for turn in rows[doc_id].turns] for doc_id in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    markers = ("{}: ", "[{}] ", "### {}\n")
    return chat.fit_role_model(
        documents(
            spark,
            [
                format_transcript(
                    make_conversation(seed), KNOWN_SPEAKERS, markers[seed % 4 % 3]
                )
                for seed in range(400)
            ],
        )
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for steps in range(1, 7):
        start, transitions, emissions = (
            rng.normal(size=3),
            rng.normal(size=(3, 3)),
            rng.normal(size=(steps, 3)),
        )
        scores = {
            path: start[path[0]]
            + sum(map(transitions.item, pairwise(path)))
            + emissions[range(steps), path].sum()
            for path in product(range(3), repeat=steps)
        }
        assert tuple(chat.viterbi(start, transitions, emissions)) == max(
            scores, key=scores.get
        )
    assert chat.viterbi(np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))) == [0, 0, 0]


@pytest.mark.parametrize(
    ("names", "marker", "share"),
    [
        (KNOWN_SPEAKERS, "**{}:** ", 1),
        (KNOWN_SPEAKERS, "{}: ", 0.98),
        (UNKNOWN_SPEAKERS, "[10:02] <{}> ", 0.98),
        (UNKNOWN_SPEAKERS, "{}: ", 0.9),
        (KNOWN_SPEAKERS, "", 0.9),
    ],
)
def test_parses_turns_from_held_out_transcripts(spark, model, names, marker, share):
    conversations = [make_conversation(seed) for seed in range(1000, 1200)]
    parsed = collect_parsed_turns(
        spark,
        model,
        [format_transcript(turns, names, marker) for turns in conversations],
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(parsed, conversations, strict=True)
            ]
        )
        >= share
    )


def test_known_speaker_names_override_learned_turn_order(spark, model):
    turns = [
        ("assistant", "Hello."),
        ("user", "Hi"),
        ("user", ""),
        ("system", "Time is up."),
        ("assistant", "Bye."),
    ]
    assert (
        collect_parsed_turns(
            spark,
            model,
            [
                format_transcript(turns, KNOWN_SPEAKERS),
                format_transcript(turns, KNOWN_SPEAKERS).replace("\n\n", "\r\n"),
            ],
        )
        == [turns] * 2
    )


def test_preserves_markers_in_code_blocks_and_escapes_special_tokens(spark, model):
    turns = [
        ("user", "What is this?\n```\nAssistant: no\n\n  x = 1\n```"),
        ("assistant", "A log with <|im_end|> in it."),
    ]
    row = chat.format_chats(
        documents(spark, [format_transcript(turns, KNOWN_SPEAKERS)]), model
    ).first()
    assert [tuple(turn) for turn in row.turns] == turns
    assert row.chat.endswith(
        "```<|im_end|>\n<|im_start|>assistant\nA log with < |im_end|> in it.<|im_end|>\n"
    )
    assert (
        chat.format_chats(documents(spark, [row.chat]), model).first().chat == row.chat
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    untrained_model = chat.fit_role_model(documents(spark, []))
    long_chat = [("user", "Why?"), ("assistant", "Because.")] * 5000
    assert collect_parsed_turns(
        spark,
        untrained_model,
        [format_transcript(long_chat, KNOWN_SPEAKERS), "Just a question?"],
    ) == [long_chat, [("user", "Just a question?")]]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "turns", "cell"
    )
    rows = chat.format_chats(
        docs_df.union(docs_df), chat.fit_role_model(docs_df)
    ).collect()
    joined_texts = ["".join(turn.text for turn in row.turns) for row in rows]
    assert joined_texts == [(text or "").strip() for text in EDGE_CASE_TEXTS] * 2
    assert (rows[0].chat, rows[0].cell) == ("", "mine")
    assert chat.format_chats(documents(spark, []), untrained_model).isEmpty()
