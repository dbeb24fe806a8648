"""Parse plain-text transcripts in any marker style into role-labeled turns and render them in a canonical format.

A hidden Markov model has two states per role, turn start and turn continuation, and emits line features. Training
needs no manual annotation: transcripts with well-known speaker names are labeled automatically, then augmented with
copies that have the names masked or the markers removed. The model thus learns turn order and length for each role,
and Viterbi decoding recovers the roles where names are unknown or missing.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.llm.transcript_lines import (
    FEATURE_SIZES,
    HEADING,
    ROLES,
    UNKNOWN,
    Line,
    marker_feature_values,
    observe,
    detect_speaker_style,
    split_lines,
)
from coinstrata.llm.words import Batches, apply_text_udf, slice_batches

# State 2r starts a turn of role r, and state 2r + 1 continues it. An extra last row represents the initial state.
_NUM_STATES = 2 * len(ROLES)
# The count matrix has a row per state, with a column per next state followed by a column per feature value.
_FEATURE_OFFSETS = np.cumsum([_NUM_STATES, *FEATURE_SIZES])
# Smooth probabilities with a floor so unseen values favour no state. The marker floor is far lower than the floor for
# transitions and other features, so a well-known name outweighs an unusual turn order or length.
_FLOOR, _MARKER_FLOOR = 1e-3, 1e-15
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

# Synthetic transcripts always included as a prior, so a corpus without well-known names still yields a model.
_PRIOR_TRANSCRIPTS = (
    "User: Is the shop open today?\n\nAssistant: Yes, until six.\nNote: it is closed at noon.\n\nUser: Thanks",
    "System: Be brief.\nStay polite.\nUser: I lost my key.\nWhat now?\n"
    "Assistant: Call a locksmith.\n\nIt may take an hour.",
    "[system] Help out.\n\n[user] Hi\n\n[assistant] Hello, what can I do?\nTip: ask.\n\n[user] Bye\n\n[assistant] Bye.",
    "Q: Two and two?\nA: Four.\nProof: count them.\nQ: And three more?\nA: Seven.\nQ: Sure?\nA: Yes.",
)


@dataclass(frozen=True)
class RoleModel:
    """HMM transition and emission log probabilities, in the same layout as the count matrix."""

    scores: np.ndarray

    def states(self, lines: list[Line]) -> list[int]:
        """Decode the most likely state sequence for the lines."""
        emissions = (
            self.scores[:_NUM_STATES, observe(lines) + _FEATURE_OFFSETS[:-1]]
            .sum(axis=2)
            .T
        )
        return viterbi(
            self.scores[_NUM_STATES, :_NUM_STATES],
            self.scores[:_NUM_STATES, :_NUM_STATES],
            emissions,
        )

    def turns(self, transcripts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._turns(split_lines(transcript or ""))
                for transcript in transcripts.to_pylist()
            ],
            _TURNS_TYPE,
        )

    def _turns(self, lines: list[Line]) -> list[tuple[str, str]]:
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines), strict=True):
            role, is_continuation = divmod(state, 2)
            if is_continuation:
                turns[-1][1].append(line.gap + line.marker + line.content)
            else:
                turns.append(
                    (
                        ROLES[role],
                        [line.marker * (line.name_class == HEADING), line.content],
                    )
                )
        return [(role, "".join(parts).strip()) for role, parts in turns]


def fit_role_model(transcripts_df: DataFrame) -> RoleModel:
    """Fit the HMM from transition and emission counts over ``text``. Only the fixed-size aggregate is collected."""
    partial_counts_df = transcripts_df.select("text").mapInArrow(
        _count_batches, "cell bigint, seen bigint"
    )
    counts = _count(_PRIOR_TRANSCRIPTS)
    for flat_index, count in partial_counts_df.groupBy("cell").sum("seen").collect():
        counts.flat[flat_index] += count
    for role in range(len(ROLES)):
        counts[2 * role, _NUM_STATES + marker_feature_values(role)] += 1

    blocks = np.hsplit(counts, _FEATURE_OFFSETS[:-1])
    probs = np.hstack(
        [block / np.maximum(block.sum(axis=1, keepdims=True), 1) for block in blocks]
    )
    floors = np.full(counts.shape[1], _FLOOR)
    floors[slice(*_FEATURE_OFFSETS[:2])] = _MARKER_FLOOR
    log_probs = np.log(probs + floors)
    for role in range(len(ROLES)):
        log_probs[np.arange(_NUM_STATES + 1) // 2 != role, 2 * role + 1] = -np.inf
    return RoleModel(log_probs)


def format_chats(transcripts_df: DataFrame, model: RoleModel) -> DataFrame:
    """Add a ``turns`` column (``role``, ``text``) parsed from ``text``, and its canonical rendering as ``chat``.

    All text is preserved except speaker markers and whitespace around turns. A null or blank transcript yields
    no turns and an empty ``chat``. No shuffle is required.
    """
    parsed_df = transcripts_df.withColumn(
        "turns", apply_text_udf(model.turns, "array<struct<role string, text string>>")
    )
    return parsed_df.withColumn("chat", render_chatml("turns"))


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML. Control tokens in the text are escaped with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(
            F.coalesce(turn["text"], F.lit("")),
            r"<\|(?=im_start|im_end|endoftext)",
            "< |",
        )
        return F.concat(
            F.lit("<|im_start|>"),
            turn["role"],
            F.lit("\n"),
            text,
            F.lit("<|im_end|>\n"),
        )

    return F.array_join(F.transform(turns, render_turn), "")


def viterbi(
    initial_scores: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the state sequence with the highest total log probability. Ties go to the lower state index."""
    if not len(emissions):
        return []
    best_scores = initial_scores + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(1, len(emissions)):
        path_scores = best_scores[:, None] + transitions
        backpointers[step] = path_scores.argmax(axis=0)
        best_scores = path_scores.max(axis=0) + emissions[step]
    states = [int(best_scores.argmax())]
    for predecessors in backpointers[:0:-1].tolist():
        states.append(predecessors[states[-1]])
    return states[::-1]


def _label_and_augment(lines: list[Line]) -> Iterator[tuple[list[Line], list[int]]]:
    """Yield the labeled transcript and its masked variants, if well-known speaker names determine its states."""
    style = detect_speaker_style(lines)
    turn_starts = [
        line.style == style and line.name_class < len(ROLES) for line in lines
    ]
    if sum(turn_starts) < 2 or not turn_starts[0]:
        return
    states: list[int] = []
    for line, is_turn_start in zip(lines, turn_starts, strict=True):
        states.append(2 * line.name_class if is_turn_start else states[-1] | 1)
    pairs = list(zip(lines, turn_starts, strict=True))
    yield lines, states
    yield [
        line._replace(name_class=UNKNOWN) if is_turn_start else line
        for line, is_turn_start in pairs
    ], states
    if all(len(line.gap) > 1 for line, is_turn_start in pairs[1:] if is_turn_start):
        yield [Line(line.gap, "", line.content) for line in lines], states


def _count(transcripts: Iterable[str | None]) -> np.ndarray:
    counts = np.zeros((_NUM_STATES + 1, _FEATURE_OFFSETS[-1]), np.int64)
    for transcript in transcripts:
        for lines, states in _label_and_augment(split_lines(transcript or "")):
            np.add.at(counts, ([_NUM_STATES, *states[:-1]], states), 1)
            np.add.at(
                counts,
                (np.array(states)[:, None], observe(lines) + _FEATURE_OFFSETS[:-1]),
                1,
            )
    return counts


def _count_batches(batches: Batches) -> Batches:
    counts = _count(
        text
        for batch in slice_batches(batches, "text")
        for text in batch["text"].to_pylist()
    ).ravel()
    yield pa.record_batch({"cell": np.flatnonzero(counts), "seen": counts[counts > 0]})
