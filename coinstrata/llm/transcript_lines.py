"""Split chat transcripts into lines, detect candidate speaker markers and extract per-line features."""

import re
from collections import Counter
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant")

# Common aliases for each role, plus words that indicate a heading rather than a speaker when followed by a colon.
_ROLE_ALIASES = {
    "system": "system sys developer context",
    "user": "user human q question customer client prompter you benutzer utilisateur usuario",
    "assistant": "assistant ai a answer agent bot chatbot model response assistent asistente",
    "heading": "note example step warning tip summary output input error result source hint",
}
HEADING, UNKNOWN = len(ROLES), len(ROLES) + 1
_NAME_CLASSES = {
    name: index
    for index, names in enumerate(_ROLE_ALIASES.values())
    for name in names.split()
}

_NAME_PATTERN = r"([^\W\d_][\w.]{0,19}(?: \w{1,20})?)"
_TIMESTAMP_PATTERN = r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
# Speaker marker formats. Each has exactly one capture group, so the matched group's index identifies the style.
_MARKER_STYLES = (
    rf"<\|im_start\|>{_NAME_PATTERN}$",
    rf"<\|{_NAME_PATTERN}\|>",
    rf"<{_NAME_PATTERN}>",
    rf"\[{_NAME_PATTERN}\]:?(?!\()",
    rf"\#{{1,4}} {_NAME_PATTERN}(?::|$)",
    rf"\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"{_NAME_PATTERN} ?:(?!\S)",
)
_MARKER_PATTERN = re.compile(rf"{_TIMESTAMP_PATTERN}(?:{'|'.join(_MARKER_STYLES)}) ?")

_UNMARKED_TRANSCRIPT, _NO_MARKER, _STRAY_MARKER, _SPEAKER = range(4)
_MAX_LENGTH_BIN = 12
# Cardinality of each feature.
FEATURE_SIZES = (2 * (_SPEAKER + 2 * (UNKNOWN + 1)), 13, _MAX_LENGTH_BIN + 2, 3)


class Line(NamedTuple):
    """A non-blank line. ``style`` is 0 if it has no marker, and ``gap`` is the whitespace preceding the line."""

    gap: str
    marker: str
    content: str
    style: int = 0
    name: str = ""
    name_class: int = UNKNOWN


def split_lines(transcript: str) -> list[Line]:
    """Parse a transcript into non-blank lines, skipping marker detection inside closed code fences."""
    raw_lines = transcript.replace("\r\n", "\n").split("\n")
    fences = [index for index, raw in enumerate(raw_lines) if raw.count("```") % 2]
    fenced = {
        index + 1
        for opening, closing in zip(fences[::2], fences[1::2])
        for index in range(opening, closing)
    }
    lines, gap = [], ""
    for index, raw in enumerate(raw_lines):
        raw = raw.removesuffix("<|im_end|>")
        if not raw.strip():
            gap += f"{raw}\n"
            continue
        if index not in fenced and (marker := _MARKER_PATTERN.match(raw)):
            name = marker[marker.lastindex].lower()
            name_class = _NAME_CLASSES.get(name.rstrip("0123456789 "), UNKNOWN)
            lines.append(
                Line(
                    gap,
                    marker[0],
                    raw[marker.end() :],
                    marker.lastindex,
                    name,
                    name_class,
                )
            )
        else:
            lines.append(Line(gap, "", raw))
        gap = "\n"
    return lines


def detect_speaker_style(lines: list[Line]) -> int:
    """Return the style of the first known-role marker, falling back to the first non-heading marker, or 0 if none."""
    candidates = [line for line in lines if line.style and line.name_class != HEADING]
    return (
        min(candidates, key=lambda line: line.name_class == UNKNOWN).style
        if candidates
        else 0
    )


def marker_feature_values(name_class: int) -> np.ndarray:
    """Return the possible values of the first feature for a speaker marker of the given name class."""
    return 2 * (_SPEAKER + 2 * name_class) + np.arange(4)


def observe(lines: list[Line]) -> np.ndarray:
    """Extract four categorical features for each line.

    1. Marker type, whether the name repeats (or the transcript is too short to tell), and whether the line is
       first or follows a blank line.
    2. Speaker index in order of appearance, combined with the number of speakers.
    3. Log-scale bin of the text length up to the next speaker, or the next blank line if there are no speakers.
    4. Final punctuation: question mark, period or neither.
    """
    style = detect_speaker_style(lines)
    is_speaker = [
        0 < line.style == style and line.name_class != HEADING for line in lines
    ]
    turn_counts = Counter(
        line.name
        for line, has_speaker in zip(lines, is_speaker, strict=True)
        if has_speaker
    )
    codes = {
        name: 1 + min(index, 3) + 4 * min(len(turn_counts) - 1, 2)
        for index, name in enumerate(turn_counts)
    }
    is_short = turn_counts.total() < 2 * len(turn_counts)
    features, block_size = [], 0
    for index in reversed(range(len(lines))):
        line = lines[index]
        after_blank = index == 0 or len(line.gap) > 1
        if not style:
            kind = _UNMARKED_TRANSCRIPT
        elif line.style == style:
            kind = (
                _SPEAKER
                + 2 * line.name_class
                + (turn_counts[line.name] > 1 or is_short)
            )
        else:
            kind = _STRAY_MARKER if line.style else _NO_MARKER
        block_size += len(line.content)
        is_block_start = is_speaker[index] if style else after_blank
        length_bin = (
            1 + min(block_size.bit_length(), _MAX_LENGTH_BIN) if is_block_start else 0
        )
        ending = {"?": 1, ".": 2}.get(line.content[-1:], 0)
        features.append(
            (
                2 * kind + after_blank,
                codes[line.name] if is_speaker[index] else 0,
                length_bin,
                ending,
            )
        )
        if is_block_start:
            block_size = 0
    return np.array(features[::-1], np.int64).reshape(-1, len(FEATURE_SIZES))
