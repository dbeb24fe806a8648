"""Strict parsing of the feed's JSON, where one malformed value must not affect any other."""

import re
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstrata.functions import ColumnOrName

_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
# Spark adds quotes when it reads the unquoted forms of these literals as strings.
_NON_FINITE = ("NaN", "Infinity", "-Infinity", '"NaN"', '"Infinity"', '"-Infinity"')
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NEXT_BRACE_PATTERN = re.compile(rf'(?:[^"{{}}]++|"{_STRING_CONTENT}")*+([{{}}])')
_STRING_MARKER = "$"
_RFC_3339 = r"(?i)\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def parse_json_array(text: ColumnOrName, element_type: str) -> Column:
    """Parse a string that is exactly one JSON array with no null elements; return null for any other input.

    On its own, ``from_json`` accepts a single object as an array and ignores content after the first
    value. The input is therefore wrapped as the first of two elements of an outer array, which only
    parses if the input is one complete array.
    """
    wrapped_json = F.concat(F.lit("["), text, F.lit(",[]]"))
    outer_array = F.from_json(
        wrapped_json, f"array<array<{element_type}>>", {"allowSingleQuotes": "false"}
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        elements = F.get(parsed, 0)
        sentinel = F.get(parsed, 1)
        is_complete = (F.size(parsed) == 2) & (F.size(sentinel) == 0)
        return F.when(
            is_complete & F.forall(elements, lambda element: element.isNotNull()),
            elements,
        )

    # Bind the parsed value to a lambda variable so the JSON is parsed once, however often it is referenced.
    return F.get(F.transform(F.array(outer_array), unwrap_if_valid), 0)


def parse_json_number(text: Column) -> Column:
    """Parse a quoted or unquoted JSON number, including NaN and infinities, as a double; null if invalid.

    A plain cast would also accept padded text, hexadecimal and suffixed forms such as ``1d``.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.cast("double")).when(
        text.isin(*_NON_FINITE), F.btrim(text, F.lit('"')).cast("double")
    )


def quote_float_literals(text: ColumnOrName, fields: Iterable[str]) -> Column:
    """Quote float literals in the given JSON fields so Spark does not normalize them, e.g. 1.50 to 1.5."""
    key_pattern = rf'"(?:{"|".join(fields)})"\s*:\s*'
    float_pattern = r"-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?|-0"
    return F.regexp_replace(
        text, rf"({key_pattern})({float_pattern})(?=\s*[,}}])", '$1"$2"'
    )


def split_json_array(array_text: Column) -> Column:
    """Split a well-formed JSON array of objects into single-line JSON strings, preserving values verbatim."""

    @F.arrow_udf("array<string>")
    def split_objects_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _split_json_objects(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    return split_objects_udf(array_text)


def mark_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string, including keys, with a marker.

    When read as strings, "1" and 1 are indistinguishable. Marked values keep their types and can be parsed one
    level at a time, so problems in nested content, such as a duplicate key, do not affect them.
    """
    return F.regexp_replace(text, f'"({_STRING_CONTENT}")', rf'"\{_STRING_MARKER}$1')


def unmarked(value: Column) -> Column:
    """Strip the marker from a marked string; return null for other JSON types."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def marked_struct_type(names: Iterable[str]) -> str:
    """Build the DDL struct type for reading the given fields of a marked object."""
    return f"struct<{', '.join(f'`{_STRING_MARKER}{name}`: string' for name in dict.fromkeys(names))}>"


def get_marked_field(record: Column, path: Sequence[str]) -> Column:
    """Return the marked value at a key path in a ``marked_struct_type`` record; null if a parent is not an object."""
    value = record[_STRING_MARKER + path[0]]
    for name in path[1:]:
        value = F.from_json(
            F.when(value.startswith("{"), value), marked_struct_type([name])
        )[_STRING_MARKER + name]
    return value


def json_type(value: Column) -> Column:
    """Return the JSON type name of a marked value."""
    type_by_prefix = {
        _STRING_MARKER: "string",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }
    lookup = F.create_map(
        *(F.lit(text) for pair in type_by_prefix.items() for text in pair)
    )
    return F.when(value.isNull(), "null").otherwise(
        F.coalesce(lookup[F.substring(value, 1, 1)], F.lit("number"))
    )


def _parse_string_array(value: Column) -> Column:
    strings = F.transform(
        F.from_json(F.when(value.startswith("["), value), "array<string>"), unmarked
    )
    return F.when(F.forall(strings, lambda string: string.isNotNull()), strings)


# Casts from a marked value to each supported Spark type. A mismatched JSON type yields null.
STRICT_CASTS: dict[str, Callable[[Column], Column]] = {
    "string": unmarked,
    "double": lambda value: parse_json_number(F.coalesce(unmarked(value), value)),
    "bigint": lambda value: value.try_cast("bigint"),
    "boolean": lambda value: F.when(value.isin("true", "false"), value == "true"),
    "timestamp": lambda value: F.when(
        unmarked(value).rlike(_RFC_3339), F.upper(unmarked(value)).try_cast("timestamp")
    ),
    "array<string>": _parse_string_array,
}


def _split_json_objects(text: str) -> list[str]:
    objects, depth, start, offset = [], 0, 0, 0
    while brace := _NEXT_BRACE_PATTERN.match(text, offset):
        offset = brace.end()
        if not depth:
            start = brace.start(1)
        depth += 1 if brace[1] == "{" else -1
        if not depth:
            objects.append(text[start:offset].replace("\n", " ").replace("\r", " "))
    return objects
