"""SQL expression builders for per-row array and string processing."""

from collections.abc import Callable

_SCAN_BLOCK = 256


def let(body: str, /, **values: str) -> str:
    """Bind each value once for use in later bindings and ``body``. Inside lambdas, Spark would re-evaluate it."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_name: str, combine: Callable[[str, str], str]) -> str:
    """Build a prefix scan: element ``i`` folds the first ``i`` values from 0. Blocks avoid recopying long arrays."""
    block = f"slice({array_name}, block_start, {_SCAN_BLOCK})"
    merge_expr = f"(part, number) -> concat(part, array({combine('element_at(part, -1)', 'number')}))"
    block_scan = f"slice(aggregate({block}, array(element_at(done, -1)), {merge_expr}), 2, {_SCAN_BLOCK})"
    block_starts = f"sequence(1, size({array_name}) + 1, {_SCAN_BLOCK})"
    return f"aggregate({block_starts}, array(0), (done, block_start) -> concat(done, {block_scan}))"


def encode_fixed_width(text: str) -> str:
    """Encode text as UTF-32 (four bytes per code point), so ``between`` can slice without scanning from the start."""
    return f"encode({text}, 'UTF-32')"


def between(utf32: str, start: str, end: str) -> str:
    """Decode code points ``start`` to ``end`` (exclusive). Prepending a BOM preserves a leading BOM in the slice."""
    return f"decode(concat(X'0000FEFF', substring({utf32}, 4 * ({start}) + 1, 4 * ({end} - ({start})))), 'UTF-32')"


def matches(text: str, pattern: str) -> str:
    """Find leftmost non-overlapping regex matches as structs of ``start``, ``end`` (in code points) and ``value``."""
    match_spans = let(
        "transform(found, (v, i) -> named_struct('start', ends[i + 1] - length(v), 'end', ends[i + 1], 'value', v))",
        gaps=f"split({text}, r'{pattern}', -1)",
        strides="transform(found, (v, i) -> length(gaps[i]) + length(v))",
        ends=prefix_scan("strides", "{} + {}".format),
    )
    return let(
        f"if(size(found) = 0, array(), {match_spans})",
        found=f"regexp_extract_all({text}, r'{pattern}', 0)",
    )
