"""MinHash signatures of all subsequences of a text, in space linear in its length (Peng, Wang and Deng, 2023).

The Cartesian tree of a sequence has the minimum at its root, with subtrees built recursively from either side.
A node at ``centre`` whose subtree covers ``[left, right)`` is a compact window: every subsequence in that
range that contains the centre has the centre's value as its MinHash.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from coinstrata.llm.words import GOLDEN, mix_hash

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Break hash ties by position times this odd constant, which keeps the trees shallow for repetitive text.
_TIE_BREAKER = 0x9E3779B1


class CompactWindows(NamedTuple):
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> CompactWindows:
    """Return the compact windows of at least ``width`` tokens in each ``[left, right)`` range, sorted by centre.

    Hashes are compared by their upper 32 bits. All Cartesian trees are built together top-down, one level per pass.
    """
    positions = np.arange(len(hashes), dtype=np.uint64)
    keys = np.append(
        (hashes & ~_LOW_32_MASK) | (positions * np.uint64(_TIE_BREAKER) & _LOW_32_MASK),
        np.uint64(0),
    )
    tie_breaker_inverse = np.uint64(pow(_TIE_BREAKER, -1, 1 << 32))
    spans = np.stack([left, right], axis=1)
    levels = [np.empty((0, 3), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_keys = np.minimum.reduceat(keys[: spans[-1, 1] + 1], spans.ravel())[::2]
        centre = (min_keys * tie_breaker_inverse & _LOW_32_MASK).view(np.int64)
        levels.append(np.stack([spans[:, 0], centre, spans[:, 1]], axis=1))
        spans = np.stack(
            [spans[:, 0], centre, centre + 1, spans[:, 1]], axis=1
        ).reshape(-1, 2)
    nodes = np.concatenate(levels)
    return CompactWindows(*nodes[np.argsort(nodes[:, 1])].T)


def compute_signature_intervals(
    tokens: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    width: int,
    seeds: Sequence[int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group subsequences of ``width`` tokens by their combined MinHash signature across several hash functions.

    Returns each group's signature and the first and last start positions of its subsequences. For each hash
    function, the compact windows partition the start positions into intervals. The groups are the intersections
    of those intervals across all hash functions.
    """
    trees = [
        build_compact_windows(mix_hash(tokens, seed), left, right, width)
        for seed in seeds
    ]
    starts_by_tree = [np.maximum(tree.left, tree.centre - width + 1) for tree in trees]
    first_start = np.sort(np.concatenate(starts_by_tree))
    first_start = first_start[np.diff(first_start, prepend=-1) > 0]
    last_start = np.full(len(first_start), len(tokens))
    signature = np.full(len(first_start), seeds[0], np.uint64)
    for tree, tree_starts in zip(trees, starts_by_tree, strict=True):
        node_idx = np.searchsorted(tree_starts, first_start, "right") - 1
        last_start = np.minimum(
            last_start, np.minimum(tree.centre, tree.right - width)[node_idx]
        )
        signature = mix_hash(signature, 0) * GOLDEN + tokens[tree.centre[node_idx]]
    return signature, first_start, last_start
