"""Lower levels of the Gray-order index: search one pair of segments within a task."""

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 1 << 16
_LEFT_CHILDREN = np.array([0, 0, 1, 1])
_RIGHT_CHILDREN = np.array([0, 1, 0, 1])


def _build_tree_levels(
    fingerprints: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return masks of each node's common one bits and zero bits, per level from the leaves up."""
    levels = [(fingerprints, ~fingerprints)]
    for _ in range(height):
        pair_starts = np.arange(0, len(levels[-1][0]), 2)
        levels.append(
            tuple(np.bitwise_and.reduceat(masks, pair_starts) for masks in levels[-1])
        )
    return levels


def find_close_pairs(
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
    prefix_bits: int,
    is_self_join: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints that share a prefix and are within ``max_distance``.

    Both trees are traversed together. A node pair and its subtrees are pruned once their common
    bits differ too much. Depth-first traversal keeps the stack small.
    """
    height = max(len(left), len(right)).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    suffix_mask = np.uint64((1 << (64 - prefix_bits)) - 1)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        level -= 1
        (a_ones, a_zeros), (b_ones, b_zeros) = left_levels[level], right_levels[level]
        a = (2 * a[:, None] + _LEFT_CHILDREN).ravel()
        b = (2 * b[:, None] + _RIGHT_CHILDREN).ravel()
        is_valid = (a < len(a_ones)) & (b < len(b_ones))
        if is_self_join:
            is_valid &= a <= b if level else a < b
        a, b = a[is_valid], b[is_valid]
        diff_bits = (a_ones[a] & b_zeros[b]) | (a_zeros[a] & b_ones[b])
        is_close = (diff_bits <= suffix_mask) & (
            np.bitwise_count(diff_bits) <= max_distance
        )
        a, b = a[is_close], b[is_close]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((level, a[batch], b[batch]))


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the components of each pair in place, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int, prefix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the components of the close pairs."""
    is_self_join = left[0] == right[0]
    fingerprints = left if is_self_join else np.concatenate([left, right])
    roots = np.arange(len(fingerprints))
    for a, b in find_close_pairs(left, right, max_distance, prefix_bits, is_self_join):
        _union_components(roots, a, b + len(fingerprints) - len(right))
    has_parent = roots != np.arange(len(fingerprints))
    return fingerprints[has_parent], fingerprints[roots[has_parent]]
