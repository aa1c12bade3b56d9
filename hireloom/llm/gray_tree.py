"""A hierarchical fingerprint index for Hamming search (based on Tang, Yu, Aref, Malluhi and Ouzzani, 2015).

Fingerprints adjacent in Gray order share most of their leading bits. Each internal node stores a ``mask``
of the bits common to all its descendants, and a ``pattern`` with their values. The bits that two nodes
both fix, but to different values, give a lower bound on the distance between their descendants. The bound
never decreases with depth, so a node pair can be pruned once it exceeds the maximum distance.
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_PAIRS_PER_BATCH = 1 << 13

Level = tuple[np.ndarray, np.ndarray]


def build(fingerprints: np.ndarray, height: int) -> list[Level]:
    """Build the masks and patterns for each tree level, starting from the leaves."""
    levels = [(np.full_like(fingerprints, 2**64 - 1), fingerprints)]
    for _ in range(height):
        masks, patterns = levels[-1]
        starts = np.arange(0, len(masks), _FAN_OUT)
        ones = np.bitwise_and.reduceat(patterns & masks, starts)
        zeros = np.bitwise_and.reduceat(~patterns & masks, starts)
        levels.append((ones | zeros, ones))
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, equal_bits: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in bounded batches, the indices of all pairs within ``max_distance`` that match on ``equal_bits``.

    Both arrays must hold unsigned fingerprints in Gray order. In a self-join (``left is right``), each pair appears once.
    """
    height = 1
    while _FAN_OUT**height < max(len(left), len(right)):
        height += 1
    left_levels = build(left, height)
    right_levels = left_levels if left is right else build(right, height)
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        if level == 0:
            yield left_idx, right_idx
            continue
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_levels[level - 1],
            right_levels[level - 1],
        )
        left_idx = (left_idx[:, None] * _FAN_OUT + left_child).ravel()
        right_idx = (right_idx[:, None] * _FAN_OUT + right_child).ravel()
        is_valid = (left_idx < len(left_masks)) & (right_idx < len(right_masks))
        if left is right:
            is_valid &= left_idx < right_idx if level == 1 else left_idx <= right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        diff_bits = (
            (left_patterns[left_idx] ^ right_patterns[right_idx])
            & left_masks[left_idx]
            & right_masks[right_idx]
        )
        candidates = np.flatnonzero(
            (np.bitwise_count(diff_bits) <= max_distance)
            & (diff_bits & equal_bits == 0)
        )
        for start in range(0, len(candidates), _PAIRS_PER_BATCH):
            batch = candidates[start : start + _PAIRS_PER_BATCH]
            stack.append((level - 1, left_idx[batch], right_idx[batch]))


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int, equal_bits: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the connected components of the close-pair graph."""
    nodes = left if left is right else np.concatenate([left, right])
    root = np.arange(len(nodes))
    for left_idx, right_idx in find_close_pairs(left, right, max_distance, equal_bits):
        endpoints = root[np.stack([left_idx, right_idx + len(nodes) - len(right)])]
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
    non_root_idx = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[non_root_idx], nodes[root[non_root_idx]]
