"""Algorithms on a task's proximity graph, which connects points within a distance threshold."""

from __future__ import annotations

import itertools

import numpy as np

from farfield.kernels.kdtree import KdTree


def union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the components joined by the edges. ``root`` maps each node to its component's lowest node."""
    while True:
        src, dst = root[src], root[dst]
        roots_differ = src != dst
        if not roots_differ.any():
            return root
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent


def core_components(
    coords: np.ndarray, is_core: np.ndarray, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each point with the lowest index of every core-point component it belongs to or borders."""
    core_rows = np.flatnonzero(is_core)
    non_core_rows = np.flatnonzero(~is_core)
    if not len(core_rows):
        return core_rows, core_rows
    tree = KdTree(coords.take(core_rows, axis=1))
    root = np.arange(len(core_rows))
    for src, dst in tree.pairs(coords.take(core_rows, axis=1), limit):
        root = union_components(root, src[src < dst], dst[src < dst])
    encoded_pairs = [core_rows * len(is_core) + core_rows[root]]
    for non_core_idx, core_idx in tree.pairs(coords.take(non_core_rows, axis=1), limit):
        encoded_pairs.append(
            non_core_rows[non_core_idx] * len(is_core) + core_rows[root[core_idx]]
        )
    return np.divmod(np.unique(np.concatenate(encoded_pairs)), len(is_core))


def compute_removal_rounds(
    coords: np.ndarray,
    weight: np.ndarray,
    weight_threshold: np.ndarray,
    limit: float,
    max_rounds: int,
) -> np.ndarray:
    """Return the 1-based round in which each point is removed, or 0 if it is never removed.

    A point is removed once the weight remaining in its neighborhood is at most ``weight_threshold``.
    """
    tree = KdTree(coords, weight)
    neighbor_weight = tree.weight_within(coords, limit)
    removal_round = np.zeros(len(weight), dtype=np.int32)
    for round_number in range(1, max_rounds + 1):
        to_remove = np.flatnonzero(
            (neighbor_weight <= weight_threshold) & (removal_round == 0)
        )
        if not len(to_remove):
            break
        removal_round[to_remove] = round_number
        for removed_idx, neighbor in tree.pairs(coords.take(to_remove, axis=1), limit):
            np.subtract.at(neighbor_weight, neighbor, weight[to_remove[removed_idx]])
    return removal_round


def maximal_independent_set(coords: np.ndarray, limit: float) -> np.ndarray:
    """Select points that are pairwise beyond the limit, with every other point within the limit of one.

    ``coords`` holds x, y and a layer. Grid cells slightly wider than the distance are colored in a
    2x2 pattern and processed one color at a time, so points selected together cannot conflict.
    """
    cells = np.floor(coords[:2] / (1.01 * np.sqrt(limit)))
    colors = cells[0] % 2 * 2 + cells[1] % 2
    remaining = np.lexsort((*cells, coords[2]))
    cell_ids = np.empty(len(remaining), dtype=np.intp)
    keys = np.vstack([cells, coords[2]])[:, remaining]
    cell_ids[remaining] = np.append(0, np.diff(keys, axis=1).any(axis=0).cumsum())
    selected = []
    for color in itertools.cycle(range(4)):
        if not len(remaining):
            return np.concatenate(selected)
        candidates = remaining[colors[remaining] == color]
        if len(candidates):
            selected.append(
                candidates[np.unique(cell_ids[candidates], return_index=True)[1]]
            )
            tree = KdTree(coords.take(selected[-1], axis=1))
            remaining = remaining[
                tree.weight_within(coords.take(remaining, axis=1), limit) == 0
            ]
