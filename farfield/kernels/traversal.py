"""Farthest-first traversal of the groups within a single task.

``min_sq_dists`` holds each row's squared distance to the nearest center selected so far. Ties are
broken by lowest row index.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from farfield.kernels.distances import squared_distance

# Groups of similar size are stacked into matrices of about this many rows, which fit in cache.
MAX_STACK_ROWS = 12_000


class TraversalResult(NamedTuple):
    """Selected rows, group by group, with the squared covering radius before and after each selection."""

    row: np.ndarray
    rank: np.ndarray
    squared_gap: np.ndarray
    squared_radius: np.ndarray


def farthest_first_traversal(
    coords: np.ndarray,
    min_sq_dists: np.ndarray,
    offsets: np.ndarray,
    k: int | None,
    shrink_factor: float | None,
) -> TraversalResult:
    """Traverse each group until it has ``k`` centers or its radius reaches the target.

    The target is zero or, if ``shrink_factor`` is given, the first radius divided by that factor.
    """
    sizes = np.diff(offsets)
    pending = np.argsort(-sizes, kind="stable")
    results = []
    while len(pending):
        width = sizes[pending[0]]
        groups, pending = np.split(pending, [max(1, MAX_STACK_ROWS // width)])
        # Short groups are padded with their last row; ties go to the original, so padding is never selected.
        rows = np.minimum(
            offsets[groups, None] + np.arange(width), offsets[groups + 1, None] - 1
        )
        results.append(
            _traverse_stack(
                coords.take(rows, axis=1), min_sq_dists[rows], rows, k, shrink_factor
            )
        )
    return TraversalResult(*map(np.concatenate, zip(*results)))


def _traverse_stack(
    coords: np.ndarray,
    min_sq_dists: np.ndarray,
    rows: np.ndarray,
    k: int | None,
    shrink_factor: float | None,
) -> TraversalResult:
    groups = np.arange(len(rows))
    farthest = min_sq_dists.argmax(axis=1)
    sq_radius = min_sq_dists[groups, farthest]
    active = sq_radius > 0
    target_radius = 0.0
    steps = []
    while not steps or (active.any() and len(steps) != k):
        center, sq_gap = farthest, sq_radius
        np.minimum(
            min_sq_dists,
            squared_distance(coords, coords[:, groups, center, None]),
            out=min_sq_dists,
        )
        farthest = min_sq_dists.argmax(axis=1)
        sq_radius = min_sq_dists[groups, farthest]
        if shrink_factor and not steps:
            target_radius = np.sqrt(sq_radius) / shrink_factor
        steps.append((active, rows[groups, center], sq_gap, sq_radius))
        active = active & (np.sqrt(sq_radius) > target_radius)
    valid, centers, sq_gaps, sq_radii = (
        np.stack(column, axis=1) for column in zip(*steps)
    )
    return TraversalResult(
        centers[valid],
        valid.cumsum(axis=1, dtype=np.int32)[valid],
        sq_gaps[valid],
        sq_radii[valid],
    )


def farthest_point_per_prefix(
    coords: np.ndarray, min_sq_dists: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the farthest row and its squared distance for each prefix of ``centers``, empty one first."""
    min_sq_dists = min_sq_dists.copy()
    rows = [min_sq_dists.argmax()]
    sq_radii = [min_sq_dists[rows[-1]]]
    for center in centers.T:
        np.minimum(min_sq_dists, squared_distance(coords, center), out=min_sq_dists)
        rows.append(min_sq_dists.argmax())
        sq_radii.append(min_sq_dists[rows[-1]])
    return np.array(rows), np.array(sq_radii)
