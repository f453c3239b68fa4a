"""Streaming k-center updates that merge a coreset of new readings into the current centers."""

from __future__ import annotations

import numpy as np

from farfield.kernels.assignment import NearestCenterIndex
from farfield.kernels.traversal import farthest_first_traversal


def update_centers(
    coords: np.ndarray, cover_radii: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, float, float]:
    """Run one step of the doubling algorithm and return the center rows, radius bound and threshold.

    The input rows are the existing centers plus a new coreset, marked by a NaN threshold. Each row
    represents the readings within its ``cover_radii`` entry.
    """
    is_new = np.isnan(thresholds)
    old_centers = np.flatnonzero(~is_new)
    offsets = np.array([0, len(is_new)])
    threshold = thresholds[old_centers].max(initial=0.0)
    coreset_radius = cover_radii[is_new].max()

    def min_sq_dists_to(rows: np.ndarray) -> np.ndarray:
        return NearestCenterIndex(coords[:, rows]).nearest(coords)[1][0]

    candidates = farthest_first_traversal(
        coords, min_sq_dists_to(old_centers), offsets, k + 1, None
    )
    centers = np.concatenate(
        [old_centers, candidates.row[np.sqrt(candidates.squared_gap) > threshold]]
    )
    if len(centers) > k or coreset_radius > threshold:
        reclustered = farthest_first_traversal(
            coords, np.full(len(is_new), np.inf), offsets, k, None
        )
        threshold = max(
            2 * threshold, coreset_radius, np.sqrt(reclustered.squared_radius[-1])
        )
        centers = reclustered.row[np.sqrt(reclustered.squared_gap) >= threshold]
    # The factor absorbs floating-point error in the triangle inequality.
    return (
        centers,
        (np.sqrt(min_sq_dists_to(centers)) + cover_radii).max() * (1 + 1e-12),
        threshold,
    )
