"""K-center with outliers: cover a small weighted coreset with K discs, excluding at most Z weight."""

from __future__ import annotations

import numpy as np

from farfield.kernels.distances import pairwise_squared_distances, squared_distance
from farfield.kernels.traversal import farthest_first_traversal

# The binary search for the smallest feasible radius stops when its bounds are within this factor.
TOLERANCE = 1.05

MAX_MATRIX_ENTRIES = 16_000


def _weight_within_radius(
    coords: np.ndarray, weight: np.ndarray, subset: np.ndarray, r: float
) -> np.ndarray:
    """Return, for each point, the total weight of the ``subset`` points within ``r`` of it."""
    total = np.zeros(len(weight))
    for rows in np.array_split(
        subset, len(subset) * len(weight) // MAX_MATRIX_ENTRIES + 1
    ):
        total += weight[rows] @ (
            pairwise_squared_distances(coords[:, rows], coords) <= r * r
        )
    return total


def _greedy_disc_cover(
    coords: np.ndarray, weight: np.ndarray, k: int, r: float, spread: float
) -> tuple[list[int], float]:
    """Repeatedly select the heaviest disc of radius ``r`` and mark points within ``spread * r`` covered."""
    uncovered, centers = np.arange(len(weight)), []
    gain = _weight_within_radius(coords, weight, uncovered, r)
    while len(uncovered) and len(centers) < k:
        centers.append(gain.argmax())
        is_covered = (
            squared_distance(coords[:, uncovered], coords[:, centers[-1]])
            <= (spread * r) ** 2
        )
        gain -= _weight_within_radius(coords, weight, uncovered[is_covered], r)
        uncovered = uncovered[~is_covered]
    return centers, weight[uncovered].sum()


def search_cover_radius(
    coords: np.ndarray, weight: np.ndarray, k: int, z: int, spread: float
) -> tuple[list[int], float]:
    """Binary-search for the smallest feasible radius; return its greedy centers and an infeasible radius.

    With a spread of 3, the greedy cover succeeds whenever any cover exists (Charikar et al., SODA
    2001), so the infeasible radius is a lower bound on the optimal radius of the coreset.
    """
    centers, uncovered_weight = _greedy_disc_cover(coords, weight, k, 0.0, spread)
    if uncovered_weight <= z:
        return centers, 0.0
    centers = [0]
    low = 0.0
    high = float(np.linalg.norm(np.ptp(coords, axis=1)))
    while high > TOLERANCE * low:
        r = (low + high) / 2
        candidate_centers, uncovered_weight = _greedy_disc_cover(
            coords, weight, k, r, spread
        )
        if uncovered_weight <= z:
            centers, high = candidate_centers, r
        else:
            low = r
    return centers, low


def fill_remaining_centers(
    coords: np.ndarray, weight: np.ndarray, centers: list[int], k: int, z: int
) -> tuple[float, list[int]]:
    """Add centers at the farthest inliers, up to ``k`` in total, and return the radius and centers."""
    centers = list(centers)
    min_sq_dists = pairwise_squared_distances(coords[:, centers], coords).min(axis=0)
    while True:
        order = np.argsort(-min_sq_dists, kind="stable")
        inliers = order[weight[order].cumsum() > z]
        radius = float(np.sqrt(min_sq_dists[inliers[0]])) if len(inliers) else 0.0
        if len(centers) == k or not radius:
            return radius, centers
        centers.append(inliers[0])
        min_sq_dists = np.minimum(
            min_sq_dists, squared_distance(coords, coords[:, inliers[0]])
        )


def separation_bound(
    coords: np.ndarray, weight: np.ndarray, k: int, z: int, coreset_radius: float
) -> float:
    """Return a lower bound on the optimal disc diameter, derived from well-separated heavy points.

    Each point represents weight, including its own, that lies within ``coreset_radius`` of it.
    """
    bound, min_weight = 0.0, z + 1
    while min_weight:
        heavy_rows = np.flatnonzero(weight >= min_weight)
        n_required = k + z // min_weight + 1
        if len(heavy_rows) >= n_required:
            min_sq_dists = np.full(len(heavy_rows), np.inf)
            offsets = np.array([0, len(heavy_rows)])
            traversal = farthest_first_traversal(
                coords[:, heavy_rows], min_sq_dists, offsets, n_required - 1, None
            )
            separation = float(np.sqrt(traversal.squared_radius[-1]))
            bound = max(
                bound,
                separation if min_weight == 1 else separation - 2 * coreset_radius,
            )
        min_weight //= 2
    return bound
