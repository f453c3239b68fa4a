"""Euclidean distances between points within a single task."""

from __future__ import annotations

import numpy as np

# At this dimension and above, matrix multiplication is much cheaper than summing over the axes.
MATMUL_MIN_DIM = 4

# Conservative bound on the relative error of distances computed by matrix multiplication.
MATMUL_TOLERANCE = 1e-11


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return squared distances between broadcastable point arrays whose first index is the axis.

    Terms are added axis by axis, so the result is bit-identical to the SQL expression.
    """
    total = None
    for p, q in zip(a, b, strict=True):
        term = p - q
        term *= term
        total = term if total is None else np.add(total, term, out=total)
    return total


def pairwise_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per query and one column per point."""
    return squared_distance(queries[:, :, None], points[:, None, :])


def within_distance_mask(
    queries: np.ndarray, points: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return exactly ``pairwise_squared_distances(queries, points) <= limits``, one limit per query."""
    if len(points) < MATMUL_MIN_DIM:
        return pairwise_squared_distances(queries, points) <= limits[:, None]
    q = queries - points[:, :1]
    p = points - points[:, :1]
    q_norm = (q * q).sum(axis=0)
    p_norm = (p * p).sum(axis=0)
    error_bound = MATMUL_TOLERANCE * (q_norm + p_norm.max())
    estimate = q.T @ (-2 * p)
    estimate += p_norm
    mask = estimate <= (limits - q_norm + error_bound)[:, None]
    definitely_within = estimate < (limits - q_norm - error_bound)[:, None]
    if np.count_nonzero(mask) != np.count_nonzero(definitely_within):
        row, column = np.nonzero(mask & ~definitely_within)
        mask[row, column] = (
            squared_distance(queries[:, row], points[:, column]) <= limits[row]
        )
    return mask
