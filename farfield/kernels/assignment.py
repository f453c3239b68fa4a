"""Nearest-center assignment for a batch of points."""

from __future__ import annotations

import numpy as np

from farfield.kernels.distances import squared_distance
from farfield.kernels.kdtree import KdTree

# Up to this many centers, a brute-force scan is faster than a k-d tree search.
MAX_BRUTE_FORCE_CENTERS = 512


class NearestCenterIndex:
    """Nearest-neighbor index over a fixed set of centers. Ties are broken by lowest center index."""

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        self.tree = (
            KdTree(centers) if centers.shape[1] > MAX_BRUTE_FORCE_CENTERS else None
        )

    def nearest(
        self, points: np.ndarray, places: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and squared distances of each point's ``places`` nearest centers.

        Both results have one row per rank, padded with -1 and infinity if there are too few centers.
        """
        if self.tree is not None:
            indices, sq_dists = self.tree.nearest(points, places)
            return indices.T, sq_dists.T
        indices = np.full((places, points.shape[1]), -1)
        sq_dists = np.full(indices.shape, np.inf)
        for center_idx, center in enumerate(self.centers.T):
            sq_dist = squared_distance(points, center)
            rows = np.flatnonzero(sq_dist < sq_dists[-1])
            indices[-1, rows], sq_dists[-1, rows] = center_idx, sq_dist[rows]
            for rank in range(places - 1, 0, -1):
                rows = rows[sq_dists[rank, rows] < sq_dists[rank - 1, rows]]
                for matrix in (indices, sq_dists):
                    matrix[rank - 1 : rank + 1, rows] = matrix[
                        rank - 1 : rank + 1, rows
                    ][::-1]
        return indices, sq_dists
