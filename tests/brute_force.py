"""Brute-force reference implementations that share no code with the library."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq


def is_valid_point(coords: list | None, dim: int = 2) -> bool:
    return len(coords or ()) == dim and all(
        value is not None and abs(value) <= 1e9 for value in coords
    )


def load(data_dir: str, table: str = "points", dim: int = 2, **filters) -> list[dict]:
    """Load the valid rows that match the equality filters, deduplicated and sorted by id."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    rows_by_id = {
        row[arrow_table.column_names[0]]: row
        for row in arrow_table.to_pylist()
        if is_valid_point(row["coords"], dim)
        and row.get("event_time", True)
        and all(row[name] == value for name, value in filters.items())
    }
    return [{"id": row_id, **rows_by_id[row_id]} for row_id in sorted(rows_by_id)]


def to_arrays(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([row["id"] for row in rows]), np.array(
        [row["coords"] for row in rows]
    )


def squared_distances(points: np.ndarray, target) -> np.ndarray:
    return sum((points[:, axis] - value) ** 2 for axis, value in enumerate(target))


def assign_to_centers(points: np.ndarray, centers) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the distance to it."""
    sq_distances = np.array([squared_distances(points, center) for center in centers])
    return sq_distances.argmin(axis=0), np.sqrt(sq_distances.min(axis=0))


def traverse(points: np.ndarray, k: int) -> tuple[list[int], list[float]]:
    """Run farthest-first traversal and return the center indices and the radius after each step."""
    center_indices = []
    radii = []
    min_sq_distances = np.full(len(points), np.inf)
    while len(center_indices) < k and min_sq_distances.max(initial=0) > 0:
        center_indices.append(int(min_sq_distances.argmax()))
        min_sq_distances = np.minimum(
            min_sq_distances, squared_distances(points, points[center_indices[-1]])
        )
        radii.append(math.sqrt(min_sq_distances.max()))
    return center_indices, radii


def two_stage_centers(
    ids: np.ndarray, points: np.ndarray, k: int, n_buckets: int
) -> np.ndarray:
    """Return the center indices for points sorted by id and partitioned by id modulo ``n_buckets``."""
    subsets = (np.flatnonzero(ids % n_buckets == bucket) for bucket in range(n_buckets))
    coreset = np.sort(
        np.concatenate([subset[traverse(points[subset], k)[0]] for subset in subsets])
    )
    return coreset[traverse(points[coreset], k)[0]]


def optimal_radius(points: np.ndarray, k: int, n_outliers: int = 0) -> float:
    """Return the smallest radius at which some k of the points cover all but ``n_outliers``."""
    distances = np.sqrt([squared_distances(points, point) for point in points])
    center_sets = itertools.combinations(range(len(points)), min(k, len(points)))
    return min(
        np.sort(distances[list(centers)].min(axis=0))[-1 - n_outliers]
        for centers in center_sets
    )


def neighbor_lists(points: np.ndarray, d: float) -> list[np.ndarray]:
    return [
        np.flatnonzero(np.sqrt(squared_distances(points, point)) <= d)
        for point in points
    ]


def isolation(points: np.ndarray, k: int) -> np.ndarray:
    return np.sqrt(
        [np.partition(squared_distances(points, point), k)[k] for point in points]
    )


def connected_components(nodes, get_neighbors) -> dict:
    """Map each node to the smallest node of its component in the subgraph induced by ``nodes``."""
    node_set, labels = set(nodes), {}
    for start in sorted(node_set):
        stack = [start]
        while stack:
            node = stack.pop()
            if node in node_set and node not in labels:
                labels[node] = start
                stack.extend(get_neighbors(node))
    return labels


def neighborhood_cells(
    cell: tuple[int, int], cell_radius: int
) -> list[tuple[int, int]]:
    offsets = range(-cell_radius, cell_radius + 1)
    return [(cell[0] + i, cell[1] + j) for i in offsets for j in offsets]


def to_grid_cells(points, d: float) -> list[tuple[int, int]]:
    cell_size = d / math.sqrt(8)
    return [
        (math.floor(point[0] / cell_size), math.floor(point[1] / cell_size))
        for point in points
    ]


def neighborhood_counts(points, d: float, cell_radius: int) -> np.ndarray:
    """For each point, count the points within ``cell_radius`` cells along both axes."""
    cells = np.array(to_grid_cells(points, d))
    return np.array(
        [(np.abs(cells - cell) <= cell_radius).all(axis=1).sum() for cell in cells]
    )


def grid_classes(points, d: float, m: int) -> list[str]:
    sparse_masks = [
        neighborhood_counts(points, d, cell_radius) <= m for cell_radius in (3, 1)
    ]
    return np.select(sparse_masks, ["sure", "uncertain"], "inlier").tolist()


def grid_totals(points, d: float, m: int) -> tuple[int, int]:
    class_counts = Counter(grid_classes(points, d, m))
    return class_counts["sure"], class_counts["uncertain"]


def smallest_circle_radius(points: np.ndarray) -> float:
    """Return the minimum enclosing circle's radius, trying all pairs and triples of a growing support set."""
    z = (points - points[0]) @ [1, 1j]
    support, center, radius = [z[0]], z[0], 0.0
    while np.abs(z - center).max() > radius * (1 + 1e-9):
        support.append(z[np.abs(z - center).argmax()])
        candidates = [(a + b) / 2 for a, b in itertools.combinations(support, 2)]
        for a, b, c in itertools.combinations(support, 3):
            w = (c - a) / (b - a)
            if w.imag:
                candidates.append(a + (b - a) * (w - abs(w) ** 2) / (2j * w.imag))
        center = min(
            candidates,
            key=lambda candidate: np.abs(np.array(support) - candidate).max(),
        )
        radius = np.abs(np.array(support) - center).max()
    return radius


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def greedy_max_coverage(points, site_ids, sites, radius, k) -> list[tuple]:
    coverage = np.array(
        [np.sqrt(squared_distances(points, site)) <= radius for site in sites]
    )
    selected, total_covered = [], 0
    while len(selected) < k and coverage.any():
        best = coverage.sum(axis=1).argmax()
        total_covered += coverage[best].sum()
        selected.append(
            (len(selected) + 1, site_ids[best], coverage[best].sum(), total_covered)
        )
        coverage = coverage[:, ~coverage[best]]
    return selected
