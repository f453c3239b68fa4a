"""K-d trees for assigning rows to shuffle partitions and finding neighbors within a partition.

Trees are complete and stored in heap order: node 1 is the root, and node ``i`` has the children
``2i`` and ``2i + 1``. All distances and limits are squared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from farfield.kernels.batches import run_offsets
from farfield.kernels.distances import (
    MATMUL_MIN_DIM,
    pairwise_squared_distances,
    squared_distance,
    within_distance_mask,
)

SAMPLES_PER_LEAF = 24

# Approximate maximum leaf size. Leaves are larger when distances use matrix multiplication.
LEAF_POINTS = 96
PRODUCT_LEAF_POINTS = 256

# These four limits bound the working memory of a search.
QUERY_BATCH_SIZE = 8_192
BOX_PAIRS = 131_072
MAX_MATRIX_ENTRIES = 65_536
MAX_BUFFERED_PAIRS = 500_000

# A single limit for all queries, or one per query.
DistanceLimit = float | np.ndarray


class MedianSplits:
    """Median splits of a sample that partition space into ``2 ** depth`` roughly balanced leaves."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.n_leaves = depth, 2**depth
        self.axis = np.zeros(self.n_leaves, dtype=np.intp)
        self.position = np.zeros(self.n_leaves)
        per_leaf = max(1, sample.shape[1] // self.n_leaves)
        rows = np.linspace(0, sample.shape[1] - 1, per_leaf * self.n_leaves).astype(
            np.intp
        )
        sample = self._sheared(sample)
        for level in range(depth):
            nodes = slice(2**level, 2 ** (level + 1))
            rows = rows.reshape(2**level, -1)
            mid = rows.shape[1] // 2
            axis = sample[:, rows[:, :: max(1, mid // 32)]].std(axis=2).argmax(axis=0)
            order = np.argpartition(sample[axis[:, None], rows], mid, axis=1)
            rows = np.take_along_axis(rows, order, axis=1)
            self.axis[nodes], self.position[nodes] = axis, sample[axis, rows[:, mid]]

    @staticmethod
    def _sheared(coords: np.ndarray) -> np.ndarray:
        """Apply a small shear so that a split can separate points that tie on the split axis."""
        return coords + sum(
            1e-7 * math.sqrt(axis + 2) * row for axis, row in enumerate(coords)
        )

    def leaf_of(self, coords: np.ndarray) -> np.ndarray:
        coords = self._sheared(coords)
        rows = np.arange(coords.shape[1])
        node = np.ones(len(rows), dtype=np.intp)
        for _ in range(self.depth):
            node = 2 * node + (coords[self.axis[node], rows] >= self.position[node])
        return node - self.n_leaves


class BoundingBoxes:
    """Bounding box and total weight of every node, aggregated bottom-up from the leaves."""

    def __init__(
        self,
        n_leaves: int,
        leaves: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        weight: np.ndarray,
    ):
        self.n_leaves = n_leaves
        self.low = np.full((len(low), 2 * n_leaves), np.inf)
        self.high = np.full((len(low), 2 * n_leaves), -np.inf)
        self.weight = np.zeros(2 * n_leaves, dtype=np.int64)
        for values, leaf_values, merge in (
            (self.low, low, np.minimum),
            (self.high, high, np.maximum),
            (self.weight, weight, np.add),
        ):
            values[..., n_leaves + leaves] = leaf_values
            width = n_leaves
            while width > 1:
                level = values[..., width : 2 * width]
                values[..., width // 2 : width] = merge(
                    level[..., ::2], level[..., 1::2]
                )
                width //= 2

    def reached(
        self,
        queries: np.ndarray,
        limits: np.ndarray,
        enclosed: np.ndarray | None = None,
        k: int = 0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, leaf) pairs where the leaf's bounding box is within the query's limit.

        Pairs are yielded in bounded batches, and a query's pairs are never split across batches.
        If ``enclosed`` is given, nodes entirely within the limit add their weight to it and are skipped.
        If ``k`` is given, such a node with weight >= ``k`` tightens the limit to its farthest corner.
        """
        limits = limits.copy()
        stack = [(np.arange(len(limits)), np.ones(len(limits), dtype=np.intp))]
        while stack:
            query, node = stack.pop()
            if len(query) > BOX_PAIRS and query[0] < query[-1]:
                mid = np.searchsorted(query, (query[0] + query[-1]) // 2, side="right")
                stack += [(query[mid:], node[mid:]), (query[:mid], node[:mid])]
                continue
            min_sq_dist = max_sq_dist = 0.0
            for values, low, high in zip(queries, self.low, self.high):
                value = values[query]
                below = low[node] - value
                above = value - high[node]
                min_sq_dist = (
                    min_sq_dist + np.maximum(np.maximum(below, above), 0.0) ** 2
                )
                if k or enclosed is not None:
                    max_sq_dist = max_sq_dist + np.minimum(below, above) ** 2
            weight = self.weight[node]
            if k:
                np.minimum.at(limits, query, np.where(weight >= k, max_sq_dist, np.inf))
            keep = (min_sq_dist <= limits[query]) & (weight > 0)
            if enclosed is not None:
                is_enclosed = max_sq_dist <= limits[query]
                np.add.at(enclosed, query[is_enclosed], weight[is_enclosed])
                keep &= ~is_enclosed
            query, node = query[keep], node[keep]
            if not len(node):
                continue
            if node[0] >= self.n_leaves:
                yield query, node - self.n_leaves
            else:
                query = np.repeat(query, 2)
                node = np.repeat(2 * node, 2)
                node[1::2] += 1
                stack.append((query, node))


class KdTree:
    """Exact range and nearest-neighbor search over weighted points."""

    def __init__(self, coords: np.ndarray, weight: np.ndarray | None = None):
        dim, n = coords.shape
        depth = (
            n // (LEAF_POINTS if dim < MATMUL_MIN_DIM else PRODUCT_LEAF_POINTS)
        ).bit_length()
        self.cuts = MedianSplits(
            coords[:, :: max(1, n // (SAMPLES_PER_LEAF << depth))], depth
        )
        leaf = self.cuts.leaf_of(coords)
        self.rows = np.argsort(leaf, kind="stable")
        self.coords = coords.take(self.rows, axis=1)
        self.weight = (
            np.ones(n, dtype=np.int64) if weight is None else weight[self.rows]
        )
        self.offsets = np.searchsorted(leaf[self.rows], np.arange(2**depth + 1))
        nonempty_leaves = np.flatnonzero(np.diff(self.offsets))
        self.boxes = BoundingBoxes(
            2**depth,
            nonempty_leaves,
            np.minimum.reduceat(self.coords, self.offsets[nonempty_leaves], axis=1),
            np.maximum.reduceat(self.coords, self.offsets[nonempty_leaves], axis=1),
            np.add.reduceat(self.weight, self.offsets[nonempty_leaves]),
        )

    def _by_leaf(
        self, query: np.ndarray, leaf: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice]]:
        """Group queries by leaf and yield them in bounded batches with the leaf's slice of points."""
        if not len(leaf):
            return
        order = np.argsort(leaf, kind="stable")
        query, leaf = query[order], leaf[order]
        offsets = run_offsets(leaf[1:] != leaf[:-1]).tolist()
        for start, end in zip(offsets, offsets[1:]):
            leaf_start, leaf_end = self.offsets[leaf[start] : leaf[start] + 2].tolist()
            batch_size = MAX_MATRIX_ENTRIES // (leaf_end - leaf_start + 1) + 1
            for batch_start in range(start, end, batch_size):
                yield query[batch_start : min(end, batch_start + batch_size)], slice(
                    leaf_start, leaf_end
                )

    def _close(
        self,
        queries: np.ndarray,
        limits: DistanceLimit,
        enclosed: np.ndarray | None = None,
        k: int = 0,
    ) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Yield the query indices, point slice and within-limit mask for each leaf scan."""
        limits = np.broadcast_to(limits, queries.shape[1])
        order = np.argsort(self.cuts.leaf_of(queries), kind="stable")
        for start in range(0, len(order), QUERY_BATCH_SIZE):
            batch = order[start : start + QUERY_BATCH_SIZE]
            batch_enclosed = (
                None if enclosed is None else np.zeros(len(batch), dtype=np.int64)
            )
            for idx, leaf in self.boxes.reached(
                queries.take(batch, axis=1), limits[batch], batch_enclosed, k
            ):
                for query, span in self._by_leaf(batch[idx], leaf):
                    query_coords = queries.take(query, axis=1)
                    yield query, span, within_distance_mask(
                        query_coords, self.coords[:, span], limits[query]
                    )
            if enclosed is not None:
                enclosed[batch] += batch_enclosed

    def weight_within(self, queries: np.ndarray, limits: DistanceLimit) -> np.ndarray:
        """Return the total weight of the points within each query's limit."""
        total = np.zeros(queries.shape[1], dtype=np.int64)
        for query, span, mask in self._close(queries, limits, enclosed=total):
            total[query] += mask @ self.weight[span]
        return total

    def pairs(
        self, queries: np.ndarray, limits: DistanceLimit
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, point) index pairs that are within the query's limit."""
        buffer, n_buffered = [], 0
        for query, span, mask in self._close(queries, limits):
            row, column = np.divmod(np.flatnonzero(mask), mask.shape[1])
            buffer.append((query[row], self.rows[span][column]))
            n_buffered += len(row)
            if n_buffered >= MAX_BUFFERED_PAIRS:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
        if buffer:
            yield tuple(map(np.concatenate, zip(*buffer)))

    def limit_for(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each query's ``k``-th neighbor distance, estimated from its leaf."""
        limits = np.full(queries.shape[1], np.inf)
        if k <= len(self.rows):
            for query, span in self._by_leaf(
                np.arange(len(limits)), self.cuts.leaf_of(queries)
            ):
                candidates = self.coords[:, max(0, span.start - k) : span.stop + k]
                sq_dists = pairwise_squared_distances(
                    queries.take(query, axis=1), candidates
                )
                sq_dists.partition(k - 1, axis=1)
                limits[query] = sq_dists[:, k - 1]
        return limits

    def nearest(
        self, queries: np.ndarray, k: int, limits: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and squared distances of each query's ``k`` nearest points within its limit.

        Both results have one row per query, padded with -1 and infinity if there are fewer than
        ``k`` neighbors. Ties are broken by lowest point index.
        """
        limits = self.limit_for(queries, k) if limits is None else limits.copy()
        # Complex numbers sort by real and then imaginary part: here, by distance and then point index.
        sentinel = complex(np.inf, -1)
        top_k = np.full((len(limits), k), sentinel)
        # In high dimensions, the farthest-corner bound is too loose to be worth computing.
        bounding_weight = k if len(queries) < MATMUL_MIN_DIM else 0
        for query, span, mask in self._close(queries, limits, k=bounding_weight):
            row, column = np.divmod(np.flatnonzero(mask), mask.shape[1])
            if not len(row):
                continue
            slot = (
                k
                + np.arange(len(row))
                - np.searchsorted(row, np.arange(len(query)))[row]
            )
            sq_dists = squared_distance(
                queries.take(query[row], axis=1),
                self.coords.take(span.start + column, axis=1),
            )
            candidates = np.full((len(query), slot.max() + 1), sentinel)
            candidates[:, :k], candidates[row, slot] = (
                top_k[query],
                sq_dists + 1j * self.rows[span][column],
            )
            candidates.sort(axis=1, kind="stable")
            top_k[query] = candidates[:, :k]
            # The search generator reads these limits, so tightening them improves pruning of later leaves.
            limits[query] = np.minimum(limits[query], candidates[:, k - 1].real)
        return top_k.imag.astype(np.intp), top_k.real.copy()
