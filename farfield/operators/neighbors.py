"""Exact range-count and nearest-neighbor joins between two large tables, in any dimension.

A query is routed only to the tiles whose bounding box intersects its search radius. For nearest
neighbors, that radius comes from a first pass over the query's own tile, which resolves every query
away from the tile's edges. Passing the same locations on both sides saves half of that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate, collect_aggregates
from farfield.functions.geometry import double, squared_distance_threshold
from farfield.kernels.batches import (
    coords_from_columns,
    extend,
    to_list_array,
    column_to_numpy,
)
from farfield.kernels.kdtree import BoundingBoxes
from farfield.operators.locations import Locations
from farfield.operators.tiles import Tile, Tiles
from farfield.sources.scratch import materialize_with_metrics

# Counting is most expensive in dense regions, so small tiles are needed to balance the load.
COUNTING_TILES_PER_TASK = 8


def count_within(locations: Locations, queries: Locations, d: float) -> DataFrame:
    """Add ``n_within``, the total weight of the locations within ``d``, to each distinct query row."""
    return _count_in_tiles(Tiles(locations, COUNTING_TILES_PER_TASK), queries, d)


def count_within_up_to(
    locations: Locations, queries: Locations, d: float, m: int
) -> DataFrame:
    """Like :func:`count_within`, but return only the queries whose ``n_within`` is at most ``m``.

    Most queries exceed ``m`` within their own tile and are pruned before the cross-tile search.
    """
    tiles = Tiles(locations)
    threshold = squared_distance_threshold(d)
    axes, columns = tiles.axes, queries.rows.columns

    def prune_dense_queries(tile, batch):
        if len(tile.rows):
            tree = tile.weighted_tree
            coords = coords_from_columns(batch, axes)
            remaining = np.flatnonzero(
                tree.limit_for(coords, max(m, 0) + 1) > threshold
            )
            batch = batch.take(
                remaining[tree.weight_within(coords[:, remaining], threshold) <= m]
            )
        return batch.select(columns)

    candidates = tiles.search_at_home(
        queries, prune_dense_queries, queries.rows.schema.toDDL()
    )
    counts = _count_in_tiles(tiles, Locations.store(candidates, queries.dim), d)
    return counts.filter(f"n_within <= {m}")


def _count_in_tiles(tiles: Tiles, queries: Locations, d: float) -> DataFrame:
    """Sum the weight within ``d`` of each query. Fully enclosed tiles are counted without a search."""
    axes = tiles.axes
    cuts = tiles.cuts
    boxes = tiles.boxes
    threshold = squared_distance_threshold(d)
    columns = queries.rows.columns

    def route(batch, coords):
        enclosed_weight = np.zeros(len(batch), dtype=np.int64)
        unrouted = np.ones(len(batch), dtype=bool)

        def assign_to_tiles(query_idx, tile_ids, search):
            search_mask = np.full(len(query_idx), search)
            return extend(
                batch.take(query_idx),
                _enclosed=enclosed_weight[query_idx],
                _search=search_mask,
                _tile=tile_ids,
            )

        for query_idx, tile_ids in boxes.reached(
            coords, np.full(len(batch), threshold), enclosed_weight
        ):
            unrouted[query_idx] = False
            yield assign_to_tiles(query_idx, tile_ids, search=True)
        # Route queries with no tiles to search to their own tile so they still produce an output row.
        if unrouted.any():
            yield assign_to_tiles(
                np.flatnonzero(unrouted),
                cuts.leaf_of(coords[:, unrouted]),
                search=False,
            )

    def count_neighbors(tile, batch):
        counts = np.zeros(len(batch), dtype=np.int64)
        search_mask = column_to_numpy(batch, "_search")
        if len(tile.rows):
            counts[search_mask] = tile.weighted_tree.weight_within(
                coords_from_columns(batch, axes)[:, search_mask], threshold
            )
        return extend(batch.select([*columns, "_enclosed"]), _counted=counts)

    routed = tiles.visits(
        queries.rows, route, "_enclosed BIGINT, _search BOOLEAN, _tile BIGINT"
    )
    schema = f"{queries.rows.schema.toDDL()}, _enclosed BIGINT, _counted BIGINT"
    partial_counts = tiles.search(routed, queries.count, count_neighbors, schema)
    return aggregate(partial_counts, columns, n_within="max(_enclosed) + sum(_counted)")


def nearest_neighbors(locations: Locations, queries: Locations, k: int) -> DataFrame:
    """Add ``neighbor_ids`` and ``squared_distances`` of each query's ``k`` nearest locations.

    Neighbors are sorted by distance, with ties broken by lowest id. The arrays are shorter if there
    are fewer than ``k`` locations. Nearby queries are usually returned in the same batch.
    """
    return _find_nearest(locations, queries, k, weighted=False).drop("_reach")


def kth_distance(
    locations: Locations,
    queries: Locations,
    k: int,
    *,
    up_to: float | None = None,
    slack: float = 1.0,
    top: int | None = None,
) -> DataFrame:
    """Add ``distance``, the smallest radius around a query that holds weight ``k``, or infinity.

    Distances beyond ``up_to`` are reported as infinite. ``slack`` narrows the search by allowing the
    result to exceed the true value by that factor. With ``top``, a query may be dropped once at
    least ``top`` others are known to have a larger finite distance.
    """
    cap, distance_expr = math.inf, "sqrt(_reach)"
    if up_to is not None:
        cap = squared_distance_threshold(up_to)
        distance_expr = f"IF(_reach <= {double(cap)}, {distance_expr}, double('inf'))"
    nearest = _find_nearest(
        locations, queries, k, weighted=True, cap=cap, slack=slack, top=top
    )
    return nearest.selectExpr(*queries.rows.columns, f"{distance_expr} AS distance")


def _find_nearest(
    locations: Locations,
    queries: Locations,
    k: int,
    weighted: bool,
    cap: float = math.inf,
    slack: float = 1.0,
    top: int | None = None,
) -> DataFrame:
    """Add ``_reach``, the squared distance to the k-th neighbor, and the neighbors if unweighted."""
    columns = queries.rows.columns
    ddl = queries.rows.schema.toDDL()
    tiles = Tiles(locations)
    kernels = _NearestNeighborKernels(
        tiles.axes, columns, tiles.boxes, tiles.shards, k, weighted, cap, slack
    )

    schema = f"{ddl}, _reach DOUBLE, _unsettled BOOLEAN"
    if not weighted:
        schema += ", neighbor_ids ARRAY<BIGINT>, squared_distances ARRAY<DOUBLE>"
    first_pass, metrics = materialize_with_metrics(
        tiles.search_at_home(queries, kernels.first_look, schema),
        unsettled="count_if(_unsettled)",
    )
    if top and metrics.unsettled:
        first_pass = _prune_top_candidates(first_pass, top, cap)
        metrics = collect_aggregates(first_pass, unsettled="count_if(_unsettled)")
    resolved = first_pass.filter("NOT _unsettled").drop("_unsettled")
    if not metrics.unsettled:
        return resolved

    routed = tiles.visits(
        first_pass.filter("_unsettled").select(*columns, "_reach"), kernels.route
    )
    schema = f"{ddl}, _reach DOUBLE, _found ARRAY<STRUCT<distance: DOUBLE, id: BIGINT, weight: BIGINT>>"
    candidates = tiles.search(routed, metrics.unsettled, kernels.candidates, schema)
    return resolved.union(
        _merge_candidates(candidates, columns, k).select(resolved.columns)
    )


def _prune_top_candidates(first_pass: DataFrame, top: int, cap: float) -> DataFrame:
    """Drop queries that rank below ``top`` resolved ones. Further search could only lower their reach."""
    resolved = first_pass.filter(f"NOT _unsettled AND _reach < double('{cap}')")
    top_rows = resolved.select("_reach").orderBy("_reach", ascending=False).limit(top)
    metrics = collect_aggregates(top_rows, n_rows="count(*)", least="sqrt(min(_reach))")
    return (
        first_pass.filter(f"sqrt(_reach) >= {double(metrics.least)}")
        if metrics.n_rows == top
        else first_pass
    )


@dataclass(frozen=True)
class _NearestNeighborKernels:
    """Executor-side kernels for the nearest-neighbor search.

    A query's *reach* is an upper bound on the squared distance to its k-th neighbor.
    """

    axes: list[str]
    columns: list[str]
    boxes: BoundingBoxes
    shards: np.ndarray
    k: int
    weighted: bool
    cap: float
    slack: float

    def first_look(self, tile: Tile, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Search each query's own tile and flag results that another tile or shard could improve."""
        coords = coords_from_columns(batch, self.axes)
        ids, weights, distances, reach = self._look(tile, coords, np.inf)
        unresolved = np.zeros(len(batch), dtype=bool)
        for query_idx, tile_ids in self.boxes.reached(
            coords, self._worth_searching(reach)
        ):
            unresolved[
                query_idx[(tile_ids != tile.number) | (self.shards[tile.number] > 1)]
            ] = True
        results = extend(
            batch.select(self.columns), _reach=reach, _unsettled=unresolved
        )
        if self.weighted:
            return results
        offsets = np.append(0, weights.sum(axis=1).cumsum())
        return extend(
            results,
            neighbor_ids=to_list_array(ids[weights > 0], offsets),
            squared_distances=to_list_array(distances[weights > 0], offsets),
        )

    def route(
        self, batch: pa.RecordBatch, coords: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for query_idx, tile_ids in self.boxes.reached(
            coords, self._worth_searching(column_to_numpy(batch, "_reach"))
        ):
            yield extend(batch.take(query_idx), _tile=tile_ids)

    def candidates(self, tile: Tile, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per query, with a list of its nearest locations in this tile."""
        coords = coords_from_columns(batch, self.axes)
        ids, weights, distances, reach = self._look(
            tile, coords, column_to_numpy(batch, "_reach")
        )
        has_neighbor = weights > 0
        neighbors = pa.StructArray.from_arrays(
            [distances[has_neighbor], ids[has_neighbor], weights[has_neighbor]],
            ["distance", "id", "weight"],
        )
        offsets = np.append(0, has_neighbor.sum(axis=1).cumsum())
        return extend(
            batch.select(self.columns),
            _reach=reach,
            _found=to_list_array(neighbors, offsets),
        )

    def _worth_searching(self, reach: np.ndarray) -> np.ndarray:
        return np.minimum(reach / self.slack**2, self.cap)

    def _look(
        self, tile: Tile, coords: np.ndarray, reach: np.ndarray | float
    ) -> tuple[np.ndarray, ...]:
        """Return the ids, weights and squared distances of neighbors in this tile, and the updated reach."""
        neighbor_idx = np.full((coords.shape[1], self.k), -1)
        distances = np.full(neighbor_idx.shape, np.inf)
        if len(tile.rows):
            reach = np.minimum(reach, tile.tree.limit_for(coords, self.k))
            neighbor_idx, distances = tile.tree.nearest(
                coords, self.k, self._worth_searching(reach)
            )
        # Missing neighbors have index -1, which selects the zero sentinel appended here.
        ids, weights = (
            np.append(column_to_numpy(tile.rows, name), 0)[neighbor_idx]
            for name in ("point_id", "n")
        )
        if not self.weighted:
            weights = np.sign(weights)
        tile_reach = np.where(weights.cumsum(axis=1) >= self.k, distances, np.inf).min(
            axis=1
        )
        return ids, weights, distances, np.minimum(reach, tile_reach)


def _merge_candidates(candidates: DataFrame, columns: list[str], k: int) -> DataFrame:
    """Merge each query's per-tile lists of at most ``k`` candidates into its overall ``k`` nearest."""
    nearest_expr = f"slice(sort_array(flatten(collect_list(_found))), 1, {k})"
    merged = aggregate(candidates, columns, _reach="min(_reach)", _found=nearest_expr)
    kth_distance_expr = f"""aggregate(
        _found,
        named_struct('weight', 0L, 'distance', 0D),
        (seen, one) -> IF(
            seen.weight < {k},
            named_struct('weight', seen.weight + one.weight, 'distance', one.distance),
            seen
        ),
        seen -> IF(seen.weight >= {k}, seen.distance, NULL)
    )"""
    # With slack, the smallest reach can come from a tile that returns no candidates.
    return add_columns(
        merged,
        _reach=f"least(_reach, {kth_distance_expr})",
        neighbor_ids="_found.id",
        squared_distances="_found.distance",
    )
