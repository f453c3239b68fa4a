"""Spatial range partitioning for proximity joins in any dimension.

Median splits of a bounded sample partition the indexed locations into *tiles* with similar row
counts, so dense regions get smaller tiles. Each query is shuffled only to the tiles it needs to
search; a query-tile pair is a *visit*. Only the sample and per-tile statistics (bounding box and
counts) are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.frames import add_columns, aggregate, create_local_df
from farfield.kernels.batches import coords_from_columns, extend, column_to_numpy
from farfield.kernels.kdtree import BoundingBoxes, MedianSplits, KdTree
from farfield.limits import Limits
from farfield.operators.locations import Locations
from farfield.operators.shuffles import map_groups

MIN_SAMPLES_PER_TILE = 16
MAX_SAMPLES_PER_TILE = 256

# Maximum number of queries, and of total coordinate values, in each chunk that a task searches.
# These limits bound the memory used by the results.
VISITORS_AT_A_TIME = 131_072
COORDINATES_PER_CHUNK = 262_144


@dataclass
class Tile:
    """The locations of one tile or tile shard within a task, sorted by id."""

    number: int
    rows: pa.RecordBatch
    axes: list[str]

    @cached_property
    def tree(self) -> KdTree:
        return KdTree(coords_from_columns(self.rows, self.axes))

    @cached_property
    def weighted_tree(self) -> KdTree:
        return KdTree(
            coords_from_columns(self.rows, self.axes), column_to_numpy(self.rows, "n")
        )

    def receive(
        self, queries: pa.RecordBatch, search: SearchKernel
    ) -> Iterator[pa.RecordBatch]:
        """Run ``search`` on chunks of spatially close queries."""
        order = (
            self.tree
            if queries is self.rows
            else KdTree(coords_from_columns(queries, self.axes))
        ).rows
        chunk_size = max(
            1, min(VISITORS_AT_A_TIME, COORDINATES_PER_CHUNK // len(self.axes))
        )
        for start in range(0, len(queries), chunk_size):
            yield search(self, queries.take(order[start : start + chunk_size]))


# Maps a query batch and its coordinates to one row per query-tile pair, with a ``_tile`` column.
# A query may be routed to every tile, so the output comes in batches of bounded size.
RouteKernel = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]

# Searches a tile for a chunk of the queries routed to it.
SearchKernel = Callable[[Tile, pa.RecordBatch], pa.RecordBatch]


class Tiles:
    """Locations partitioned into tiles, about ``per_task`` tiles per task.

    ``boxes`` holds the exact bounding box and weight of each tile. ``shards`` holds each tile's
    shard count, which exceeds one only where the sample was too small to split finely enough.
    """

    def __init__(self, locations: Locations, per_task: int = 2):
        self.locations = locations
        self.axes = locations.axes
        self.limits = Limits.of(locations.rows.sparkSession)
        self.cuts = self._choose_cuts(per_task)
        self.tiled = self._to_own_tile(
            locations.rows.selectExpr("point_id", "n", *self.axes)
        )

        bound_exprs = {
            f"{agg}_{axis}": f"{agg}({axis})"
            for agg in ("min", "max")
            for axis in self.axes
        }
        tile_stats = aggregate(
            self.tiled, ["_tile"], size="count(*)", n="sum(n)", **bound_exprs
        ).toArrow()
        low, high = np.split(coords_from_columns(tile_stats, list(bound_exprs)), 2)
        tile_ids = column_to_numpy(tile_stats, "_tile")
        weights = column_to_numpy(tile_stats, "n")
        self.boxes = BoundingBoxes(self.cuts.n_leaves, tile_ids, low, high, weights)
        self.shards = self._pieces(tile_stats, locations.count)

    def visits(
        self, queries: DataFrame, route: RouteKernel, added_schema: str = "_tile BIGINT"
    ) -> DataFrame:
        """Route queries to tiles; ``added_schema`` describes the columns that ``route`` appends."""
        axes = self.axes

        def route_partition(batches):
            for batch in filter(len, batches):
                yield from route(batch, coords_from_columns(batch, axes))

        return queries.mapInArrow(
            route_partition, f"{queries.schema.toDDL()}, {added_schema}"
        )

    def search_at_home(
        self, queries: Locations, search: SearchKernel, schema: str
    ) -> DataFrame:
        """Run each query against the tile that contains it, or one shard of that tile."""
        if queries is not self.locations or self.shards.max() > 1:
            routed_df = self._to_own_tile(queries.rows)
            return self.search(
                routed_df, queries.count, search, schema, every_shard=False
            )
        axes = self.axes

        def self_join_tiles(batch, offsets):
            for start, end in zip(offsets, offsets[1:]):
                tile_rows = batch[start:end]
                yield from Tile(
                    tile_rows.column("_tile")[0].as_py(), tile_rows, axes
                ).receive(tile_rows, search)

        return map_groups(
            self.tiled,
            ["_tile"],
            self_join_tiles,
            schema,
            order=["point_id"],
            tasks=self.limits.tasks(queries.count, queries.dim),
            number="_tile",
        )

    def search(
        self,
        routed_df: DataFrame,
        n_queries: int,
        search: SearchKernel,
        schema: str,
        every_shard: bool = True,
    ) -> DataFrame:
        """Shuffle ``n_queries`` routed queries to their tiles and run ``search`` on each tile.

        If a tile has too many queries, they are split into slices. Each pair of location shard and
        query slice forms a separate group, which bounds the group size.
        """
        axes, dim = self.axes, self.locations.dim
        slice_counts = np.ones_like(self.shards)
        if n_queries > self.limits.group_rows(n_queries, dim):
            query_counts = aggregate(routed_df, ["_tile"], size="count(*)").toArrow()
            slice_counts = self._pieces(query_counts, n_queries)
        split_plan = [
            (tile_id, int(self.shards[tile_id]), int(slice_counts[tile_id]))
            for tile_id in np.flatnonzero(self.shards * slice_counts > 1).tolist()
        ]
        locations_df = _shard_and_replicate(
            self.tiled, split_plan, "_shard", "_slice", copied=True
        )
        queries_df = _shard_and_replicate(
            routed_df, split_plan, "_slice", "_shard", copied=every_shard
        )
        combined_df = add_columns(locations_df, _visitor="false").unionByName(
            add_columns(queries_df, _visitor="true"), allowMissingColumns=True
        )

        def search_groups(batch, offsets):
            is_query = column_to_numpy(batch, "_visitor")
            for start, end in zip(offsets, offsets[1:]):
                query_start = end - np.count_nonzero(is_query[start:end])
                if query_start < end:
                    tile = Tile(
                        batch.column("_tile")[start].as_py(),
                        batch[start:query_start],
                        axes,
                    )
                    yield from tile.receive(batch[query_start:end], search)

        return map_groups(
            combined_df,
            ["_tile", "_shard", "_slice"],
            search_groups,
            schema,
            order=["_visitor", "point_id"],
            tasks=self.limits.tasks(self.locations.count + n_queries, dim),
            number="_tile + BIGINT(hash(_shard)) + _slice",
        )

    def _choose_cuts(self, per_task: int) -> MedianSplits:
        count = self.locations.count
        dim = self.locations.dim
        max_samples = max(MIN_SAMPLES_PER_TILE, self.limits.sample_values // dim)
        # Target half of a task's capacity per tile, because sampling error makes tile sizes uneven.
        min_tiles = self.limits.portions(2 * count, dim)
        target_tiles = max(min_tiles, per_task * self.limits.tasks(count, dim))
        depth = min(
            (target_tiles - 1).bit_length(),
            (max_samples // MIN_SAMPLES_PER_TILE).bit_length() - 1,
        )
        fraction = min(
            1.0, min(max_samples, MAX_SAMPLES_PER_TILE << depth) / max(count, 1)
        )
        sample = (
            self.locations.rows.selectExpr(*self.axes)
            .sample(fraction, seed=0)
            .toArrow()
        )
        return MedianSplits(
            (
                coords_from_columns(sample, self.axes)
                if len(sample)
                else np.zeros((dim, 1))
            ),
            depth,
        )

    def _pieces(self, tile_stats: pa.Table, total_rows: int) -> np.ndarray:
        """Return the number of splits each tile needs so that every split fits in a task."""
        max_rows = self.limits.group_rows(total_rows, self.locations.dim)
        split_counts = np.ones(self.cuts.n_leaves, dtype=np.int64)
        split_counts[column_to_numpy(tile_stats, "_tile")] = np.ceil(
            column_to_numpy(tile_stats, "size") / max_rows
        )
        return split_counts

    def _to_own_tile(self, rows: DataFrame) -> DataFrame:
        splits = self.cuts
        return self.visits(
            rows, lambda batch, coords: [extend(batch, _tile=splits.leaf_of(coords))]
        )


def _shard_and_replicate(
    rows: DataFrame,
    split_plan: list[tuple],
    hash_col: str,
    replica_col: str,
    copied: bool,
) -> DataFrame:
    """Hash one side of a search into ``hash_col`` buckets.

    If ``copied`` is set, also replicate each row to every ``replica_col`` bucket of the other side.
    """
    if not split_plan:
        return add_columns(rows, _shard="0L", _slice="0L")
    plan_df = create_local_df(
        rows.sparkSession, split_plan, "_tile BIGINT, _shards BIGINT, _slices BIGINT"
    )
    bucket_exprs = {
        hash_col: f"pmod(xxhash64(point_id), coalesce({hash_col}s, 1L))",
        replica_col: (
            f"explode(sequence(0L, coalesce({replica_col}s, 1L) - 1))"
            if copied
            else "0L"
        ),
    }
    joined_df = rows.join(F.broadcast(plan_df), "_tile", "left")
    return add_columns(joined_df, **bucket_exprs).drop("_shards", "_slices")
