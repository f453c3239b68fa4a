"""Nearest-center assignment and clustering radius computation.

Centers that fit within the broadcast limit are broadcast, which avoids shuffling the points. The
search is a vectorized Arrow UDF because the equivalent SQL expression exceeds codegen limits at
just 50 centers and runs ten times slower. Above the broadcast limit, a distributed join is used.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.frames import add_columns, aggregate, create_local_df
from farfield.functions.geometry import coordinate_exprs, squared_distance
from farfield.kernels.assignment import NearestCenterIndex
from farfield.kernels.batches import coords_from_list_array, column_to_numpy
from farfield.kernels.traversal import farthest_point_per_prefix
from farfield.limits import Limits
from farfield.operators.locations import Locations, with_axis_columns
from farfield.operators.neighbors import nearest_neighbors
from farfield.operators.shuffles import join_groups


class Layout(NamedTuple):
    """The centers of one group, sorted by key, with their search index."""

    group: tuple
    keys: np.ndarray
    search: NearestCenterIndex


def farthest_id(id_col: str, distance_col: str = "distance") -> str:
    """Return a SQL aggregate for the ID with the largest distance, breaking ties by lowest ID."""
    return f"min_by({id_col}, struct(-{distance_col}, {id_col}))"


def _max_broadcast_rows(df: DataFrame, values_per_row: int) -> int:
    return max(1, Limits.of(df.sparkSession).broadcast_values // values_per_row)


def collect_layouts(
    centers: DataFrame, key: str, by: Sequence[str], dim: int
) -> list[Layout] | None:
    """Collect each group's centers to the driver, or return None if they exceed the broadcast limit."""
    max_rows = _max_broadcast_rows(centers, 1 + dim + len(by))
    rows = centers.selectExpr(key, "coords", *by).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    centers_by_group = defaultdict(list)
    for center_key, coords, *group in sorted(rows, key=lambda row: row[0]):
        centers_by_group[tuple(group)].append((center_key, coords))
    layouts = []
    for group, group_centers in centers_by_group.items():
        keys, coords = zip(*group_centers)
        search_index = NearestCenterIndex(
            coords_from_list_array(pa.array(coords, pa.list_(pa.float64())), dim)
        )
        layouts.append(Layout(group, np.array(keys), search_index))
    return layouts


def assign_nearest_center(
    points: DataFrame,
    centers: DataFrame,
    key: str = "center_id",
    by: Sequence[str] = (),
    *,
    dim: int = 2,
    runner_up: bool = False,
) -> DataFrame:
    """Add the ``key`` of each point's nearest center, along with ``distance`` and ``squared_distance``.

    ``key`` is an integer column of ``centers``, and ties go to the lowest key. If ``by`` is given,
    each point is matched only against the centers in its group. Points with no center are dropped.
    ``runner_up`` adds ``second_<key>`` and ``second_distance`` for the second-nearest center; both
    are null if there is none.
    """
    n_nearest = 2 if runner_up else 1
    layouts = collect_layouts(centers, key, by, dim)
    if layouts is not None:
        matched = _match_by_broadcast(points, centers, layouts, by, dim, n_nearest)
    elif by:
        matched = _match_by_group(points, centers, key, by, dim, n_nearest)
    else:
        matched = _match_by_tiles(points, centers, key, dim, n_nearest)

    key_type = centers.schema[key].dataType.simpleString()
    output_exprs = {key: f"CAST(_key0 AS {key_type})", "distance": "sqrt(_squared0)"}
    output_exprs["squared_distance"] = "_squared0"
    if runner_up:
        output_exprs[f"second_{key}"] = f"CAST(_key1 AS {key_type})"
        output_exprs["second_distance"] = "sqrt(_squared1)"
    temp_cols = set(matched.columns) - set(points.columns)
    return add_columns(matched, **output_exprs).drop(*temp_cols)


def _add_match_columns(
    df: DataFrame, n_nearest: int, key_template: str, sq_dist_template: str
) -> DataFrame:
    """Add ``_keyN`` and ``_squaredN`` for each neighbor rank N, using SQL expression templates."""
    columns = {}
    for rank in range(n_nearest):
        columns |= {
            f"_key{rank}": key_template.format(rank),
            f"_squared{rank}": sq_dist_template.format(rank),
        }
    return add_columns(df, **columns)


def _layouts_to_df(
    centers: DataFrame, layouts: list[Layout], by: Sequence[str]
) -> DataFrame:
    rows = [
        (*layout.group, layout_id, len(layout.keys))
        for layout_id, layout in enumerate(layouts)
    ]
    schema = (
        f"{centers.selectExpr(*by).schema.toDDL()}, _layout BIGINT, n_centers BIGINT"
    )
    return create_local_df(centers.sparkSession, rows, schema)


def _match_by_broadcast(
    points: DataFrame,
    centers: DataFrame,
    layouts: list[Layout],
    by: Sequence[str],
    dim: int,
    n_nearest: int,
) -> DataFrame:
    result_schema = ", ".join(
        f"key{rank} BIGINT, squared{rank} DOUBLE" for rank in range(n_nearest)
    )

    @F.arrow_udf(result_schema)
    def find_nearest_centers(coords: pa.Array, layout_id_array: pa.Array) -> pa.Array:
        matrix = coords_from_list_array(coords, dim)
        layout_ids = layout_id_array.to_numpy()
        keys = np.zeros((n_nearest, len(layout_ids)), dtype=np.int64)
        sq_dists = np.zeros(keys.shape)
        order = np.argsort(layout_ids, kind="stable")
        unique_ids, starts = np.unique(layout_ids[order], return_index=True)
        for layout_id, rows in zip(unique_ids, np.split(order, starts[1:])):
            center_indices, sq_dists[:, rows] = layouts[layout_id].search.nearest(
                matrix.take(rows, axis=1), n_nearest
            )
            keys[:, rows] = layouts[layout_id].keys[center_indices]
        columns = {}
        for rank, null_mask in enumerate(np.isinf(sq_dists)):
            columns[f"key{rank}"] = pa.array(keys[rank], mask=null_mask)
            columns[f"squared{rank}"] = pa.array(sq_dists[rank], mask=null_mask)
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    if by:
        layout_lookup = _layouts_to_df(centers, layouts, by).drop("n_centers")
        points = join_groups(points, layout_lookup, by, lookup_rows=len(layouts))
    else:
        points = add_columns(points if layouts else points.filter("false"), _layout=0)
    matched = points.withColumn("_match", find_nearest_centers("coords", "_layout"))
    return _add_match_columns(matched, n_nearest, "_match.key{}", "_match.squared{}")


def _match_by_group(
    points: DataFrame,
    centers: DataFrame,
    key: str,
    by: Sequence[str],
    dim: int,
    n_nearest: int,
) -> DataFrame:
    """Join each point to an array of its group's centers. Suited to many groups with few centers each."""
    centers_expr = f"collect_list(struct({key} AS center, coords))"
    joined = join_groups(points, aggregate(centers, by, _centers=centers_expr), by)
    sq_dist_expr = squared_distance(
        coordinate_exprs(dim), coordinate_exprs(dim, "c.coords")
    )
    distances_expr = f"transform(_centers, c -> struct({sq_dist_expr} AS squared, c.center AS center))"
    joined = add_columns(joined, _ranked=f"sort_array({distances_expr})")
    return _add_match_columns(
        joined, n_nearest, "get(_ranked, {}).center", "get(_ranked, {}).squared"
    )


def _match_by_tiles(
    points: DataFrame, centers: DataFrame, key: str, dim: int, n_nearest: int
) -> DataFrame:
    """Match points with a nearest-neighbor join. Suited to a single layout too large to broadcast."""
    center_points = with_axis_columns(
        centers.selectExpr(f"BIGINT({key}) AS point_id", "1L AS n", "coords"), dim
    )
    queries = Locations.of(points, dim)
    neighbors = nearest_neighbors(
        Locations.store(center_points.drop("coords"), dim), queries, n_nearest
    )
    matched = queries.hand_back(neighbors, points)
    return _add_match_columns(
        matched, n_nearest, "get(neighbor_ids, {})", "get(squared_distances, {})"
    )


def clustering_radius(
    points: DataFrame,
    centers: DataFrame,
    key: str = "center_id",
    by: Sequence[str] = (),
    *,
    dim: int = 2,
) -> DataFrame:
    """Compute ``n_points`` and ``radius``, the maximum distance from any point to its nearest center."""
    assigned = assign_nearest_center(
        points.selectExpr("coords", *by), centers, key, by, dim=dim
    )
    return aggregate(assigned, by, n_points="count(*)", radius="max(distance)")


def compare_layouts(
    points: DataFrame, centers: DataFrame, key: str, by: Sequence[str], *, dim: int = 2
) -> DataFrame:
    """Compute ``n_centers, radius, farthest_point_id`` for each group of centers over all points.

    All layouts are evaluated in a single scan if they fit within the broadcast limit.
    """
    layouts = collect_layouts(centers, key, by, dim)
    if layouts is None:
        return _compare_layouts_sequentially(points, centers, key, by, dim)

    def find_farthest_points(batches):
        for batch in filter(len, batches):
            coords = coords_from_list_array(batch.column("coords"), dim)
            ids = column_to_numpy(batch, "point_id")
            for layout_id, layout in enumerate(layouts):
                distances = np.sqrt(layout.search.nearest(coords)[1][0])
                farthest_point_id = int(ids[distances == distances.max()].min())
                yield pa.record_batch(
                    {
                        "at": [layout_id],
                        "distance": [distances.max()],
                        "id": [farthest_point_id],
                    }
                )

    batch_maxima = points.selectExpr("point_id", "coords").mapInArrow(
        find_farthest_points, "_layout BIGINT, distance DOUBLE, point_id BIGINT"
    )
    radii = aggregate(
        batch_maxima,
        ["_layout"],
        radius="max(distance)",
        farthest_point_id=farthest_id("point_id"),
    )
    layouts_df = _layouts_to_df(centers, layouts, by)
    return layouts_df.join(F.broadcast(radii), "_layout", "left").drop("_layout")


def _compare_layouts_sequentially(
    points: DataFrame, centers: DataFrame, key: str, by: Sequence[str], dim: int
) -> DataFrame:
    """Evaluate each layout in a separate job, for layouts that are too large to broadcast together."""
    results = []
    for *group, n_centers in aggregate(
        centers, by, n_centers="count(*)"
    ).toLocalIterator():
        group_literals = [
            F.lit(v).cast(centers.schema[g].dataType).alias(g)
            for g, v in zip(by, group)
        ]
        group_centers = centers.filter(F.struct(*by) == F.struct(*group_literals))
        assigned = assign_nearest_center(
            points.selectExpr("point_id", "coords"), group_centers, key, dim=dim
        )
        radius_df = aggregate(
            assigned,
            [],
            n_centers=f"{n_centers}L",
            radius="max(distance)",
            farthest_point_id=farthest_id("point_id"),
        )
        results.append(radius_df.select(*group_literals, "*"))
    return reduce(DataFrame.unionByName, results)


def prefix_radii(points: DataFrame, centers: DataFrame, *, dim: int = 2) -> DataFrame:
    """For each ``center_rank``, compute the clustering ``radius`` using the centers up to that rank.

    Each scan handles as many centers as fit within the broadcast limit; any more require extra scans.
    """
    centers_per_scan = _max_broadcast_rows(centers, 1 + dim)
    scan_results = []
    distances_df = points.selectExpr("coords", "double('inf') AS squared_distance")
    for offset in itertools.count(0, centers_per_scan):
        center_batch = centers.filter(
            f"center_rank > {offset} AND center_rank <= {offset + centers_per_scan}"
        )
        layouts = collect_layouts(center_batch, "center_rank", (), dim)
        scan_results.append(_max_distance_per_prefix(distances_df, layouts, dim))
        if not layouts or len(layouts[0].keys) < centers_per_scan:
            return aggregate(
                reduce(DataFrame.union, scan_results),
                ["center_rank"],
                radius="max(reach)",
            )
        processed_centers = centers.filter(
            f"center_rank <= {offset + centers_per_scan}"
        )
        distances_df = assign_nearest_center(
            points.selectExpr("coords"), processed_centers, "center_rank", dim=dim
        )


def _max_distance_per_prefix(
    distances_df: DataFrame, layouts: list[Layout], dim: int
) -> DataFrame:
    def compute_max_distances(batches):
        for batch in filter(len, batches):
            coords = coords_from_list_array(batch.column("coords"), dim)
            for _, ranks, search_index in layouts:
                initial_sq_dists = column_to_numpy(batch, "squared_distance")
                _, max_sq_dists = farthest_point_per_prefix(
                    coords, initial_sq_dists, search_index.centers
                )
                yield pa.record_batch(
                    {"rank": ranks.astype(np.int32), "reach": np.sqrt(max_sq_dists[1:])}
                )

    return distances_df.mapInArrow(
        compute_max_distances, "center_rank INT, reach DOUBLE"
    )
