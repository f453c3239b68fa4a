"""Neighbor counts and outlier scores based on exact distances, in any dimension."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farfield.functions.frames import aggregate, top_rows
from farfield.functions.geometry import double, require_distance
from farfield.kernels.batches import extend, to_list_array
from farfield.operators.locations import Locations
from farfield.operators.neighbors import (
    count_within_up_to,
    count_within,
    kth_distance,
    nearest_neighbors,
)
from farfield.operators.traversal import require_positive
from farfield.sources.scratch import materialize

_FACTOR_SCHEMA = (
    "point_id BIGINT, n_points BIGINT, k_distance DOUBLE, density DOUBLE, factor DOUBLE, "
    "neighbor_ids ARRAY<BIGINT>, distances ARRAY<DOUBLE>"
)


def neighbor_counts(points: DataFrame, d: float, dim: int = 2) -> DataFrame:
    """Add ``n_within``, the number of points within ``d``, including the point itself."""
    require_distance(d)
    locations = Locations.of(points, dim)
    return locations.hand_back(count_within(locations, locations, d), points)


def distance_outliers(points: DataFrame, d: float, m: int, dim: int) -> DataFrame:
    """Return the points with at most ``m`` points within ``d``, with ``n_within``. Requires no grid."""
    require_distance(d)
    locations = Locations.of(points, dim)
    return locations.hand_back(count_within_up_to(locations, locations, d, m), points)


def join_nearest_point(df: DataFrame, points: DataFrame, dim: int = 2) -> DataFrame:
    """Add the ``nearest_id`` and ``distance`` of each row's nearest point; ties go to the lowest id."""
    queries = Locations.of(df, dim)
    nearest = nearest_neighbors(Locations.of(points, dim), queries, 1)
    nearest = nearest.filter("size(neighbor_ids) > 0").selectExpr(
        *queries.axes,
        "neighbor_ids[0] AS nearest_id",
        "sqrt(squared_distances[0]) AS distance",
    )
    return queries.hand_back(nearest, df)


def _compute_isolation(
    locations: Locations, k: int, slack: float = 1.0, top: int | None = None
) -> DataFrame:
    kth_distances = kth_distance(locations, locations, k + 1, slack=slack, top=top)
    return kth_distances.filter("distance < double('inf')").withColumnRenamed(
        "distance", "isolation"
    )


def isolation_scores(
    points: DataFrame, k: int, dim: int = 2, slack: float = 1.0
) -> DataFrame:
    """Add ``isolation``, the distance to the k-th nearest other point; return no rows if none exists.

    ``slack`` is the approximation factor: each score is between 1 and ``slack`` times the true value.
    """
    require_positive("k", k)
    locations = Locations.of(points, dim)
    return locations.hand_back(_compute_isolation(locations, k, slack), points)


def most_isolated(points: DataFrame, k: int, top: int, dim: int = 2) -> DataFrame:
    """Return the ``top`` points by ``isolation``, with ``isolation_rank``; ties go to the lowest id."""
    require_positive("k", k)
    locations = Locations.of(points, dim)
    order = ["-isolation", "point_id"]
    top_locations = top_rows(
        _compute_isolation(locations, k, top=top), order, top, "place"
    ).drop("place")
    return top_rows(
        locations.hand_back(top_locations, points, n_results=top),
        order,
        top,
        "isolation_rank",
    )


def outlier_shares(
    points: DataFrame, distances: Sequence[float], m: int, dim: int
) -> DataFrame:
    """For each distance ``d``, compute the exact ``share`` of outliers among the ``n_points`` points.

    All distances use a single neighbor search, bounded by the largest distance.
    """
    locations = Locations.of(points, dim)
    kth_distances = kth_distance(locations, locations, m + 1, up_to=max(distances))
    share_exprs = ", ".join(
        f"struct({double(d)} AS d, sum(IF(distance > {double(d)}, n, 0)) / sum(n) AS share)"
        for d in distances
    )
    aggregated = aggregate(kth_distances, [], shares=f"array({share_exprs})")
    return aggregated.selectExpr("inline(shares)", f"{locations.n_points}L AS n_points")


def local_outlier_factor(points: DataFrame, k: int, dim: int = 2) -> DataFrame:
    """Return ``point_id, n_points, k_distance, factor`` per location (Breunig et al., SIGMOD 2000).

    A factor well above 1 indicates a lower local density than that of the ``k`` nearest neighbors.
    Most locations share a batch with their neighbors and are computed there. The rest are resolved
    by joins, which have no hot keys: geometry bounds how many locations can have the same neighbor.
    """
    require_positive("k", k)
    locations = Locations.of(points, dim)
    knn = nearest_neighbors(locations, locations, k + 1).filter(
        f"size(neighbor_ids) > {k}"
    )
    partial_lof = materialize(
        knn.drop(*locations.axes).mapInArrow(_compute_batch_lof, _FACTOR_SCHEMA)
    )
    location_columns = ["point_id", "n_points", "k_distance"]

    def fill_from_neighbors(
        column: str, neighbor_values: DataFrame, agg_expr: str
    ) -> DataFrame:
        """Fill nulls in ``column`` by evaluating ``agg_expr`` over the ``value`` of each neighbor."""
        edge_expr = (
            "inline(arrays_zip(neighbor_ids, distances)) AS (neighbor_id, distance)"
        )
        edges = partial_lof.filter(f"{column} IS NULL").selectExpr(
            *location_columns, edge_expr
        )
        pairs = edges.join(
            neighbor_values.toDF("neighbor_id", "value").hint("merge"), "neighbor_id"
        )
        resolved = partial_lof.filter(f"{column} IS NOT NULL").select(
            *location_columns, column
        )
        return resolved.union(aggregate(pairs, location_columns, **{column: agg_expr}))

    neighbor_filter, self_filter = (
        f"FILTER (WHERE neighbor_id {op} point_id)" for op in ("!=", "=")
    )
    mean_reachability = f"avg(greatest(distance, value)) {neighbor_filter}"
    density = fill_from_neighbors(
        "density",
        partial_lof.select("point_id", "k_distance"),
        f"1 / {mean_reachability}",
    )
    density_ratio = f"avg(value) {neighbor_filter} / max(value) {self_filter}"
    return fill_from_neighbors(
        "factor", density.select("point_id", "density"), density_ratio
    )


def _compute_batch_lof(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute density and factor within each batch where possible; unresolved rows keep their neighbor lists."""
    for batch in filter(len, batches):
        neighbor_ids, squared_distances = (
            batch.column(name).flatten().to_numpy().reshape(len(batch), -1)
            for name in ("neighbor_ids", "squared_distances")
        )
        distances = np.sqrt(squared_distances)
        flat_indexes = pc.index_in(
            neighbor_ids.ravel(), batch.column("point_id")
        ).fill_null(-1)
        neighbor_indexes = flat_indexes.to_numpy().reshape(neighbor_ids.shape)[:, 1:]
        reachability = np.maximum(
            distances[:, 1:], np.append(distances[:, -1], np.nan)[neighbor_indexes]
        )
        density = 1 / reachability.mean(axis=1)
        factor = np.append(density, np.nan)[neighbor_indexes].mean(axis=1) / density
        unresolved = np.isnan(factor)
        offsets = np.append(0, unresolved.cumsum() * neighbor_ids.shape[1])
        yield extend(
            batch.select(["point_id", "n"]),
            k_distance=distances[:, -1],
            density=pa.array(density, mask=np.isnan(density)),
            factor=pa.array(factor, mask=unresolved),
            neighbor_ids=to_list_array(neighbor_ids[unresolved].ravel(), offsets),
            distances=to_list_array(distances[unresolved].ravel(), offsets),
        )
