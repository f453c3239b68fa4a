"""Split points into balanced buckets and persist them so later passes use the same assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns
from farfield.operators.assignment import clustering_radius
from farfield.operators.kcenter import (
    bucket_points,
    build_coreset,
    materialize_centers,
    select_centers,
)
from farfield.operators.shuffles import join_lookup
from farfield.operators.traversal import require_positive
from farfield.sources.scratch import materialize, materialize_with_metrics
from farfield.sources.stored import publish


def write_bucketed_points(points: DataFrame, l: int, path: str) -> DataFrame:
    """Publish the points partitioned into ``l`` balanced buckets and return the stored rows.

    A ``point_id`` is generated if the column is missing, so duplicate rows also spread across buckets.
    """
    require_positive("l", l)
    if "point_id" not in points.columns:
        points = materialize(
            add_columns(points, point_id="monotonically_increasing_id()")
        )
    return publish(
        bucket_points(points, l, hashed=True).hint("rebalance", "bucket"),
        path,
        ["bucket"],
    )


def cluster_bucketed_points(
    bucketed_points: DataFrame, k: int, *, dim: int = 2
) -> DataFrame:
    """Cluster points using their existing ``bucket`` column, from any job. Point IDs must be unique.

    Adds ``radius`` to every row, plus ``coreset_rank`` and ``center_rank`` (null if not selected).
    """
    coreset, metrics = materialize_with_metrics(
        build_coreset(
            bucketed_points.select("point_id", "coords", "bucket"), k, dim=dim
        )
    )
    centers = materialize_centers(
        select_centers(coreset, k, dim=dim, picks_per_group=metrics.n_rows),
        k * (dim + 3),
    )
    ranks = coreset.selectExpr("point_id", "center_rank AS coreset_rank").join(
        centers.select("point_id", "center_rank"), "point_id", "left"
    )
    radius = (
        clustering_radius(bucketed_points, centers, "center_rank", dim=dim)
        .select("radius")
        .scalar()
    )
    ranked = join_lookup(
        bucketed_points,
        ranks,
        ["point_id"],
        "left",
        lookup_rows=metrics.n_rows,
        rows_per_key=1,
    )
    return ranked.withColumn("radius", radius)
