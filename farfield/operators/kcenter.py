"""Two-stage k-center clustering.

Points are partitioned into L buckets, and a farthest-first traversal selects K points from each.
A second traversal over the selected points, the *coreset*, yields the centers. For any partitioning,
the resulting radius is at most four times the optimum (Malkomes et al., NIPS 2015).
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.frames import add_columns, aggregate, create_local_df, top_rows
from farfield.kernels.batches import coords_from_list_array, extend
from farfield.kernels.distances import squared_distance
from farfield.limits import Limits
from farfield.operators.assignment import (
    clustering_radius,
    compare_layouts,
    assign_nearest_center,
)
from farfield.operators.grid import classify_points
from farfield.operators.shuffles import map_groups
from farfield.operators.traversal import farthest_first, require_positive
from farfield.sources.scratch import materialize, materialize_with_metrics


def count_points(points: DataFrame) -> DataFrame:
    """Return a single row with ``n_points``, including duplicates."""
    return aggregate(points, [], n_points="count(*)")


def bucket_points(
    points: DataFrame, l: int | str, *, hashed: bool = False
) -> DataFrame:
    """Add a ``bucket`` from 0 to ``l - 1`` that depends only on ``point_id``.

    The bucket is the id modulo ``l``. With ``hashed``, the id is hashed first to avoid skew from
    patterns in the ids.
    """
    if not isinstance(l, str):
        require_positive("l", l)
    bucket_key = "xxhash64(point_id)" if hashed else "point_id"
    return add_columns(points, bucket=f"CAST(pmod({bucket_key}, {l}) AS INT)")


def _ensure_bucketed(points: DataFrame, l: int | str | None) -> DataFrame:
    return points if "bucket" in points.columns else bucket_points(points, l)


def bucket_by_task_size(
    points: DataFrame, min_buckets: int, dim: int = 2
) -> tuple[DataFrame, int]:
    """Return the points hashed into buckets of at most about half a task's capacity, and the bucket count."""
    l = max(
        min_buckets,
        -(-2 * points.count() * dim // Limits.of(points.sparkSession).task_values),
    )
    return bucket_points(points, l, hashed=True), l


def build_coreset(
    points: DataFrame,
    k: int,
    l: int | str | None = None,
    by: Sequence[str] = (),
    seed: int | str | None = None,
    *,
    dim: int = 2,
) -> DataFrame:
    """Run stage one: select up to ``k`` points per ``bucket``, with their ``center_rank`` within it.

    An existing ``bucket`` column is reused. Otherwise points are bucketed by id modulo ``l``.
    """
    group_number_expr = f"bucket + BIGINT(hash({', '.join(by)}))" if by else "bucket"
    return farthest_first(
        _ensure_bucketed(points, l),
        k,
        ["bucket", *by],
        seed,
        dim=dim,
        number=group_number_expr,
    )


def select_centers(
    coreset: DataFrame,
    k: int,
    by: Sequence[str] = (),
    seed: int | str | None = None,
    *,
    dim: int = 2,
    picks_per_group: int | None = None,
) -> DataFrame:
    """Run stage two: select up to ``k`` centers from a coreset, with ``center_rank`` and ``gap``."""
    candidates = coreset.drop("bucket", "center_rank", "gap", "radius")
    centers = farthest_first(
        candidates, k, by, seed, dim=dim, rows_per_group=picks_per_group
    )
    return centers.drop("radius")


def materialize_centers(centers: DataFrame, n_values: int | None) -> DataFrame:
    """Materialize centers for reuse, on the driver if ``n_values`` is within the broadcast limit."""
    spark = centers.sparkSession
    if n_values is not None and n_values <= Limits.of(spark).broadcast_values:
        return spark.createDataFrame(centers.toArrow(), centers.schema)
    return materialize(centers)


def fit_centers(
    points: DataFrame,
    k: int,
    l: int,
    by: Sequence[str] = (),
    seed: int | str | None = None,
    *,
    dim: int = 2,
) -> DataFrame:
    """Run both stages per group and return ``center_rank, point_id, coords, gap`` for each center.

    Points that are already bucketed must have at most ``l`` buckets.
    """
    bucket_columns = ["bucket"] if "bucket" in points.columns else []
    coreset = build_coreset(
        points.selectExpr("point_id", "coords", *bucket_columns, *by),
        k,
        l,
        by,
        seed,
        dim=dim,
    )
    centers = select_centers(coreset, k, by, seed, dim=dim, picks_per_group=k * l)
    return materialize_centers(centers, None if by else k * (dim + 3))


def with_radius(centers: DataFrame, points: DataFrame, *, dim: int = 2) -> DataFrame:
    """Add the overall ``n_points`` and ``radius`` of the clustering to every center."""
    stats = clustering_radius(points, centers, "center_rank", dim=dim)
    overall = stats.selectExpr("struct(n_points, radius)").scalar()
    return centers.withColumn("_overall", overall).selectExpr(
        *centers.columns, "_overall.*"
    )


def k_center(
    points: DataFrame, k: int, l: int, seed: int | None = None, *, dim: int = 2
) -> DataFrame:
    """Cluster all points and return the centers, each with the overall ``n_points`` and ``radius``."""
    return with_radius(fit_centers(points, k, l, seed=seed, dim=dim), points, dim=dim)


def cluster_sizes(
    points: DataFrame, centers: DataFrame, by: Sequence[str] = (), *, dim: int = 2
) -> DataFrame:
    """Return the ``n_points`` assigned to each ranked center within its group, and their ``radius``."""
    keys = [*by, "center_rank"]
    assigned = assign_nearest_center(
        points.selectExpr("coords", *by), centers, "center_rank", by, dim=dim
    )
    cluster_stats = aggregate(
        assigned, keys, n_points="count(*)", radius="max(distance)"
    )
    combined = centers.selectExpr(*keys, "point_id").unionByName(
        cluster_stats, allowMissingColumns=True
    )
    return aggregate(
        combined,
        keys,
        point_id="max(point_id)",
        n_points="max(n_points)",
        radius="max(radius)",
    )


def build_weighted_coreset(
    points: DataFrame, k: int, l: int, *, dim: int = 2
) -> DataFrame:
    """Build the coreset, with the count (``weight``) and radius (``reach``) of each row's assigned points."""
    coreset = materialize_centers(
        build_coreset(points, k, l, dim=dim), k * l * (dim + 5)
    )
    cluster_stats = cluster_sizes(
        _ensure_bucketed(points, l), coreset, ["bucket"], dim=dim
    )
    return cluster_stats.withColumnsRenamed({"n_points": "weight", "radius": "reach"})


def two_level_centers(points: DataFrame, k: int, l: int, *, dim: int = 2) -> DataFrame:
    """Split the points into parent clusters and each parent into child clusters; return one row per child."""
    parents = fit_centers(points, k, l, dim=dim).withColumnRenamed(
        "center_rank", "parent_rank"
    )
    members = assign_nearest_center(points, parents, "parent_rank", dim=dim)
    members = materialize(members.selectExpr("point_id", "coords", "parent_rank"))
    children = fit_centers(members, k, l, ["parent_rank"], dim=dim)
    cluster_stats = cluster_sizes(members, children, ["parent_rank"], dim=dim)
    return cluster_stats.withColumnRenamed("center_rank", "child_rank")


def k_center_excluding_outliers(
    points: DataFrame, k: int, l: int, d: float, m: int
) -> DataFrame:
    """Run :func:`k_center` on 2D points after removing the definite outliers for ``d`` and ``m``."""
    filtered_points = classify_points(points, d, m).filter("outlier_class != 'sure'")
    return k_center(materialize(filtered_points.select("point_id", "coords")), k, l)


def extend_layout(
    points: DataFrame, centers: DataFrame, k: int, *, dim: int = 2
) -> DataFrame:
    """Continue a farthest-first traversal from existing centers, selecting up to ``k`` more."""
    assigned = assign_nearest_center(points, centers, dim=dim).drop(
        "center_id", "distance"
    )
    new_centers = farthest_first(assigned, k, dim=dim, start_from="squared_distance")
    return new_centers.drop("squared_distance")


def with_parent_rank(centers: DataFrame, *, dim: int = 2) -> DataFrame:
    """Add ``parent_rank``, the rank of the nearest earlier center, to the centers of one traversal."""

    def assign_parents(batch, _):
        coords = coords_from_list_array(batch.column("coords"), dim)
        parent_ranks = [
            1 + squared_distance(coords[:, :i], coords[:, i]).argmin() if i else None
            for i in range(len(batch))
        ]
        yield extend(batch, parent_rank=pa.array(parent_ranks, pa.int32()))

    schema = f"{centers.schema.toDDL()}, parent_rank INT"
    return map_groups(centers, [], assign_parents, schema, order=["center_rank"])


def best_of_runs(
    points: DataFrame, k: int, l: int, runs: int, seed: int = 0, *, dim: int = 2
) -> DataFrame:
    """Return the centers of several runs from pseudo-random starts, with ``radius`` and ``is_best``."""
    require_positive("runs", runs)
    replicated = add_columns(points, run_no=f"explode(sequence(1, {runs}))")
    centers = fit_centers(
        replicated, k, l, ["run_no"], seed=f"xxhash64({seed}, run_no)", dim=dim
    )
    radii = compare_layouts(points, centers, "center_rank", ["run_no"], dim=dim)
    ranked = top_rows(radii, ["radius", "run_no"], runs, "place")
    run_results = ranked.selectExpr("run_no", "radius", "place = 1 AS is_best")
    return centers.join(F.broadcast(run_results), "run_no")


def compare_subset_counts(
    points: DataFrame, k: int, subset_counts: Sequence[int], *, dim: int = 2
) -> DataFrame:
    """Return ``coreset_size, n_centers, radius`` of the clustering for each number of subsets ``l``."""
    require_positive("l", min(subset_counts))
    replicated = add_columns(
        points.drop("bucket"), l=f"explode(array({', '.join(map(str, subset_counts))}))"
    )
    coresets, sizes = materialize_with_metrics(
        build_coreset(replicated, k, "l", ["l"], dim=dim).select(
            "l", "point_id", "coords"
        ),
        **{f"l{l}": f"count_if(l = {l})" for l in subset_counts},
    )
    centers = select_centers(
        coresets, k, ["l"], dim=dim, picks_per_group=k * max(subset_counts)
    )
    centers = materialize_centers(centers, len(subset_counts) * k * (dim + 4))
    radii = compare_layouts(points, centers, "center_rank", ["l"], dim=dim)
    rows = [(l, sizes[f"l{l}"]) for l in subset_counts]
    sizes_df = create_local_df(points.sparkSession, rows, "l INT, coreset_size BIGINT")
    return sizes_df.join(F.broadcast(radii), "l", "left").selectExpr(
        "l", "coreset_size", "INT(coalesce(n_centers, 0)) AS n_centers", "radius"
    )
