"""K-center clustering queries based on farthest-first traversal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.frames import add_columns, aggregate
from farfield.functions.geometry import double
from farfield.operators import kcenter
from farfield.operators.assignment import assign_nearest_center, prefix_radii
from farfield.operators.outlier_budget import k_center_with_outliers
from farfield.operators.projection import standardize
from farfield.operators.traversal import farthest_first
from farfield.plans.splits import cluster_bucketed_points, write_bucketed_points
from farfield.queries import sql_parts as sql
from farfield.queries.settings import D, K, L, M
from farfield.sources import tables
from farfield.sources.scratch import materialize, materialize_with_metrics, new_folder
from farfield.sources.stored import publish
from farfield.sources.tables import EMBEDDING_DIM, VECTOR_DIM

XY = ("coords[0] AS x", "coords[1] AS y")
VECTOR_ID = "point_id AS vector_id"


def bucket_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the points into L balanced buckets, persisted so later passes use the same assignment."""
    bucketed_points = write_bucketed_points(
        tables.points(spark, data_dir), L, new_folder(spark, "buckets")
    )
    return bucketed_points.selectExpr("point_id", *XY, "bucket")


def k_center_stored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the point cloud using persisted buckets and return each point's bucket and ranks."""
    bucketed_points = write_bucketed_points(
        tables.read_point_cloud(spark, data_dir), L, new_folder(spark, "buckets")
    )
    return cluster_bucketed_points(bucketed_points, K, dim=3).selectExpr(
        "scan_id",
        *XY,
        "coords[2] AS z",
        "bucket",
        "coreset_rank",
        "center_rank",
        "radius",
    )


def coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first-stage coreset: K farthest-first points from each of L buckets."""
    coreset_df = kcenter.build_coreset(tables.points(spark, data_dir), K, L)
    return coreset_df.selectExpr("bucket", "center_rank", "point_id", *XY)


CORESET_SQL = sql.build_query(
    sql.POINTS,
    sql.clustering(K, L),
    "SELECT g.bucket, center_rank, point_id, coords[1] AS x, coords[2] AS y FROM picks",
)


def k_center_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-stage k-center clustering and return the K centers and their covering radius."""
    centers = kcenter.k_center(tables.points(spark, data_dir), K, L)
    return centers.selectExpr("center_rank", "point_id", *XY, "radius")


K_CENTER_SQL = sql.build_query(
    sql.POINTS,
    sql.clustering(K, L),
    """SELECT center_rank, point_id, coords[1] AS x, coords[2] AS y, radii.radius
    FROM centers JOIN radii USING (g)""",
)


def k_center_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 32 centers that cover all feature vectors within four times the optimal radius."""
    bucketed_vectors, n_buckets = kcenter.bucket_by_task_size(
        tables.read_vectors(spark, data_dir), L, VECTOR_DIM
    )
    centers = kcenter.k_center(bucketed_vectors, 32, n_buckets, dim=VECTOR_DIM)
    return centers.selectExpr("center_rank", VECTOR_ID, "gap", "radius")


def standardized_k_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feature vectors after standardizing them so no dimension dominates the distance."""
    vectors = standardize(tables.read_vectors(spark, data_dir), VECTOR_DIM)
    centers = kcenter.k_center(vectors, 32, L, dim=VECTOR_DIM)
    return centers.selectExpr("center_rank", VECTOR_ID, "radius")


STANDARDIZED_CENTERS_SQL = sql.build_query(
    sql.VECTORS,
    sql.table(
        "scaled",
        f"""SELECT point_id, list(z ORDER BY axis) AS coords FROM (
            SELECT point_id, axis, CASE WHEN min(v) OVER w = max(v) OVER w THEN 0
                ELSE (v - avg(v) OVER w) / stddev_pop(v) OVER w END AS z
            FROM (SELECT point_id, unnest(coords) AS v, unnest(range({VECTOR_DIM})) AS axis FROM pts)
            WINDOW w AS (PARTITION BY axis))
        GROUP BY point_id""",
    ),
    sql.clustering(32, L, "scaled", dim=VECTOR_DIM),
    f"SELECT center_rank, {VECTOR_ID}, radii.radius FROM centers JOIN radii USING (g)",
)


def weighted_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coreset of the feature vectors, with each member's assigned count and maximum distance."""
    coreset_df = kcenter.build_weighted_coreset(
        tables.read_vectors(spark, data_dir), 16, L, dim=VECTOR_DIM
    )
    return coreset_df.selectExpr("bucket", "center_rank", VECTOR_ID, "weight", "reach")


WEIGHTED_CORESET_SQL = sql.build_query(
    sql.VECTORS,
    sql.clustering(16, 1, group=f"((point_id % {L} + {L}) % {L})::INT", dim=VECTOR_DIM),
    """SELECT g AS bucket, center_rank, c.point_id AS vector_id,
        count(*) AS weight, max(distance) AS reach
    FROM centers c JOIN members USING (g, center_rank) GROUP BY 1, 2, 3""",
)


def farthest_first_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to eight farthest-first representatives per point set, regardless of set size."""
    centers = farthest_first(tables.points(spark, data_dir, "set_id"), 8, ["set_id"])
    return centers.select("point_id", "set_id", "center_rank", "gap")


SET_REPRESENTATIVES_SQL = sql.build_query(
    sql.POINTS,
    sql.traversal("picks", "pts", 8, "set_id"),
    "SELECT point_id, g AS set_id, center_rank, gap FROM picks",
)


def farthest_first_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select four farthest-first embeddings per label and return their covering radius."""
    centers = farthest_first(
        tables.read_embeddings(spark, data_dir), 4, ["label"], dim=EMBEDDING_DIM
    )
    radius_expr = "min(radius) OVER (PARTITION BY label) AS radius"
    return centers.selectExpr("point_id AS vec_id", "label", "center_rank", radius_expr)


LABEL_REPRESENTATIVES_SQL = sql.build_query(
    sql.table(
        "pts",
        f"""SELECT vec_id AS point_id, label, embedding::DOUBLE[] AS coords FROM embeddings
        WHERE len(embedding) = {EMBEDDING_DIM}
            AND len(list_filter(embedding, lambda v: isfinite(v))) = {EMBEDDING_DIM}""",
    ),
    sql.traversal("picks", "pts", 4, "label", EMBEDDING_DIM),
    """SELECT point_id AS vec_id, g AS label, center_rank, min(radius) OVER (PARTITION BY g) radius
    FROM picks""",
)


def centers_from_set_coresets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 global centers from the union of per-set coresets, which grows with the data."""
    points = tables.points(spark, data_dir, "set_id")
    coreset_df, metrics = materialize_with_metrics(
        farthest_first(points, 20, ["set_id"])
    )
    centers = kcenter.select_centers(coreset_df, 20)
    return kcenter.with_radius(materialize(centers), points).selectExpr(
        "center_rank",
        "point_id",
        "set_id",
        f"{metrics.n_rows}L AS coreset_size",
        "radius",
    )


CENTERS_FROM_SETS_SQL = sql.build_query(
    sql.POINTS,
    sql.traversal("set_picks", "pts", 20, "set_id"),
    sql.traversal("chosen", "set_picks", 20),
    "centers AS (SELECT center_rank AS center_id, coords FROM chosen)",
    sql.nearest(),
    """SELECT center_rank, point_id, set_id, (SELECT count(*) FROM set_picks) AS coreset_size,
        (SELECT max(distance) FROM assigned) AS radius
    FROM chosen JOIN pts USING (point_id)""",
)


def global_farthest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one traversal over all feature vectors, giving a 2-approximation instead of a 4-approximation."""
    centers = farthest_first(tables.read_vectors(spark, data_dir), 32, dim=VECTOR_DIM)
    tree = kcenter.with_parent_rank(centers, dim=VECTOR_DIM)
    return tree.selectExpr("center_rank", VECTOR_ID, "parent_rank", "gap", "radius")


GLOBAL_TRAVERSAL_SQL = sql.build_query(
    sql.VECTORS,
    sql.traversal("picks", "pts", 32, dim=VECTOR_DIM),
    f"""SELECT center_rank, {VECTOR_ID}, (
            SELECT e.center_rank FROM picks e WHERE e.center_rank < p.center_rank
            ORDER BY {sql.squared_distance("p.coords", "e.coords", VECTOR_DIM)}, e.center_rank LIMIT 1
        ) AS parent_rank, gap, radius
    FROM picks p""",
)


def centers_until_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add centers until the radius falls to 1/20 of the single-center radius."""
    centers = farthest_first(tables.points(spark, data_dir), None, shrink=20)
    return centers.select("center_rank", "point_id", "radius")


def extend_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the current layout with ten centers at the points farthest from existing centers."""
    points = tables.points(spark, data_dir)
    centers = tables.read_layout(spark, data_dir, "current")
    return kcenter.extend_layout(points, centers, 10).selectExpr(
        "center_rank AS pick_no",
        "point_id",
        *XY,
        "gap AS radius_before",
        "radius AS radius_after",
    )


EXTENDED_LAYOUT_SQL = sql.build_query(
    sql.POINTS,
    sql.layout(),
    sql.nearest(),
    sql.traversal("picks", "assigned", 10, reach="d2"),
    """SELECT center_rank AS pick_no, point_id, coords[1] AS x, coords[2] AS y,
        gap AS radius_before, radius AS radius_after
    FROM picks""",
)


def radius_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the radius after each of 100 centers is added, to help choose K."""
    points = tables.points(spark, data_dir)
    centers = kcenter.fit_centers(points, 100, L)
    radius_curve = prefix_radii(points, centers).join(centers, "center_rank")
    return radius_curve.selectExpr("center_rank AS k", "point_id", "radius")


RADIUS_BY_K_SQL = sql.build_query(
    sql.POINTS,
    sql.clustering(100, L),
    f"""SELECT k, point_id, sqrt(max(reach)) AS radius FROM (
        SELECT c.center_rank AS k, c.point_id, min({sql.squared_distance("p.coords", "c.coords")})
            OVER (PARTITION BY p.point_id ORDER BY c.center_rank) AS reach
        FROM pts p, centers c)
    GROUP BY k, point_id""",
)


def radius_by_subset_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coreset size and radius across bucket counts, to help choose L."""
    return kcenter.compare_subset_counts(
        tables.points(spark, data_dir), K, [16, 64, 256, 1024]
    )


RADIUS_BY_SUBSET_COUNT_SQL = sql.build_query(
    sql.POINTS,
    "counts AS (SELECT unnest([16, 64, 256, 1024]) AS l)",
    sql.clustering(K, "l", "pts, counts", group="l"),
    """SELECT l, (SELECT count(*) FROM picks WHERE picks.g.owner = l) AS coreset_size,
        (SELECT count(*) FROM centers WHERE centers.g = l)::INT AS n_centers, radius
    FROM counts LEFT JOIN radii ON radii.g = l""",
)


def k_center_best_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five randomly initialized clusterings and flag the one with the smallest radius."""
    runs = kcenter.best_of_runs(tables.points(spark, data_dir), 20, L, runs=5)
    return runs.select("run_no", "center_rank", "point_id", "radius", "is_best")


def k_center_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the points after filtering out sure outliers, so no centers are wasted on them."""
    centers = kcenter.k_center_excluding_outliers(
        tables.points(spark, data_dir), K, L, D, M
    )
    return centers.selectExpr("center_rank", "point_id", "n_points AS n_kept", "radius")


CENTERS_AFTER_CLEANING_SQL = sql.build_query(
    sql.POINTS,
    sql.grid(),
    sql.table(
        "kept",
        f"SELECT point_id, coords FROM placed NATURAL JOIN blocks WHERE n7 > {M}",
    ),
    sql.clustering(K, L, "kept"),
    """SELECT center_rank, point_id, n_points AS n_kept, radii.radius
    FROM centers JOIN radii USING (g)""",
)


def k_center_with_outlier_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 20 centers with an outlier budget of 100, and write uncovered points to a table."""
    points = tables.points(spark, data_dir)
    centers, radius = k_center_with_outliers(points, k=20, z=100)
    assigned = add_columns(
        assign_nearest_center(points, centers), radius=double(radius)
    )
    uncovered = assigned.filter("distance > radius").select(
        "point_id", "coords", "distance"
    )
    publish(uncovered, new_folder(spark, "uncovered-points"))
    clusters = aggregate(
        assigned, ["center_id", "radius"], n_covered="count_if(distance <= radius)"
    )
    return clusters.withColumnRenamed("center_id", "point_id")


def two_level_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a two-level cluster hierarchy: 20 clusters, each with up to 20 subclusters."""
    return kcenter.two_level_centers(tables.points(spark, data_dir), 20, L)


TWO_LEVEL_CENTERS_SQL = sql.build_query(
    sql.POINTS,
    sql.clustering(20, L, prefix="top_"),
    sql.clustering(20, L, "top_members", group="center_rank"),
    """SELECT g AS parent_rank, center_rank AS child_rank, c.point_id,
        count(*) AS n_points, max(distance) AS radius
    FROM centers c JOIN members USING (g, center_rank) GROUP BY 1, 2, 3""",
)
