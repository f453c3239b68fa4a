"""Queries that evaluate and refine manually defined center layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.operators import assignment, coverage, profiles, refinement
from farfield.queries import sql_parts as sql
from farfield.queries.settings import D, M
from farfield.sources import tables
from farfield.sources.tables import VECTOR_DIM


def _load_points_and_centers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.points(spark, data_dir), tables.read_layout(
        spark, data_dir, "current"
    )


_ASSIGNED = (sql.POINTS, sql.layout(), sql.nearest())


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest center in the current layout."""
    assigned = assignment.assign_nearest_center(
        *_load_points_and_centers(spark, data_dir)
    )
    return assigned.select("point_id", "center_id", "distance")


NEAREST_CENTER_SQL = sql.build_query(
    *_ASSIGNED, "SELECT point_id, center_id, distance FROM assigned"
)


def nearest_center_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature vector's nearest and second-nearest profile, to show the assignment margin."""
    centers = tables.read_layout(spark, data_dir, "profiles", VECTOR_DIM)
    vectors = tables.read_vectors(spark, data_dir)
    return assignment.assign_nearest_center(
        vectors, centers, dim=VECTOR_DIM, runner_up=True
    ).selectExpr(
        "point_id AS vector_id",
        "center_id",
        "distance",
        "second_center_id",
        "second_distance",
    )


NEAREST_PROFILE_SQL = sql.build_query(
    sql.VECTORS,
    sql.layout("profiles", VECTOR_DIM),
    sql.nearest(dim=VECTOR_DIM),
    """SELECT point_id AS vector_id, center_id, distance, second_center_id, second_distance
    FROM assigned""",
)


def clustering_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering radius and farthest point of each 2-D layout, over all points."""
    centers = tables.filter_valid_points(
        tables.read_table(spark, data_dir, "given_centers")
    )
    points = tables.points(spark, data_dir)
    return assignment.compare_layouts(points, centers, "center_id", ["layout"])


LAYOUT_RADII_SQL = sql.build_query(
    sql.POINTS,
    sql.table(
        "centers", f"SELECT layout, coords FROM given_centers WHERE {sql.valid()}"
    ),
    f"""reaches AS (
        SELECT layout, point_id, sqrt(min({sql.squared_distance("p.coords", "c.coords")})) AS distance
        FROM pts p, centers c GROUP BY 1, 2)""",
    """SELECT layout, n_centers, max(distance) AS radius,
        arg_min(point_id, (-distance, point_id)) AS farthest_point_id
    FROM (SELECT layout, count(*) AS n_centers FROM centers GROUP BY 1)
    LEFT JOIN reaches USING (layout) GROUP BY 1, 2""",
)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, radius and outlier count, to show which determines the overall radius."""
    return profiles.profile_clusters(*_load_points_and_centers(spark, data_dir), D, M)


CLUSTER_PROFILES_SQL = sql.build_query(
    *_ASSIGNED,
    sql.grid("assigned"),
    f"""SELECT center_id, count(point_id) AS n_points, max(distance) AS radius,
        avg(distance) AS mean_distance, arg_min(point_id, (-distance, point_id)) farthest_point_id,
        count(*) FILTER (n7 <= {M}) AS sure_outliers
    FROM centers LEFT JOIN (placed JOIN blocks USING (cell_i, cell_j)) USING (center_id)
    GROUP BY center_id""",
)


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's mean separation margin, and the radius of its points if its center were removed."""
    return profiles.cluster_separation(*_load_points_and_centers(spark, data_dir))


CLUSTER_SEPARATION_SQL = sql.build_query(
    *_ASSIGNED,
    """SELECT center_id, count(*) AS n_points,
        avg(coalesce((second_distance - distance) / nullif(second_distance, 0), 0)) AS mean_margin,
        max(distance) AS radius, max(second_distance) AS radius_without
    FROM assigned WHERE second_distance IS NOT NULL GROUP BY center_id""",
)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 distance to center per cluster, which are robust to a few outliers."""
    return profiles.distance_quantiles(
        *_load_points_and_centers(spark, data_dir), [50, 90, 99]
    )


def layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how points would be reassigned if the proposed layout replaced the current one."""
    proposed_centers = tables.read_layout(spark, data_dir, "proposed")
    return profiles.layout_migration(
        *_load_points_and_centers(spark, data_dir), proposed_centers
    )


LAYOUT_MIGRATION_SQL = sql.build_query(
    *_ASSIGNED,
    sql.layout("proposed", name="proposed"),
    sql.nearest("reassigned", centers="proposed"),
    """SELECT a.center_id AS current_center_id, b.center_id AS proposed_center_id,
        count(*) AS n_points, max(a.distance) AS radius_before, max(b.distance) AS radius_after
    FROM assigned a JOIN reassigned b USING (point_id) GROUP BY 1, 2""",
)


def refine_centers_by_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the current centers with ten k-means (Lloyd) iterations."""
    refined = refinement.refine_by_means(
        *_load_points_and_centers(spark, data_dir), steps=10
    )
    return refined.selectExpr(
        "center_id", "coords[0] AS x", "coords[1] AS y", "n_points"
    )


def enclosing_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum enclosing circle of the points currently assigned to each center."""
    return refinement.enclosing_circles(*_load_points_and_centers(spark, data_dir))


def greedy_coverage_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 candidate sites to maximize the points covered within a radius of 2000."""
    sites = tables.read_layout(spark, data_dir, "candidates")
    return coverage.greedy_coverage(
        tables.points(spark, data_dir), sites, radius=2000, k=20
    )
