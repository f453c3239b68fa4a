"""Outlier detection, scoring and clustering queries based on point-to-point distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.operators import (
    calibration,
    density,
    grid,
    isolation,
    peeling,
    profiles,
    range_join,
    thinning,
)
from farfield.operators.projection import project_to_principal_plane
from farfield.queries import sql_parts as sql
from farfield.queries.settings import VECTOR_D, D, M
from farfield.sources import tables
from farfield.sources.tables import VECTOR_DIM


def exact_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact outliers, resolving the grid's uncertain points with exact distances."""
    outliers = range_join.exact_outliers(tables.points(spark, data_dir), D, M)
    return outliers.select("point_id", "n_within", "grid_class")


EXACT_OUTLIERS_SQL = sql.build_query(
    sql.POINTS,
    sql.grid(),
    sql.neighbor_counts(),
    f"""SELECT point_id, n_within, {sql.OUTLIER_CLASS} AS grid_class
    FROM counted JOIN placed USING (point_id) JOIN blocks USING (cell_i, cell_j)
    WHERE n_within <= {M}""",
)


def near_exact_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier coordinates, with no uncertain class, for callers that accept an approximation.

    The exact search already runs in linear time, so the result is in fact exact.
    """
    outliers = range_join.exact_outliers(tables.points(spark, data_dir), D, M)
    return outliers.selectExpr("point_id", "x0 AS x", "x1 AS y")


OUTLIER_POSITIONS_SQL = sql.build_query(
    sql.POINTS,
    sql.neighbor_counts(),
    f"""SELECT point_id, coords[1] AS x, coords[2] AS y
    FROM counted JOIN pts USING (point_id) WHERE n_within <= {M}""",
)


def exact_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's exact neighbor count, so any threshold can be applied downstream."""
    return isolation.neighbor_counts(tables.points(spark, data_dir), D).drop("coords")


NEIGHBOR_COUNTS_SQL = sql.build_query(
    sql.POINTS, sql.neighbor_counts(), "SELECT * FROM counted"
)


def close_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of locations within 0.01 of each other, which are likely duplicate measurements."""
    return range_join.close_location_pairs(tables.points(spark, data_dir), 0.01)


CLOSE_PAIRS_SQL = sql.build_query(
    sql.POINTS,
    sql.table(
        "places",
        "SELECT min(point_id) AS id, count(*) AS n, coords FROM pts GROUP BY coords",
    ),
    f"""SELECT a.id AS point_id_a, b.id AS point_id_b, a.n AS n_a, b.n AS n_b,
        sqrt({sql.squared_distance("a.coords", "b.coords")}) AS distance
    FROM {sql.close_pairs("places", 0.01)} WHERE a.id < b.id""",
)


def nearest_known_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest stored point for each reading, with no distance limit."""
    matches = isolation.join_nearest_point(
        tables.readings(spark, data_dir), tables.points(spark, data_dir)
    )
    return matches.selectExpr("reading_id", "nearest_id AS point_id", "distance")


def top_isolated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 points by tenth-nearest-neighbor distance, which needs no distance threshold."""
    return isolation.most_isolated(tables.points(spark, data_dir), M, top=100).drop(
        "coords"
    )


def distance_for_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance thresholds that give outlier rates of 1%, 5% and 10%."""
    return calibration.distances_for_outlier_rates(
        tables.points(spark, data_dir), M, [1, 5, 10]
    )


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's local outlier factor (LOF), for data where no single distance threshold fits."""
    return isolation.local_outlier_factor(tables.points(spark, data_dir), k=10)


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based clusters of arbitrary shape by connecting neighboring non-outlier points."""
    clustered = density.density_clusters(tables.points(spark, data_dir), D, M)
    return clustered.select("point_id", "point_role", "cluster_id")


def peel_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outliers until none remain, and return each removed point with its round."""
    removed = peeling.peel_outliers(tables.points(spark, data_dir), D, M)
    return removed.selectExpr("point_id", "wave AS round_no")


def spaced_point_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each point to its representative in an epsilon-net whose members are more than D apart."""
    return thinning.build_epsilon_net(tables.points(spark, data_dir), D).drop("coords")


def flat_grid_audit_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact outliers of the 3-D point cloud in each outlier class of the 2-D grid."""
    return profiles.audit_planar_grid(tables.read_point_cloud(spark, data_dir), D, M)


FLAT_GRID_AUDIT_SQL = sql.build_query(
    sql.CLOUD,
    sql.grid(),
    sql.neighbor_counts(dim=3),
    f"""SELECT outlier_class, count(n_within) AS n_points,
        count(*) FILTER (n_within <= {M}) AS true_outliers
    FROM (SELECT unnest(['sure', 'uncertain', 'inlier']) AS outlier_class)
    LEFT JOIN (counted JOIN placed USING (point_id) JOIN blocks USING (cell_i, cell_j))
        ON outlier_class = {sql.OUTLIER_CLASS}
    GROUP BY outlier_class""",
)


def exact_outliers_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vectors that are outliers in the full 16-dimensional space."""
    outliers = isolation.distance_outliers(
        tables.read_vectors(spark, data_dir), VECTOR_D, M, VECTOR_DIM
    )
    return outliers.selectExpr("point_id AS vector_id", "n_within")


VECTOR_OUTLIERS_SQL = sql.build_query(
    sql.VECTORS,
    sql.neighbor_counts(VECTOR_D, VECTOR_DIM),
    f"SELECT point_id AS vector_id, n_within FROM counted WHERE n_within <= {M}",
)


def approx_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier rate of the feature vectors at three distance thresholds."""
    rates = isolation.outlier_shares(
        tables.read_vectors(spark, data_dir), [1, 1.5, 3], M, VECTOR_DIM
    )
    return rates.selectExpr("d", "n_points AS n_vectors", "share AS est_share")


def approx_vector_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature vector's tenth-nearest-neighbor distance, overestimating by under 10%."""
    scored = isolation.isolation_scores(
        tables.read_vectors(spark, data_dir), M, VECTOR_DIM, slack=1.099
    )
    return scored.selectExpr("point_id AS vector_id", "isolation")


def principal_plane_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the feature vectors onto their top two principal components and classify them on a grid."""
    projected = project_to_principal_plane(
        tables.read_vectors(spark, data_dir), VECTOR_DIM
    )
    return grid.classify_points(projected, VECTOR_D, M).selectExpr(
        "point_id AS vector_id", "coords[0] AS x", "coords[1] AS y", "outlier_class"
    )
