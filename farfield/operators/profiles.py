"""Summary statistics for point sets, clusters, and drift between new and reference data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farfield.functions.cells import CELL_COLUMNS_2D, is_definite_outlier, outlier_class
from farfield.functions.frames import add_columns, aggregate, create_local_df
from farfield.functions.geometry import double_array_literal, is_valid_point
from farfield.operators.assignment import farthest_id, assign_nearest_center
from farfield.operators.calibration import PERCENTILE_ACCURACY
from farfield.operators.grid import cell_counts, neighborhood_counts, with_cell
from farfield.operators.locations import Locations
from farfield.operators.range_join import exact_outliers
from farfield.sources.scratch import materialize


def profile_sets(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute point, invalid-row and distinct-location counts and bounds per group of unvalidated rows."""
    is_valid = is_valid_point(2)
    xy_rows = rows.selectExpr(
        *by, f"IF({is_valid}, coords[0], NULL) x", f"IF({is_valid}, coords[1], NULL) y"
    )
    return aggregate(
        aggregate(xy_rows, [*by, "x", "y"], n="count(*)"),
        by,
        n_points="sum(IF(x IS NULL, 0, n))",
        n_invalid="sum(IF(x IS NULL, n, 0))",
        n_locations="count(x)",
        **{
            f"{agg}_{axis}": f"{agg}({axis})" for axis in "xy" for agg in ("min", "max")
        },
    )


def profile_clusters(
    points: DataFrame, centers: DataFrame, d: float, m: int
) -> DataFrame:
    """Compute each cluster's size, radius, mean distance, farthest point and definite outlier count."""
    cell_stats = aggregate(
        with_cell(assign_nearest_center(points, centers), d),
        ["center_id", *CELL_COLUMNS_2D],
        n="count(*)",
        total="sum(distance)",
        point_id=farthest_id("point_id"),
        distance="max(distance)",
    )
    profiles = aggregate(
        neighborhood_counts(cell_stats, among=cell_counts(points, d)),
        ["center_id"],
        n_points="sum(n)",
        radius="max(distance)",
        mean_distance="sum(total) / sum(n)",
        farthest_point_id=farthest_id("point_id"),
        sure_outliers=f"sum(n) FILTER (WHERE {is_definite_outlier(m)})",
    )
    all_profiles = centers.select("center_id").join(profiles, "center_id", "left")
    return all_profiles.fillna(0, ["n_points", "sure_outliers"])


def cluster_separation(
    points: DataFrame, centers: DataFrame, dim: int = 2
) -> DataFrame:
    """Compute each cluster's margin between the distances to the nearest and second-nearest centers."""
    assigned = assign_nearest_center(points, centers, dim=dim, runner_up=True)
    margin_expr = (
        "IF(second_distance = 0, 0D, (second_distance - distance) / second_distance)"
    )
    clusters = aggregate(
        assigned,
        ["center_id"],
        n_points="count(*)",
        mean_margin=f"avg({margin_expr})",
        radius="max(distance)",
        radius_without="max(second_distance)",
    )
    return clusters.filter("radius_without IS NOT NULL")


def distance_quantiles(
    points: DataFrame, centers: DataFrame, percents: Sequence[int], dim: int = 2
) -> DataFrame:
    """Compute each cluster's size, radius and approximate distance percentiles (``pNN`` columns)."""
    fractions = double_array_literal(percent / 100 for percent in percents)
    clusters = aggregate(
        assign_nearest_center(points, centers, dim=dim),
        ["center_id"],
        n_points="count(*)",
        radius="max(distance)",
        found=f"percentile_approx(distance, {fractions}, {PERCENTILE_ACCURACY})",
    )
    percentile_exprs = {
        f"p{percent}": f"found[{i}]" for i, percent in enumerate(percents)
    }
    return add_columns(clusters, **percentile_exprs).drop("found")


def layout_migration(
    points: DataFrame, current: DataFrame, proposed: DataFrame, dim: int = 2
) -> DataFrame:
    """Compute the point count and before/after radii for each pair of current and proposed centers."""
    before = assign_nearest_center(points, current, dim=dim).selectExpr(
        "coords", "center_id AS current_center_id", "distance AS distance_before"
    )
    after = assign_nearest_center(before, proposed, dim=dim)
    return aggregate(
        after.withColumnRenamed("center_id", "proposed_center_id"),
        ["current_center_id", "proposed_center_id"],
        n_points="count(*)",
        radius_before="max(distance_before)",
        radius_after="max(distance)",
    )


def find_emerging_cells(
    readings: DataFrame, reference: DataFrame, d: float, m: int
) -> DataFrame:
    """Return cells that are dense in ``readings`` but where a reference point would be a definite outlier."""
    cells = aggregate(
        with_cell(readings, d),
        CELL_COLUMNS_2D,
        n="count(*)",
        first_seen="min(event_time)",
    )
    dense = neighborhood_counts(cells).filter(f"n3 > {m}")
    dense = dense.selectExpr(*CELL_COLUMNS_2D, "n", "n3 AS feed_n3", "first_seen")
    emerging = neighborhood_counts(dense, among=cell_counts(reference, d)).filter(
        is_definite_outlier(m)
    )
    return emerging.selectExpr(
        *CELL_COLUMNS_2D, "n", "feed_n3", "n7 AS known_n7", "first_seen"
    )


def audit_planar_grid(points: DataFrame, d: float, m: int) -> DataFrame:
    """Count the 3-D points and their ``true_outliers`` for each ``outlier_class`` of the planar grid."""
    locations = Locations.of(points, dim=3).rows.selectExpr(
        "n", "array(x0, x1, x2) AS coords"
    )
    outliers = exact_outliers(locations, d, m, dim=3, weight="n")
    counts = add_columns(locations, outliers="0L").union(
        outliers.selectExpr("0L", "array(x0, x1, x2)", "n")
    )
    cells = materialize(
        aggregate(
            with_cell(counts, d), CELL_COLUMNS_2D, n="sum(n)", outliers="sum(outliers)"
        )
    )
    classified = neighborhood_counts(cells).selectExpr(
        outlier_class(m), "n", "outliers"
    )
    zero_rows = [(name, 0, 0) for name in ("sure", "uncertain", "inlier")]
    zero_counts = create_local_df(
        points.sparkSession, zero_rows, "outlier_class STRING, n LONG, outliers LONG"
    )
    return aggregate(
        zero_counts.union(classified),
        ["outlier_class"],
        n_points="sum(n)",
        true_outliers="sum(outliers)",
    )
