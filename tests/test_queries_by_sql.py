"""Check each query that has a SQL equivalent against DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from farfield.queries import (
    clustering,
    distances,
    feed,
    grid,
    layouts,
    learning,
    reports,
    upkeep,
)
from tests.compare import assert_same_rows, run_sql
from tests.sessions import settings

SQL_BY_QUERY = {
    reports.outlier_report: reports.OUTLIER_REPORT_SQL,
    reports.outlier_report_restartable: reports.OUTLIER_REPORT_SQL,
    reports.outlier_report_per_set: reports.SET_REPORTS_SQL,
    reports.daily_report_upsert: reports.DAILY_REPORTS_SQL,
    upkeep.count_points: upkeep.POINT_COUNT_SQL,
    upkeep.point_set_profile: upkeep.SET_PROFILES_SQL,
    upkeep.validate_point_files: upkeep.FILE_VERDICTS_SQL,
    upkeep.export_clean_points: upkeep.CLEAN_POINTS_SQL,
    upkeep.merge_point_changes: upkeep.MERGED_POINTS_SQL,
    upkeep.update_cell_counts: upkeep.CELL_DIFFERENCES_SQL,
    upkeep.outlier_class_changes: upkeep.CLASS_CHANGES_SQL,
    grid.assign_grid_cells: grid.GRID_CELLS_SQL,
    grid.cell_counts: grid.CELL_COUNTS_SQL,
    grid.neighborhood_counts: grid.NEIGHBORHOOD_COUNTS_SQL,
    grid.sure_outlier_cells: grid.SURE_OUTLIER_CELLS_SQL,
    grid.uncertain_cells: grid.UNCERTAIN_CELLS_SQL,
    grid.approx_outliers: grid.OUTLIER_TOTALS_SQL,
    grid.events_outlier_totals: grid.EVENT_OUTLIER_TOTALS_SQL,
    grid.point_outlier_labels: grid.OUTLIER_LABELS_SQL,
    grid.outlier_parameter_sweep: grid.PARAMETER_SWEEP_SQL,
    grid.outliers_per_set: grid.OUTLIERS_PER_SET_SQL,
    grid.grid_outliers_3d: grid.CUBE_GRID_OUTLIERS_SQL,
    grid.density_hot_spots: grid.HOT_SPOTS_SQL,
    grid.emerging_dense_cells: grid.EMERGING_CELLS_SQL,
    clustering.coreset: clustering.CORESET_SQL,
    clustering.k_center_clustering: clustering.K_CENTER_SQL,
    clustering.standardized_k_center: clustering.STANDARDIZED_CENTERS_SQL,
    clustering.weighted_coreset: clustering.WEIGHTED_CORESET_SQL,
    clustering.farthest_first_per_set: clustering.SET_REPRESENTATIVES_SQL,
    clustering.farthest_first_per_label: clustering.LABEL_REPRESENTATIVES_SQL,
    clustering.centers_from_set_coresets: clustering.CENTERS_FROM_SETS_SQL,
    clustering.global_farthest_first: clustering.GLOBAL_TRAVERSAL_SQL,
    clustering.extend_centers: clustering.EXTENDED_LAYOUT_SQL,
    clustering.radius_by_k: clustering.RADIUS_BY_K_SQL,
    clustering.radius_by_subset_count: clustering.RADIUS_BY_SUBSET_COUNT_SQL,
    clustering.k_center_after_cleaning: clustering.CENTERS_AFTER_CLEANING_SQL,
    clustering.two_level_centers: clustering.TWO_LEVEL_CENTERS_SQL,
    layouts.nearest_center: layouts.NEAREST_CENTER_SQL,
    layouts.nearest_center_vectors: layouts.NEAREST_PROFILE_SQL,
    layouts.clustering_radius: layouts.LAYOUT_RADII_SQL,
    layouts.cluster_profiles: layouts.CLUSTER_PROFILES_SQL,
    layouts.cluster_separation: layouts.CLUSTER_SEPARATION_SQL,
    layouts.layout_migration: layouts.LAYOUT_MIGRATION_SQL,
    distances.exact_outliers: distances.EXACT_OUTLIERS_SQL,
    distances.near_exact_outliers: distances.OUTLIER_POSITIONS_SQL,
    distances.exact_neighbor_counts: distances.NEIGHBOR_COUNTS_SQL,
    distances.close_location_pairs: distances.CLOSE_PAIRS_SQL,
    distances.flat_grid_audit_3d: distances.FLAT_GRID_AUDIT_SQL,
    distances.exact_outliers_vectors: distances.VECTOR_OUTLIERS_SQL,
    learning.cluster_and_label_points: learning.CLUSTER_LABELS_SQL,
    learning.learned_cluster_limits: learning.READINGS_BEYOND_LIMITS_SQL,
    learning.tune_outlier_parameters: learning.PARAMETER_SCORES_SQL,
    feed.stream_nearest_center: feed.READING_ASSIGNMENTS_SQL,
    feed.stream_cluster_radius: feed.DAILY_RADII_SQL,
    feed.stream_cell_counts: feed.HOURLY_CELL_COUNTS_SQL,
    feed.stream_window_outliers: feed.WINDOW_OUTLIERS_SQL,
    feed.stream_novel_readings: feed.NOVEL_READINGS_SQL,
    feed.stream_isolated_readings: feed.ISOLATED_READINGS_SQL,
}

CORE_QUERIES = [
    reports.outlier_report,
    grid.neighborhood_counts,
    grid.outlier_parameter_sweep,
    clustering.k_center_clustering,
    layouts.clustering_radius,
    distances.exact_neighbor_counts,
]

# Together, these queries cover every code path for hot keys, large groups and large center layouts.
SIZE_SENSITIVE_QUERIES = [
    reports.outlier_report_per_set,
    grid.point_outlier_labels,
    clustering.weighted_coreset,
    clustering.radius_by_k,
    layouts.nearest_center_vectors,
    layouts.clustering_radius,
    distances.exact_outliers,
    distances.exact_neighbor_counts,
    distances.exact_outliers_vectors,
]


def assert_query_matches_sql(spark, query, data_dir):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_data_in_non_utc_time_zone(spark, odd_dir, query):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_query_matches_sql(spark, query, odd_dir)


@pytest.mark.parametrize("query", CORE_QUERIES)
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_query_matches_sql(spark, query, sample_dir)


@pytest.mark.parametrize("query", SIZE_SENSITIVE_QUERIES)
def test_matches_sql_when_size_limits_are_exceeded(spark, odd_dir, tight_limits, query):
    assert_query_matches_sql(spark, query, odd_dir)
