"""Outlier reports that use the clustering radius as the distance threshold: per table, set or day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.plans import report
from farfield.plans.daily import DailyReports
from farfield.plans.restartable import run_restartable_report
from farfield.queries import sql_parts as sql
from farfield.queries.settings import K, L, M
from farfield.sources import tables
from farfield.sources.scratch import new_folder


def _totals_at_radius_sql(source: str, group: str, m: int) -> str:
    """Build the CTEs for ``totals``, the outlier totals of each group with a positive radius."""
    source_with_radius = (
        f"{source} JOIN radii ON g IS NOT DISTINCT FROM {group} WHERE radius > 0"
    )
    return f"""{sql.grid(source_with_radius, d="radius", group="g")},
    totals AS (SELECT g, {sql.totals(m)} FROM blocks GROUP BY g)"""


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points, cluster them, and count the outliers at the clustering radius."""
    return report.outlier_report(tables.points(spark, data_dir), M, K, L).drop(
        "centers"
    )


def outlier_report_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outlier report with a checkpoint after each stage, and read it back from the report table."""
    output_dir = new_folder(spark, "restartable-report")
    points = tables.points(spark, data_dir)
    return run_restartable_report(
        points, M, K, L, f"{output_dir}/stages", f"{output_dir}/reports"
    )


OUTLIER_REPORT_SQL = sql.build_query(
    sql.POINTS,
    sql.clustering(K, L),
    _totals_at_radius_sql("pts", "0", M),
    f"""SELECT {M} AS m, {K} AS k, {L} AS l, coalesce(n_points, 0) AS n_points, radius,
        sure_outliers, uncertain_points
    FROM (SELECT 0 AS g) LEFT JOIN radii USING (g) LEFT JOIN totals USING (g)""",
)


def outlier_report_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report on the feature vectors, clustering on all dimensions and gridding on the first two."""
    vectors = tables.read_vectors(spark, data_dir)
    count_cols = ["n_cells", *report.TOTAL_COLUMNS]
    return report.outlier_report(
        vectors, M, 200, L, dim=tables.VECTOR_DIM, counts=count_cols
    ).drop("centers")


def outlier_report_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report for each point set, using the radius of that set's own five-center clustering."""
    points = tables.points(spark, data_dir, "set_id")
    return report.outlier_reports(points, m=3, k=5, l=1, by=["set_id"])


SET_REPORTS_SQL = sql.build_query(
    sql.POINTS,
    sql.traversal("picks", "pts", 5, "set_id"),
    "radii AS (SELECT g, min(radius) AS radius FROM picks GROUP BY g)",
    _totals_at_radius_sql("pts", "set_id", 3),
    """SELECT set_id, n_points, radius, sure_outliers, uncertain_points
    FROM (SELECT set_id, count(*) AS n_points FROM pts GROUP BY 1)
    JOIN radii ON radii.g IS NOT DISTINCT FROM set_id
    LEFT JOIN totals ON totals.g IS NOT DISTINCT FROM set_id""",
)


def daily_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily reports from the feed in two incremental loads, each recomputing only affected days."""
    reports = DailyReports(spark, new_folder(spark, "daily-reports"), m=M, k=20, l=16)
    reports.backfill(tables.read_table(spark, data_dir, "point_feed"), loads=2)
    return reports.read()


DAILY_REPORTS_SQL = sql.build_query(
    sql.READINGS,
    sql.clustering(20, 16, "readings", group="event_time::DATE"),
    _totals_at_radius_sql("readings", "event_time::DATE", M),
    """SELECT g AS event_day, n_points, radius, sure_outliers, uncertain_points
    FROM radii LEFT JOIN totals USING (g)""",
)
