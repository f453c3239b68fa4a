"""Streaming queries, each of which processes all data currently available in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.times import MICROS_PER_HOUR
from farfield.queries import sql_parts as sql
from farfield.queries.settings import D, K, L, M
from farfield.sources import tables
from farfield.sources.scratch import new_folder
from farfield.streaming.alerts import IsolationAlerts
from farfield.streaming.centers import (
    AssignReadings,
    MaintainCenters,
    TrackClusterRadius,
)
from farfield.streaming.grids import HourlyCellCounts, NovelReadings, WindowOutliers
from farfield.streaming.job import read_feed_stream


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, tables.table_path(data_dir, "point_feed"))


_ASSIGNED = (sql.READINGS, sql.layout(), sql.nearest(source="readings"))


def stream_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed reading to its nearest center in the current layout, with exactly-once writes."""
    job = AssignReadings(
        new_folder(spark, "assignments"), tables.read_layout(spark, data_dir, "current")
    )
    job.catch_up(_read_feed_stream(spark, data_dir))
    return job.assignments.read()


READING_ASSIGNMENTS_SQL = sql.build_query(
    *_ASSIGNED,
    "SELECT point_id AS reading_id, event_time, center_id, distance FROM assigned",
)


def stream_cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each center's daily reading count and radius, to detect drift from the current layout."""
    job = TrackClusterRadius(
        new_folder(spark, "radii"), tables.read_layout(spark, data_dir, "current")
    )
    job.catch_up(_read_feed_stream(spark, data_dir))
    return job.days.read()


DAILY_RADII_SQL = sql.build_query(
    *_ASSIGNED,
    """SELECT event_time::DATE AS event_day, center_id, count(*) AS n_readings,
        max(distance) AS radius, arg_min(point_id, (-distance, point_id)) AS farthest_reading_id
    FROM assigned GROUP BY 1, 2""",
)


def stream_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per cell and hourly window, dropping any received over two hours after the window ends."""
    job = HourlyCellCounts(spark, new_folder(spark, "hourly-cells"), D, grace_hours=2)
    job.catch_up(_read_feed_stream(spark, data_dir))
    return job.counts.read()


HOURLY_CELL_COUNTS_SQL = sql.build_query(
    sql.READINGS,
    sql.grid(
        f"readings WHERE received <= epoch_us(date_trunc('hour', event_time)) + {3 * MICROS_PER_HOUR}",
        group="date_trunc('hour', event_time)",
    ),
    "SELECT g AS window_start, cell_i, cell_j, n FROM cells",
)


def stream_window_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier totals over a 24-hour window that slides every six hours."""
    job = WindowOutliers(
        spark, new_folder(spark, "windows"), D, M, window_hours=24, slide_hours=6
    )
    job.catch_up(_read_feed_stream(spark, data_dir))
    return job.totals.read()


WINDOW_OUTLIERS_SQL = sql.build_query(
    sql.READINGS,
    sql.grid(
        "readings, range(4) r(back)",
        group="time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(6 * back)",
    ),
    f"SELECT g AS window_start, sum(n)::BIGINT AS n_readings, {sql.totals()} FROM blocks GROUP BY g",
)


def stream_novel_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed reading an outlier class relative to the stored points."""
    job = NovelReadings(
        new_folder(spark, "novelty"), tables.points(spark, data_dir), D, M
    )
    job.catch_up(_read_feed_stream(spark, data_dir))
    return job.judged.read()


NOVEL_READINGS_SQL = sql.build_query(
    sql.POINTS,
    sql.READINGS,
    sql.grid("readings"),
    sql.grid("pts", prefix="known_"),
    f"""SELECT *, {sql.OUTLIER_CLASS} AS outlier_class FROM (
        SELECT point_id AS reading_id, 1 + coalesce(n3, 0) AS n3, 1 + coalesce(n7, 0) AS n7
        FROM placed LEFT JOIN known_reached USING (cell_i, cell_j))""",
)


def stream_isolated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed readings with at most M neighbors within distance D and three hours."""
    job = IsolationAlerts(
        spark, new_folder(spark, "alerts"), D, M, span_hours=3, grace_hours=2
    )
    job.catch_up(_read_feed_stream(spark, data_dir))
    job.flush()
    return job.alerts()


ISOLATED_READINGS_SQL = sql.build_query(
    sql.READINGS,
    sql.table(
        "timely",
        f"SELECT * FROM readings WHERE received - instant <= {2 * MICROS_PER_HOUR}",
    ),
    f"""SELECT a.point_id AS reading_id, a.event_time, count(*) AS n_within
    FROM {sql.close_pairs("timely")} WHERE abs(a.instant - b.instant) <= {3 * MICROS_PER_HOUR}
    GROUP BY 1, 2 HAVING n_within <= {M}""",
)


def stream_k_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain up to K centers over the full feed history in a single pass with bounded state."""
    job = MaintainCenters(spark, new_folder(spark, "live-centers"), K, L)
    job.catch_up(_read_feed_stream(spark, data_dir))
    return job.centers()
