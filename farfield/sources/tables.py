"""Schemas, readers and validity filters for the ``NAME.parquet`` tables in a data directory."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.geometry import is_valid_point

VECTOR_DIM = 16
EMBEDDING_DIM = 64

SCHEMAS = {
    "points": "point_id BIGINT, set_id BIGINT, coords ARRAY<DOUBLE>",
    "point_sets": "set_id BIGINT, set_name STRING, d DOUBLE, m INT",
    "point_lines": "file_name STRING, line_no BIGINT, folder STRING, line_text STRING",
    "point_changes": (
        "change_id BIGINT, point_id BIGINT, change_kind STRING, changed_at TIMESTAMP, "
        "set_id BIGINT, coords ARRAY<DOUBLE>"
    ),
    "point_feed": (
        "reading_id BIGINT, set_id BIGINT, event_time TIMESTAMP, received_at TIMESTAMP, "
        "coords ARRAY<DOUBLE>"
    ),
    "point_reviews": "point_id BIGINT, is_anomaly BOOLEAN, fold STRING",
    "run_requests": "request_id BIGINT, args ARRAY<STRING>",
    "given_centers": "center_id BIGINT, layout STRING, coords ARRAY<DOUBLE>",
    "feature_vectors": "vector_id BIGINT, coords ARRAY<DOUBLE>, class_name STRING, fold STRING",
    "scan_points": "scan_id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def filter_valid_points(df: DataFrame, dim: int = 2) -> DataFrame:
    """Keep rows whose ``coords`` are exactly ``dim`` finite numbers within the magnitude limit."""
    return df.filter(is_valid_point(dim))


def filter_valid_readings(feed: DataFrame) -> DataFrame:
    """Keep readings with an event time and valid coordinates. Does not deduplicate."""
    return filter_valid_points(feed.filter("event_time IS NOT NULL"))


def deduplicate_readings(feed: DataFrame) -> DataFrame:
    """Return ``reading_id, event_time, coords`` of the valid readings, deduplicated by id."""
    flattened = filter_valid_readings(feed).selectExpr(
        "reading_id", "event_time", "coords[0] AS x", "coords[1] AS y"
    )
    return flattened.dropDuplicates(["reading_id"]).selectExpr(
        "reading_id", "event_time", "array(x, y) AS coords"
    )


def points(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the valid 2D points as ``point_id, coords`` plus any extra columns."""
    valid_df = filter_valid_points(read_table(spark, data_dir, "points"))
    return valid_df.selectExpr("point_id", "coords", *extra_columns)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_readings(read_table(spark, data_dir, "point_feed"))


def read_vectors(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the valid feature vectors as points, with ``vector_id`` renamed to ``point_id``."""
    valid_df = filter_valid_points(
        read_table(spark, data_dir, "feature_vectors"), VECTOR_DIM
    )
    return valid_df.selectExpr("vector_id AS point_id", "coords", *extra_columns)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finite embeddings as labeled points, with ``vec_id`` renamed to ``point_id``."""
    is_finite = f"forall(embedding, value -> abs(value) <= {sys.float_info.max}D)"
    return (
        read_table(spark, data_dir, "embeddings")
        .filter(f"size(embedding) = {EMBEDDING_DIM} AND {is_finite}")
        .selectExpr(
            "vec_id AS point_id", "CAST(embedding AS ARRAY<DOUBLE>) AS coords", "label"
        )
    )


def read_point_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid 3D scan points as ``scan_id, coords``."""
    scan_points = read_table(spark, data_dir, "scan_points")
    return filter_valid_points(
        scan_points.selectExpr("scan_id", "array(x, y, z) AS coords"), dim=3
    )


def read_event_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events as 2D points with coordinates (hours since the start of 2024, value)."""
    # Subtracting TIMESTAMP_NTZ values does not depend on the session time zone.
    elapsed = "CAST(ts AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '2024-01-01 00:00:00'"
    hours = f"(({elapsed}) DIV INTERVAL '0.000001' SECOND) / 3.6e9"
    events = read_table(spark, data_dir, "events")
    return filter_valid_points(
        events.selectExpr("event_id AS point_id", f"array({hours}, value) AS coords")
    )


def read_layout(
    spark: SparkSession, data_dir: str, name: str, dim: int = 2
) -> DataFrame:
    """Read the valid centers of a manually defined layout as ``center_id, coords``."""
    centers = filter_valid_points(read_table(spark, data_dir, "given_centers"), dim)
    return centers.filter(centers["layout"] == name).selectExpr("center_id", "coords")
