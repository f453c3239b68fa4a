"""Maintenance queries that profile, validate, clean and update the stored points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.geometry import is_valid_point
from farfield.operators import kcenter
from farfield.operators.profiles import profile_sets
from farfield.plans.changes import CellHistogram, PointTable, class_changes
from farfield.plans.ingest import CleanExport, validate_files
from farfield.queries import sql_parts as sql
from farfield.queries.settings import D, M
from farfield.sources import tables
from farfield.sources.point_files import read_points
from farfield.sources.scratch import new_folder


def count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid points, including duplicates."""
    return kcenter.count_points(tables.points(spark, data_dir))


POINT_COUNT_SQL = sql.build_query(sql.POINTS, "SELECT count(*) AS n_points FROM pts")


def point_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each set's valid and invalid rows, distinct locations and bounding box, to help choose K and D."""
    return profile_sets(tables.read_table(spark, data_dir, "points"), ["set_id"])


SET_PROFILES_SQL = f"""
    SELECT set_id, count(c) AS n_points, count(*) - count(c) AS n_invalid,
        count(DISTINCT c) AS n_locations,
        min(c[1]) AS min_x, max(c[1]) AS max_x, min(c[2]) AS min_y, max(c[2]) AS max_y
    FROM (SELECT set_id, CASE WHEN {sql.valid()} THEN coords END AS c FROM points) GROUP BY set_id"""


def validate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each point file would fail a run, along with its first malformed line."""
    return validate_files(tables.read_table(spark, data_dir, "point_lines"))


FILE_VERDICTS_SQL = sql.build_query(
    sql.LINES,
    """SELECT folder, file_name, count(*) AS n_lines, count(*) FILTER (coords IS NULL) AS n_bad,
        min(line_no) FILTER (coords IS NULL) AS first_bad_line,
        arg_min(line_text, line_no) FILTER (coords IS NULL) AS first_bad_text,
        min(len(coords))::INT AS min_dim, max(len(coords))::INT AS max_dim,
        CASE WHEN n_bad > 0 THEN 'bad_lines' WHEN min_dim < max_dim THEN 'ragged'
            WHEN max_dim = 1 THEN 'one_dimension' ELSE 'ok' END AS verdict
    FROM lines GROUP BY folder, file_name""",
)


def export_clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid points, excluding definite outliers, to point files and read them back."""
    export = CleanExport(spark, new_folder(spark, "clean-points"))
    export.write(tables.read_table(spark, data_dir, "points"), D, M)
    return read_points(spark, export.point_files()).selectExpr(
        "coords[0] AS x", "coords[1] AS y"
    )


CLEAN_POINTS_SQL = sql.build_query(
    sql.POINTS,
    sql.grid(),
    f"SELECT coords[1] AS x, coords[2] AS y FROM placed NATURAL JOIN blocks WHERE n7 > {M}",
)


def _build_updated_table(spark: SparkSession, data_dir: str) -> PointTable:
    point_table = PointTable(spark, new_folder(spark, "point-table"))
    point_table.create(tables.read_table(spark, data_dir, "points"))
    point_table.merge(tables.read_table(spark, data_dir, "point_changes"))
    return point_table


_MERGED = """winners AS MATERIALIZED (
        SELECT * FROM point_changes WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1),
    merged AS MATERIALIZED (
        SELECT point_id, set_id, coords, 'kept' AS origin
        FROM points ANTI JOIN winners USING (point_id)
        UNION ALL
        SELECT point_id, set_id, coords,
            CASE WHEN point_id IN (SELECT point_id FROM points) THEN 'updated' ELSE 'inserted' END
        FROM winners WHERE change_kind = 'upsert')"""

_BOTH_GRIDS = (
    sql.POINTS,
    _MERGED,
    sql.grid(),
    sql.grid(f"merged WHERE {sql.valid()}", prefix="new_"),
)


def merge_point_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log's upserts and deletes into a stored copy of the points and return the result."""
    coord_exprs = (
        f"IF({is_valid_point(2)}, coords[{i}], NULL) AS {name}"
        for i, name in enumerate("xy")
    )
    return (
        _build_updated_table(spark, data_dir)
        .read()
        .selectExpr("point_id", "set_id", *coord_exprs, "origin")
    )


MERGED_POINTS_SQL = sql.build_query(
    _MERGED,
    f"""SELECT point_id, set_id, CASE WHEN {sql.valid()} THEN coords[1] END AS x,
        CASE WHEN {sql.valid()} THEN coords[2] END AS y, origin
    FROM merged""",
)


def update_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored histogram from the change log and return the cells that changed."""
    histogram = CellHistogram(spark, new_folder(spark, "cell-histogram"), D)
    histogram.catch_up(_build_updated_table(spark, data_dir))
    return histogram.differences(revision=1)


CELL_DIFFERENCES_SQL = sql.build_query(
    *_BOTH_GRIDS,
    """SELECT cell_i, cell_j, coalesce(a.n, 0) AS n_before, coalesce(b.n, 0) AS n_after
    FROM cells a FULL JOIN new_cells b USING (cell_i, cell_j) WHERE n_before != n_after""",
)


def outlier_class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points whose outlier class differs after applying the change log, including unmodified neighbors."""
    changes = tables.read_table(spark, data_dir, "point_changes")
    return class_changes(tables.read_table(spark, data_dir, "points"), changes, D, M)


CLASS_CHANGES_SQL = sql.build_query(
    *_BOTH_GRIDS,
    f"""SELECT point_id, coalesce(a.kind, 'absent') AS class_before,
        coalesce(b.kind, 'absent') AS class_after
    FROM (SELECT point_id, {sql.OUTLIER_CLASS} AS kind FROM placed NATURAL JOIN blocks) a
    FULL JOIN (SELECT point_id, {sql.OUTLIER_CLASS} AS kind FROM new_placed NATURAL JOIN new_blocks) b
        USING (point_id)
    WHERE class_before != class_after""",
)
