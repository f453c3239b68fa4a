"""Outlier detection queries on a sparse grid, for a given distance threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.cells import CELL_COLUMNS_2D, CELL_AXES
from farfield.operators import calibration, density, grid, profiles
from farfield.operators.shuffles import join_lookup
from farfield.plans.report import TOTAL_COLUMNS, outlier_totals_per_set
from farfield.queries import sql_parts as sql
from farfield.queries.settings import D, M
from farfield.sources import tables
from farfield.sources.scratch import new_folder
from farfield.sources.stored import publish


def assign_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its grid cell."""
    return grid.with_cell(tables.points(spark, data_dir), D).select(
        "point_id", *CELL_COLUMNS_2D
    )


GRID_CELLS_SQL = sql.build_query(
    sql.POINTS, sql.grid(), "SELECT point_id, cell_i, cell_j FROM placed"
)


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse histogram of point counts per occupied cell."""
    return grid.cell_counts(tables.points(spark, data_dir), D)


CELL_COUNTS_SQL = sql.build_query(
    sql.POINTS, sql.grid(), "SELECT cell_i, cell_j, n FROM cells"
)


def neighborhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in the 3x3 and 7x7 neighborhoods of each occupied cell."""
    return grid.neighborhood_counts(cell_counts(spark, data_dir))


NEIGHBORHOOD_COUNTS_SQL = sql.build_query(
    sql.POINTS, sql.grid(), "SELECT * EXCLUDE (g) FROM blocks"
)


def sure_outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells in which every point is a definite outlier."""
    return grid.definite_outlier_cells(
        grid.pruned_neighborhood_counts(cell_counts(spark, data_dir), M), M
    )


SURE_OUTLIER_CELLS_SQL = f"{NEIGHBORHOOD_COUNTS_SQL} WHERE n7 <= {M}"


def uncertain_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells whose points cannot be classified without exact distances."""
    return grid.uncertain_cells(
        grid.pruned_neighborhood_counts(cell_counts(spark, data_dir), M), M
    )


UNCERTAIN_CELLS_SQL = f"{NEIGHBORHOOD_COUNTS_SQL} WHERE n3 <= {M} AND n7 > {M}"


def approx_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the definite outliers and the uncertain points."""
    return grid.approx_outliers(tables.points(spark, data_dir), D, M).drop("n_cells")


OUTLIER_TOTALS_SQL = sql.build_query(
    sql.POINTS,
    sql.grid(),
    f"SELECT (SELECT count(*) FROM pts) AS n_points, {sql.totals()} FROM blocks",
)


def events_outlier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier totals for the events table, using time and value as coordinates."""
    return grid.approx_outliers(tables.read_event_points(spark, data_dir), 25, M)


EVENT_OUTLIER_TOTALS_SQL = sql.build_query(
    sql.table(
        "pts",
        f"""SELECT [(epoch_us(ts) - epoch_us(TIMESTAMP '2024-01-01')) / 3.6e9, value] AS coords
        FROM events WHERE {sql.valid()}""",
    ),
    sql.grid(d=25),
    f"SELECT (SELECT count(*) FROM pts) AS n_points, count(*) AS n_cells, {sql.totals()} FROM blocks",
)


def point_outlier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table labeling each row as sure, uncertain, inlier or invalid, for downstream filtering."""
    labeled = grid.label_rows(tables.read_table(spark, data_dir, "points"), D, M)
    labeled = labeled.select("point_id", "set_id", "n3", "n7", "outlier_class")
    return publish(labeled, new_folder(spark, "outlier-labels"))


OUTLIER_LABELS_SQL = sql.build_query(
    sql.POINTS,
    sql.grid(),
    f"""SELECT point_id, points.set_id, n3, n7,
        CASE WHEN n IS NULL THEN 'invalid' ELSE {sql.OUTLIER_CLASS} END AS outlier_class
    FROM points LEFT JOIN (placed JOIN blocks USING (cell_i, cell_j)) USING (point_id)""",
)


def outlier_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier totals over a range of distances and neighbor thresholds, to help tune both."""
    points = tables.points(spark, data_dir)
    sweep_results = calibration.parameter_sweep(
        points, [1, 2.5, 10, 100, 1000], [1, 3, 10, 30]
    )
    return sweep_results.drop("n_points")


PARAMETER_SWEEP_SQL = sql.build_query(
    sql.POINTS,
    "distances AS (SELECT unnest([1, 2.5, 10, 100, 1000])::DOUBLE AS d)",
    sql.grid("pts, distances", d="d", group="d"),
    f"""SELECT d, m, count(n) AS n_cells, {sql.totals("m")}
    FROM (SELECT d, unnest([1, 3, 10, 30]) AS m FROM distances) LEFT JOIN blocks ON g = d
    GROUP BY d, m""",
)


def approx_occupied_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of occupied cells at several distances without building the histograms."""
    points = tables.points(spark, data_dir)
    return calibration.estimate_occupied_cells(points, [0.25, 1, 2.5, 10, 100, 1000])


def outliers_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier totals for each registered point set, using its configured distance and threshold."""
    settings = tables.read_table(spark, data_dir, "point_sets")
    return outlier_totals_per_set(
        tables.points(spark, data_dir, "set_id"), settings, "set_id"
    )


OUTLIERS_PER_SET_SQL = sql.build_query(
    sql.POINTS,
    "usable AS (SELECT * FROM point_sets WHERE m IS NOT NULL AND isfinite(d) AND d >= 1e-6)",
    sql.grid("pts JOIN usable USING (set_id)", d="d", group="set_id"),
    f"""SELECT set_id, (SELECT count(*) FROM pts WHERE pts.set_id = s.set_id) AS n_points,
        sure_outliers, uncertain_points
    FROM point_sets s LEFT JOIN (
        SELECT set_id, {sql.totals("m")} FROM usable LEFT JOIN blocks ON g = set_id GROUP BY 1
    ) USING (set_id)""",
)


def grid_outliers_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier totals per scan on a voxel grid, so the lower and upper bounds both hold in 3-D."""
    cloud = tables.read_point_cloud(spark, data_dir)
    cells = grid.cell_counts(cloud, D, ["scan_id"], dim=3)
    neighborhoods = grid.pruned_neighborhood_counts(
        grid.cell_counts(cloud, D, dim=3), M, dim=3
    ).drop("n")
    totals = grid.outlier_totals(
        join_lookup(cells, neighborhoods, CELL_AXES), M, ["scan_id"], dim=3
    )
    return totals.select("scan_id", "n_points", *TOTAL_COLUMNS)


CUBE_GRID_OUTLIERS_SQL = sql.build_query(
    sql.CLOUD,
    sql.table(
        "cubes",
        f"""SELECT point_id, scan_id,
            list_transform(coords, lambda v: floor(v / ({D}::DOUBLE / (2 * sqrt(3))))) AS c
        FROM pts""",
    ),
    f"""SELECT scan_id, count(*) AS n_points, count(*) FILTER (n9 <= {M}) AS sure_outliers,
        count(*) FILTER (n3 <= {M} AND n9 > {M}) AS uncertain_points
    FROM (
        SELECT scan_id, count(*) FILTER (steps <= 1) AS n3, count(*) FILTER (steps <= 4) AS n9
        FROM (
            SELECT a.point_id, a.scan_id,
                greatest(abs(a.c[1] - b.c[1]), abs(a.c[2] - b.c[2]), abs(a.c[3] - b.c[3])) AS steps
            FROM cubes a JOIN cubes b ON b.c[1] BETWEEN a.c[1] - 4 AND a.c[1] + 4)
        GROUP BY point_id, scan_id)
    GROUP BY scan_id""",
)


def density_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 local density maxima, which also reveal spikes at default coordinates."""
    return density.find_hot_spots(neighborhood_counts(spark, data_dir), top=100)


HOT_SPOTS_SQL = sql.build_query(
    sql.POINTS,
    sql.grid(),
    sql.table(
        "ranked",
        "SELECT *, rank() OVER (ORDER BY n3 DESC, cell_i, cell_j) place FROM blocks",
    ),
    """SELECT (row_number() OVER (ORDER BY place))::INT AS spot_rank, cell_i, cell_j, n, n3, n7
    FROM ranked WHERE place NOT IN (
        SELECT a.place FROM ranked a JOIN ranked b ON b.cell_i BETWEEN a.cell_i - 3 AND a.cell_i + 3
        WHERE abs(a.cell_j - b.cell_j) <= 3 AND b.place - a.place < 0)
    ORDER BY place LIMIT 100""",
)


def dense_cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extent of each connected dense region, using only the cell histogram."""
    return density.find_dense_regions(neighborhood_counts(spark, data_dir), M)


def emerging_dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells that are dense in the feed but sparse in the stored points, a signal to refit centers."""
    readings = tables.readings(spark, data_dir)
    known_points = tables.points(spark, data_dir)
    return profiles.find_emerging_cells(readings, known_points, D, M)


EMERGING_CELLS_SQL = sql.build_query(
    sql.POINTS,
    sql.READINGS,
    sql.grid("readings"),
    sql.grid("pts", prefix="known_"),
    f"""SELECT cell_i, cell_j, f.n, f.n3 AS feed_n3, coalesce(k.n7, 0) AS known_n7, first_seen
    FROM blocks f
    JOIN (SELECT cell_i, cell_j, min(event_time) AS first_seen FROM placed GROUP BY 1, 2)
        USING (cell_i, cell_j)
    LEFT JOIN known_reached k USING (cell_i, cell_j)
    WHERE feed_n3 > {M} AND known_n7 <= {M}""",
)
