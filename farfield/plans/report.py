"""The radius-calibrated outlier report.

Tuning the neighborhood distance D manually requires prior knowledge of the data. The report clusters
the points first and uses the clustering radius as D, so the threshold adapts to the scale of the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.frames import add_columns, aggregate, create_local_df
from farfield.functions.geometry import double
from farfield.operators.assignment import clustering_radius
from farfield.operators.grid import approx_outliers
from farfield.operators.kcenter import fit_centers
from farfield.operators.shuffles import join_groups, join_lookup
from farfield.operators.traversal import farthest_first
from farfield.sources.scratch import materialize_with_metrics
from farfield.sources.stored import CommitLog, literal_path

TOTAL_COLUMNS = ["sure_outliers", "uncertain_points"]

# A per-set distance below this threshold is treated as a configuration error.
MIN_PER_SET_DISTANCE = 1e-6


def build_report_row(
    spark: SparkSession,
    totals: DataFrame | None,
    m: int,
    k: int,
    l: int,
    n_points: int,
    radius: float,
    counts: Sequence[str] = TOTAL_COLUMNS,
) -> DataFrame:
    """Build a row of ``m, k, l, n_points, radius`` and the ``counts`` columns (null without ``totals``)."""
    if totals is None:
        totals = create_local_df(
            spark,
            [[None] * len(counts)],
            ", ".join(f"{name} BIGINT" for name in counts),
        )
    param_exprs = (
        f"INT({value}) AS {name}" for name, value in (("m", m), ("k", k), ("l", l))
    )
    return totals.selectExpr(
        *param_exprs, f"{n_points}L AS n_points", f"{double(radius)} AS radius", *counts
    )


def outlier_report(
    points: DataFrame,
    m: int,
    k: int,
    l: int,
    seed: int | None = None,
    *,
    dim: int = 2,
    counts: Sequence[str] = TOTAL_COLUMNS,
) -> DataFrame:
    """Return one row with the point count, ``centers`` and outlier totals at the clustering radius.

    ``counts`` may also include ``n_cells``. The grid requires a positive radius; otherwise the counts
    are null. The input is scanned four times, so materialize it first if it is expensive to compute.
    """
    centers = fit_centers(points, k, l, seed=seed, dim=dim)
    n_points, radius = clustering_radius(
        points, centers, "center_rank", dim=dim
    ).collect()[0]
    totals = approx_outliers(points, radius, m) if radius else None
    center_coords = centers.selectExpr(
        "sort_array(collect_list(struct(center_rank, coords))).coords"
    )
    report = build_report_row(
        points.sparkSession, totals, m, k, l, n_points, radius, counts
    )
    return report.withColumn("centers", center_coords.scalar())


def outlier_reports(
    points: DataFrame, m: int, k: int, l: int, by: Sequence[str]
) -> DataFrame:
    """Compute ``n_points, radius`` and outlier totals independently for each group of 2D points."""
    points = points.selectExpr("point_id", "coords", *by)
    if l == 1:
        radii = aggregate(farthest_first(points, k, by), by, radius="min(radius)")
    else:
        radii = clustering_radius(
            points, fit_centers(points, k, l, by), "center_rank", by
        )
    radii, metrics = materialize_with_metrics(radii.select(*by, "radius"))
    points_with_radius = join_groups(points, radii, by, lookup_rows=metrics.n_rows)
    totals = _totals_for_valid_groups(
        points_with_radius, "radius", m, [*by, "radius"], "radius > 0"
    )
    return totals.selectExpr(*by, "n_points", "radius", *TOTAL_COLUMNS)


def outlier_totals_per_set(
    points: DataFrame, settings: DataFrame, join_key: str
) -> DataFrame:
    """Compute ``n_points`` and outlier totals for each set in ``settings``, using its ``d`` and ``m``."""
    is_valid = (
        f"m IS NOT NULL AND d >= {double(MIN_PER_SET_DISTANCE)} AND d < double('inf')"
    )
    settings, metrics = materialize_with_metrics(
        settings.selectExpr(join_key, f"IF({is_valid}, d, 0D) AS d", "m")
    )
    points_with_settings = join_lookup(
        points, settings, [join_key], lookup_rows=metrics.n_rows
    )
    totals = _totals_for_valid_groups(
        points_with_settings, "d", "m", [join_key, "d", "m"], "d > 0"
    )
    set_totals = settings.join(totals.drop("d", "m"), join_key, "left")
    total_exprs = (
        f"IF(d > 0, coalesce({name}, 0), NULL) AS {name}" for name in TOTAL_COLUMNS
    )
    return set_totals.selectExpr(
        join_key, "coalesce(n_points, 0) AS n_points", *total_exprs
    )


def _totals_for_valid_groups(
    points: DataFrame, d: str, m: int | str, by: Sequence[str], is_valid: str
) -> DataFrame:
    """Compute outlier totals per group; invalid groups are counted on a placeholder grid, with null totals."""
    totals = approx_outliers(points, f"IF({is_valid}, {d}, 1e12)", m, by)
    return add_columns(
        totals, **{name: f"IF({is_valid}, {name}, NULL)" for name in TOTAL_COLUMNS}
    )


def write_report(
    report: DataFrame, path: str, format: str = "parquet", run: str | None = None
) -> DataFrame:
    """Append a report to the report table at ``path`` and return the stored rows.

    The write is idempotent when a ``run`` name is given.
    """
    commits = CommitLog(report.sparkSession, path)
    run = run or uuid.uuid4().hex
    folder = commits.find(run)
    if folder is None:
        with commits.writing(run) as folder:
            report.write.format(format).save(folder)
    return (
        report.sparkSession.read.schema(report.schema)
        .format(format)
        .load(literal_path(folder))
    )


def read_reports(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read all committed reports from the report table at ``path``."""
    folders = [literal_path(folder) for folder in CommitLog(spark, path).folders()]
    return spark.read.option("mergeSchema", "true").format(format).load(folders)
