"""A checkpointed outlier report job that resumes after its last completed stage."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from farfield.functions.frames import collect_aggregates
from farfield.operators.assignment import clustering_radius
from farfield.operators.grid import histogram_totals, unbounded_cell_counts
from farfield.operators.kcenter import build_coreset, select_centers
from farfield.operators.traversal import require_positive
from farfield.plans.report import build_report_row, write_report
from farfield.sources.stored import CommitLog

PICK_SCHEMA = "center_rank INT, point_id BIGINT, coords ARRAY<DOUBLE>"
RADIUS_SCHEMA = "n_points BIGINT, radius DOUBLE"


def fingerprint(points: DataFrame) -> str:
    """Return a content hash of the points, independent of row order and storage location."""
    hash_stats = collect_aggregates(
        points.selectExpr("xxhash64(point_id, coords) AS row_hash"),
        n="count(*)",
        total="sum(CAST(row_hash AS DECIMAL(20, 0)))",
    )
    return hashlib.sha256(f"{hash_stats.n} {hash_stats.total}".encode()).hexdigest()[
        :24
    ]


def run_restartable_report(
    points: DataFrame,
    m: int,
    k: int,
    l: int,
    checkpoint_dir: str,
    reports_path: str,
    *,
    dim: int = 2,
) -> DataFrame:
    """Idempotently append the outlier report to the table at ``reports_path`` and return the stored row.

    The coreset, centers, radius and cell counts are committed under ``checkpoint_dir`` as they finish,
    keyed by the input fingerprint, ``k`` and ``l``. They do not depend on ``m``, so a run with a
    different threshold reuses all four.
    """
    require_positive("k", k)
    require_positive("l", l)
    spark = points.sparkSession
    points = points.selectExpr("BIGINT(point_id)", "CAST(coords AS ARRAY<DOUBLE>)")
    checkpoint_key = f"{fingerprint(points)}_k{k}_l{l}"
    checkpoints = CommitLog(spark, f"{checkpoint_dir}/{checkpoint_key}")

    coreset = checkpoints.once(
        "coreset", PICK_SCHEMA, lambda: build_coreset(points, k, l, dim=dim)
    )
    centers = checkpoints.once(
        "centers",
        PICK_SCHEMA,
        lambda: select_centers(coreset, k, dim=dim, picks_per_group=k * l),
    )
    n_points, radius = checkpoints.once(
        "radius",
        RADIUS_SCHEMA,
        lambda: clustering_radius(points, centers, "center_rank", dim=dim),
    ).collect()[0]
    totals = None
    if radius:
        cells = unbounded_cell_counts(points, radius)
        totals = histogram_totals(
            checkpoints.once("cells", cells.schema.toDDL(), lambda: cells), m
        )
    report = build_report_row(spark, totals, m, k, l, n_points, radius)
    return write_report(report, reports_path, run=f"{checkpoint_key}_m{m}")
