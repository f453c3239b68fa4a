"""K-center clustering of planar points, allowing a fixed number of outliers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.frames import (
    add_columns,
    aggregate,
    create_local_df,
    collect_aggregates,
)
from farfield.functions.geometry import double
from farfield.kernels.batches import coords_from_list_array, extend, column_to_numpy
from farfield.kernels.trimmed_cover import (
    fill_remaining_centers,
    search_cover_radius,
    separation_bound,
)
from farfield.operators.assignment import assign_nearest_center
from farfield.operators.kcenter import materialize_centers
from farfield.operators.locations import with_axis_columns
from farfield.operators.patches import AXIS_COLUMNS
from farfield.operators.shuffles import map_groups
from farfield.operators.traversal import require_positive
from farfield.sources.scratch import materialize_with_metrics

APPROXIMATION_FACTOR = 4
INITIAL_GRID_SIZE = 48

# The task that selects the centers holds the pairwise distances of all summary cells in memory.
MAX_SUMMARY_CELLS = 16_384

CENTER_SCHEMA = "center_id BIGINT, coords ARRAY<DOUBLE>"


def k_center_with_outliers(
    points: DataFrame, k: int, z: int
) -> tuple[DataFrame, float]:
    """Return up to ``k`` input points as centers, and the radius covering all but at most ``z`` points.

    Spark summarizes the points as weighted grid cells. Centers are selected from that summary, which
    also gives a lower bound on the optimal radius, and their true radius is measured on all points.
    The grid is refined until that radius is provably at most four times the optimum. The cell size
    scales with the radius, so the summary has at most ``z + O(k)`` cells.
    """
    require_positive("k", k)
    if z < 0:
        raise ValueError(f"z must not be negative, not {z!r}")
    spark = points.sparkSession
    points_with_axes = with_axis_columns(points, 2)
    extent = collect_aggregates(
        points_with_axes, extent="greatest(max(x0) - min(x0), max(x1) - min(x1))"
    ).extent
    if extent is None:
        return create_local_df(spark, [], CENTER_SCHEMA), 0.0

    cell_size = (extent or 1.0) / INITIAL_GRID_SIZE
    lower_bound = 0.0
    radius = math.inf
    centers = None
    while radius > APPROXIMATION_FACTOR * lower_bound:
        candidates = _select_summary_centers(points_with_axes, cell_size, k, z)
        candidate_radius = trimmed_radius(points, candidates, z)
        if candidate_radius < radius:
            radius = candidate_radius
            centers = candidates.drop("lower")
        lower_bound = max(lower_bound, candidates.first().lower)
        cell_size = min(cell_size / 2, radius / 6)
    return centers, radius


def trimmed_radius(points: DataFrame, centers: DataFrame, z: int) -> float:
    """Return the smallest radius around the centers that leaves at most ``z`` points uncovered."""
    farthest = (
        assign_nearest_center(points, centers).orderBy(F.desc("distance")).limit(z + 1)
    )
    return collect_aggregates(
        farthest, radius=f"IF(count(*) > {z}, min(distance), 0D)"
    ).radius


def _select_summary_centers(
    points: DataFrame, cell_size: float, k: int, z: int
) -> DataFrame:
    """Select centers from one point per cell and add a ``lower`` bound on the optimal radius."""
    cell_exprs = {
        f"cell_{axis}": f"rint({axis} / {double(cell_size)})" for axis in AXIS_COLUMNS
    }
    summary = aggregate(
        add_columns(points, **cell_exprs),
        list(cell_exprs),
        weight="DOUBLE(count(*))",
        diameter="hypot(max(x0) - min(x0), max(x1) - min(x1))",
        coords="array(min_by(x0, point_id), min_by(x1, point_id))",
        center_id="min(point_id)",
    )
    summary, metrics = materialize_with_metrics(summary)
    if metrics.n_rows > MAX_SUMMARY_CELLS:
        raise ValueError(
            f"k={k} and z={z} need a summary of {metrics.n_rows} cells, too many for one task"
        )

    def select_centers(cells, _):
        coords = coords_from_list_array(cells.column("coords"), 2)
        weight = column_to_numpy(cells, "weight")
        wide_cover, infeasible_radius = search_cover_radius(
            coords, weight, k, z, spread=3.0
        )
        tight_cover, _ = search_cover_radius(coords, weight, k, z, spread=1.0)
        _, center_idx = min(
            fill_remaining_centers(coords, weight, centers, k, z)
            for centers in (wide_cover, tight_cover)
        )
        max_diameter = column_to_numpy(cells, "diameter").max()
        lower_bound = max(
            infeasible_radius - 2 * max_diameter,
            separation_bound(coords, weight, k, z, max_diameter) / 2,
        )
        centers = cells.select(["center_id", "coords"]).take(center_idx)
        yield extend(centers, lower=np.full(len(center_idx), lower_bound))

    selected = map_groups(
        summary,
        [],
        select_centers,
        f"{CENTER_SCHEMA}, lower DOUBLE",
        order=["center_id"],
    )
    return materialize_centers(selected, 4 * k)
