"""Refine the positions of existing centers. The refined centers need not be input points."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.frames import aggregate
from farfield.functions.geometry import coordinate_exprs, double, squared_distance
from farfield.kernels.batches import coords_from_list_array
from farfield.operators.assignment import assign_nearest_center
from farfield.operators.kcenter import materialize_centers
from farfield.operators.locations import with_axis_columns
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import materialize, materialize_with_metrics

# A cluster's bounding polygon with this many sides extends beyond its minimum enclosing circle
# by a factor of at most 1 / cos(pi / POLYGON_SIDES), which is under 1.005.
POLYGON_SIDES = 32

# After t steps toward the farthest vertex, the radius is within a factor of about 1 + 1 / t of the
# polygon's minimum enclosing radius. Iteration stops once the lower bound confirms this tolerance.
CIRCLE_TOLERANCE = 1.004


def move_to_means(points: DataFrame, centers: DataFrame, dim: int = 2) -> DataFrame:
    """Return each cluster's ``center_id``, mean ``coords`` and ``n_points``. Empty ones keep their center."""
    members = assign_nearest_center(points.selectExpr("coords"), centers, dim=dim)
    rows = members.selectExpr("center_id", "coords", "true AS member").union(
        centers.selectExpr("center_id", "coords", "false")
    )
    mean_exprs = (
        f"coalesce(avg({expr}) FILTER (WHERE member), max({expr}))"
        for expr in coordinate_exprs(dim)
    )
    return aggregate(
        rows,
        ["center_id"],
        coords=f"array({', '.join(mean_exprs)})",
        n_points="count_if(member)",
    )


def refine_by_means(
    points: DataFrame, centers: DataFrame, steps: int, dim: int = 2
) -> DataFrame:
    """Run ``steps`` iterations of Lloyd's algorithm, moving each center to the mean of its points.

    Returns ``center_id``, the final ``coords`` and the ``n_points`` assigned to each final center.
    """
    n_values = centers.count() * (dim + 1)
    for _ in range(steps):
        centers = materialize_centers(
            move_to_means(points, centers, dim).drop("n_points"), n_values
        )
    return centers.join(move_to_means(points, centers, dim).drop("coords"), "center_id")


def enclosing_circles(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute an enclosing circle for each planar cluster, within 1% of the minimum radius.

    Returns ``center_id, n_points, radius_before, x, y, radius_after``. Each cluster is summarized by
    its extent in a fixed set of directions, a plain aggregation that scales to any number of points.
    """
    assigned = with_axis_columns(
        assign_nearest_center(points.selectExpr("coords"), centers), 2
    )
    assigned = materialize(assigned.selectExpr("center_id", "x0", "x1", "distance"))
    angles = 2 * math.pi * np.arange(POLYGON_SIDES) / POLYGON_SIDES
    extent_exprs = (
        f"max(x0 * {double(math.cos(a))} + x1 * {double(math.sin(a))})" for a in angles
    )
    polygons = aggregate(
        assigned,
        ["center_id"],
        extents=f"array({', '.join(extent_exprs)})",
        low="array(min(x0), min(x1))",
        high="array(max(x0), max(x1))",
    )
    circle_center = F.arrow_udf(_enclosing_circle_centers, "x0 DOUBLE, x1 DOUBLE")(
        "extents"
    )
    # Clamping to the bounding box never increases the radius, and is exact for a single-location cluster.
    clamped_exprs = (
        f"greatest(low[{a}], least(high[{a}], middle.x{a})) AS new{a}" for a in range(2)
    )
    new_centers, metrics = materialize_with_metrics(
        polygons.withColumn("middle", circle_center).selectExpr(
            "center_id", *clamped_exprs
        )
    )
    cluster_stats = aggregate(
        join_lookup(assigned, new_centers, ["center_id"], lookup_rows=metrics.n_rows),
        ["center_id", "new0", "new1"],
        n_points="count(*)",
        radius_before="max(distance)",
        radius=f"sqrt(max({squared_distance(['x0', 'x1'], ['new0', 'new1'])}))",
    )
    return cluster_stats.join(centers, "center_id").selectExpr(
        "center_id",
        "n_points",
        "radius_before",
        "IF(radius <= radius_before, new0, coords[0]) AS x",
        "IF(radius <= radius_before, new1, coords[1]) AS y",
        "least(radius, radius_before) AS radius_after",
    )


def _enclosing_circle_centers(extents: pa.Array) -> pa.Array:
    """Approximate the center of each polygon's minimum enclosing circle (Badoiu and Clarkson, 2003)."""
    support = coords_from_list_array(extents, POLYGON_SIDES).T
    angle_step = 2 * math.pi / POLYGON_SIDES
    tangential = (
        np.roll(support, -1, axis=1) - support * math.cos(angle_step)
    ) / math.sin(angle_step)
    vertices = (support + 1j * tangential) * np.exp(
        1j * angle_step * np.arange(POLYGON_SIDES)
    )
    origin = vertices[:, 0].copy()
    vertices -= origin[:, None]

    # The center is the mean of the selected vertices; their variance is a lower bound on the squared radius.
    center = np.zeros(len(origin), dtype=complex)
    second_moment = np.zeros(len(origin))
    active, n_selected = np.arange(len(origin)), 1
    while len(active):
        distances = np.abs(vertices[active] - center[active, None])
        variance = second_moment[active] - np.abs(center[active]) ** 2
        unconverged = distances.max(axis=1) ** 2 > CIRCLE_TOLERANCE**2 * variance
        active = active[unconverged]
        n_selected = n_selected + 1
        farthest = vertices[active, distances.argmax(axis=1)[unconverged]]
        center[active] += (farthest - center[active]) / n_selected
        second_moment[active] += (
            np.abs(farthest) ** 2 - second_moment[active]
        ) / n_selected
    center += origin
    return pa.StructArray.from_arrays(
        [center.real.copy(), center.imag.copy()], ["x0", "x1"]
    )
