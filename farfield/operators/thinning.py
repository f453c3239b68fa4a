"""Thin a 2D point set to an epsilon-net: centers more than D apart that cover it within D."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from farfield.functions.cells import cell_index
from farfield.functions.frames import add_columns, aggregate
from farfield.functions.geometry import (
    double,
    squared_distance,
    squared_distance_threshold,
)
from farfield.kernels.proximity import maximal_independent_set
from farfield.operators.locations import Locations
from farfield.operators.patches import (
    PATCH_COLUMNS,
    PATCH_SPAN,
    AXIS_COLUMNS,
    map_patches,
)
from farfield.operators.range_join import join_within_distance
from farfield.sources.scratch import materialize, materialize_with_metrics

# Each pass selects at most one candidate per grid cell of side D / CANDIDATE_GRID.
CANDIDATE_GRID = 16

# Number of patch grid offsets to cycle through. Every location is outside the boundary margins
# for at least one of them.
NUM_OFFSETS = 3


def build_epsilon_net(points: DataFrame, d: float) -> DataFrame:
    """Add the id of each point's nearest center as ``keeper_id``, and the ``distance`` to it.

    In each pass, patches select centers independently, which is safe because a margin along the
    patch boundaries is excluded. Uncovered locations carry over to the next pass, which shifts the
    patch grid, so each pass processes a small fraction of the previous pass's rows.
    """
    squared_threshold = squared_distance_threshold(d)
    locations = Locations.of(points)
    uncovered_df = locations.rows.selectExpr("point_id", *AXIS_COLUMNS)
    n_uncovered = locations.count
    centers_df = uncovered_df.filter("false")

    def select_centers(batch, coords):
        return batch.select(["point_id", *AXIS_COLUMNS]).take(
            maximal_independent_set(coords, squared_threshold)
        )

    for offset_index in itertools.cycle(range(NUM_OFFSETS)):
        if not n_uncovered:
            break
        candidates_df = _candidates(
            uncovered_df, d, offset=offset_index * PATCH_SPAN * d / NUM_OFFSETS
        )
        selected_df = materialize(
            map_patches(
                candidates_df, d, n_uncovered, select_centers, centers_df.schema.toDDL()
            )
        )
        centers_df = centers_df.union(selected_df)
        covered_df = join_within_distance(
            selected_df, uncovered_df, d, n_rows=n_uncovered
        ).select("point_id")
        uncovered_df, metrics = materialize_with_metrics(
            uncovered_df.join(covered_df.hint("merge"), "point_id", "left_anti")
        )
        n_uncovered = metrics.n_rows

    sq_dist_expr = squared_distance(
        AXIS_COLUMNS, [f"probe_{axis}" for axis in AXIS_COLUMNS]
    )
    nearest_df = aggregate(
        join_within_distance(centers_df, locations.rows, d, n_rows=locations.count),
        AXIS_COLUMNS,
        keeper_id=f"min_by(probe_point_id, struct({sq_dist_expr}, probe_point_id))",
        distance="min(distance)",
    )
    return locations.hand_back(nearest_df, points)


def _candidates(uncovered_df: DataFrame, d: float, offset: float) -> DataFrame:
    """Return the candidate centers for this pass, with their patch indices."""
    patch_size = double(PATCH_SPAN * d)
    cell_size = double(d / CANDIDATE_GRID)
    columns, margin_filters = {}, []
    for patch_col, axis in zip(PATCH_COLUMNS, AXIS_COLUMNS):
        columns[patch_col] = cell_index(f"{axis} + {double(offset)}", patch_size)
        columns[f"fine_{axis}"] = cell_index(axis, cell_size)
        margin_filters.append(
            f"{patch_col} = {cell_index(f'{axis} + {double(offset - 1.01 * d)}', patch_size)}"
        )
    return aggregate(
        add_columns(uncovered_df, **columns).filter(" AND ".join(margin_filters)),
        list(columns),
        x0="min_by(x0, point_id)",
        x1="min_by(x1, point_id)",
        point_id="min(point_id)",
    )
