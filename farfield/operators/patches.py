"""Partition the plane into square patches, each processed with a halo of rows from its neighbors.

A patch has a fixed area, so its row count is bounded whenever the row density is bounded. Callers
must ensure this first, either by excluding dense cells or by operating on cells instead of points.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farfield.functions.cells import cell_index
from farfield.functions.frames import add_columns
from farfield.functions.geometry import double
from farfield.kernels.batches import coords_from_columns, group_ids_from_offsets
from farfield.limits import Limits
from farfield.operators.range_join import DISTANCE_MARGIN
from farfield.operators.shuffles import map_groups

PATCH_COLUMNS = ["patch_i", "patch_j"]
AXIS_COLUMNS = ["x0", "x1"]

# Patch width, in multiples of the neighborhood distance. It grows only for a very wide halo. With
# dense cells excluded, a patch has at most 150,000 locations, not counting its halo.
PATCH_SPAN = 48
MIN_HALOS_PER_PATCH = 3

# A row is replicated to at most four patches, even near a corner.
MAX_REPLICATION = 4


def _side_and_halo_sql(d: float, hops: int) -> tuple[str, str]:
    return double(max(PATCH_SPAN, MIN_HALOS_PER_PATCH * hops) * d), double(
        hops * d * DISTANCE_MARGIN
    )


def replicate_to_patches(rows: DataFrame, d: float, hops: int) -> DataFrame:
    """Replicate each row to the patches within ``hops * d``; ``home`` marks the patch containing it."""
    side, halo = _side_and_halo_sql(d, hops)
    for patch_col, axis in zip(PATCH_COLUMNS, AXIS_COLUMNS):
        first, last = (cell_index(f"{axis} {sign} {halo}", side) for sign in "-+")
        rows = rows.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS {patch_col}"
        )
    home_conditions = (
        f"{patch_col} = {cell_index(axis, side)}"
        for patch_col, axis in zip(PATCH_COLUMNS, AXIS_COLUMNS)
    )
    return add_columns(rows, home=" AND ".join(home_conditions))


def near_patch_boundary_sql(d: float, hops: int) -> str:
    """Return a SQL predicate for rows that :func:`replicate_to_patches` copies to multiple patches."""
    side, halo = _side_and_halo_sql(d, hops)
    return " OR ".join(
        f"{cell_index(f'{axis} - {halo}', side)} != {cell_index(f'{axis} + {halo}', side)}"
        for axis in AXIS_COLUMNS
    )


def map_patches(
    rows: DataFrame,
    d: float,
    n_rows: int,
    kernel: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run ``kernel(batch, coords)`` on batches of complete patches, each sorted by ``point_id``.

    A synthetic third coordinate offsets each patch by more than ``d`` from the others, so one
    vectorized call can process thousands of sparse patches without matching rows across them.
    """

    def apply_kernel(batch, offsets):
        patch_coord = group_ids_from_offsets(offsets) * (2.0 * PATCH_SPAN * d)
        yield kernel(
            batch, np.vstack([coords_from_columns(batch, AXIS_COLUMNS), patch_coord])
        )

    n_tasks = Limits.of(rows.sparkSession).tasks(n_rows, 3)
    return map_groups(
        rows, PATCH_COLUMNS, apply_kernel, schema, order=["point_id"], tasks=n_tasks
    )
