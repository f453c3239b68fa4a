"""Connected components of points and cells.

Components are first computed locally within each spatial patch. Only those that cross a patch
boundary form a graph that Spark has to iterate on, and that graph is far smaller.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate
from farfield.functions.geometry import squared_distance_threshold
from farfield.kernels.batches import extend, column_to_numpy
from farfield.kernels.kdtree import KdTree
from farfield.kernels.proximity import core_components, union_components
from farfield.limits import Limits
from farfield.operators.patches import (
    AXIS_COLUMNS,
    replicate_to_patches,
    map_patches,
    near_patch_boundary_sql,
)
from farfield.operators.shuffles import join_lookup, map_groups
from farfield.sources.scratch import materialize, materialize_with_metrics, store

# Cells whose indexes are within this distance share a side or a corner (8-connectivity).
ADJACENCY_DISTANCE = 1.5


def merge_connected_labels(
    df: DataFrame, edges: DataFrame, level: int = 0
) -> DataFrame:
    """Replace each row's ``label`` with the minimum label connected to it by the edges ``(a, b)``.

    A graph that fits in one task is solved locally. A larger one is first contracted by merging
    every node into the neighbor with the smallest hash. Each round shrinks the graph by a constant
    factor regardless of its diameter (Lacki, Mirrokni and Wlodarczyk, 2018).
    """
    edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edges, metrics = materialize_with_metrics(edges)
    if not metrics.n_rows:
        return df
    if Limits.of(edges.sparkSession).fits_task(metrics.n_rows, 2):
        roots = map_groups(
            edges, [], _solve_components_locally, "label BIGINT, root BIGINT"
        )
    else:
        roots = _contract_graph(edges, level)
    joined = join_lookup(df, roots, ["label"], "left", lookup_rows=2 * metrics.n_rows)
    return add_columns(joined, label="coalesce(root, label)").drop("root")


def _solve_components_locally(edges: pa.RecordBatch, _):
    labels, endpoints = np.unique(
        [column_to_numpy(edges, "a"), column_to_numpy(edges, "b")], return_inverse=True
    )
    root_indexes = union_components(np.arange(len(labels)), *endpoints.reshape(2, -1))
    yield pa.record_batch({"label": labels, "root": labels[root_indexes]})


def _contract_graph(edges: DataFrame, level: int) -> DataFrame:
    adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbor)")
    leader_expr = f"min_by(neighbor, xxhash64(neighbor, {level}))"
    leaders = materialize(aggregate(adjacency, ["node"], label=leader_expr))
    for endpoint in "ab":
        joined = join_lookup(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = store(add_columns(joined, **{endpoint: "label"}).drop("label"))
    merged = store(merge_connected_labels(leaders, edges, level + 1))
    roots = aggregate(merged, ["label"], root="min(node)")
    return join_lookup(merged, roots, ["label"]).selectExpr("node AS label", "root")


def patch_components(
    df: DataFrame, n_rows: int, d: float, m: int | None = None
) -> DataFrame:
    """Connect core rows within ``d`` of each other in each patch. ``df`` must have bounded density.

    Without ``m``, every row is core. Otherwise, a row is core if the sum of the weights ``n`` within
    ``d`` plus its own ``support`` exceeds ``m``. The result has one row per input row and adjacent
    component, with a ``core`` flag and the component's minimum ``point_id`` as ``label``. Core rows
    near a patch boundary also appear with ``home`` false and their label in the neighboring patch.
    """
    columns = df.columns
    squared_threshold = squared_distance_threshold(d)

    def label_patch(batch, coords):
        is_core = np.ones(len(batch), dtype=bool)
        if m is not None:
            neighbor_weights = KdTree(
                coords, column_to_numpy(batch, "n")
            ).weight_within(coords, squared_threshold)
            is_core = neighbor_weights + column_to_numpy(batch, "support") > m
        row_indexes, root_indexes = core_components(coords, is_core, squared_threshold)
        labeled = extend(
            batch.select([*columns, "home"]).take(row_indexes),
            core=is_core[row_indexes],
            label=column_to_numpy(batch, "point_id")[root_indexes],
        )
        return labeled.filter((is_core | column_to_numpy(batch, "home"))[row_indexes])

    # Replicate two hops: classifying a home row's neighbors as core requires all of their neighbors.
    schema = f"{df.schema.toDDL()}, home BOOLEAN, core BOOLEAN, label BIGINT"
    return materialize(
        map_patches(replicate_to_patches(df, d, hops=2), d, n_rows, label_patch, schema)
    )


def patch_boundary_edges(labeled: DataFrame, d: float) -> DataFrame:
    """Return edges between the labels assigned to the same core row in neighboring patches."""
    boundary_rows = labeled.filter(f"core AND ({near_patch_boundary_sql(d, hops=1)})")
    return boundary_rows.selectExpr(
        "label AS a", "min(label) OVER (PARTITION BY point_id) AS b"
    )


def label_cell_regions(cells: DataFrame, n_cells: int) -> DataFrame:
    """Add ``label``, the minimum ``point_id`` in each cell's connected region of adjacent cells.

    Every cell must have a unique ``point_id``.
    """
    cell_points = add_columns(cells, x0="DOUBLE(cell_i)", x1="DOUBLE(cell_j)")
    labeled = patch_components(cell_points, n_cells, ADJACENCY_DISTANCE)
    regions = merge_connected_labels(
        labeled.filter("home"), patch_boundary_edges(labeled, ADJACENCY_DISTANCE)
    )
    return regions.drop(*AXIS_COLUMNS, "home", "core")
