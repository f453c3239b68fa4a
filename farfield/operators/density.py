"""Hot spots, dense regions and density-based clusters of a 2D point set at a fixed distance D."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farfield.functions.cells import CELL_COLUMNS_2D, outer_cell_radius
from farfield.functions.frames import add_columns, aggregate, top_rows
from farfield.functions.geometry import require_distance
from farfield.operators.components import (
    label_cell_regions,
    patch_components,
    merge_connected_labels,
    patch_boundary_edges,
)
from farfield.operators.crowds import LOCATION_COLUMNS, DensitySplit
from farfield.operators.grid import block_aggregate
from farfield.operators.locations import Locations
from farfield.operators.patches import AXIS_COLUMNS
from farfield.sources.scratch import materialize_with_metrics


def find_hot_spots(neighborhoods: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` cells by ``n3`` among the local maxima of their 7x7 blocks, with ``spot_rank``."""
    outranked_expr = "(-other_n3, other_cell_i, other_cell_j) < (-n3, cell_i, cell_j)"
    ranked = block_aggregate(
        neighborhoods,
        neighborhoods,
        outer_cell_radius(),
        {"outranked": f"bool_or({outranked_expr})"},
    )
    local_maxima = ranked.filter("NOT outranked").drop("outranked")
    return top_rows(local_maxima, ["-n3", *CELL_COLUMNS_2D], top, "spot_rank")


def find_dense_regions(neighborhoods: DataFrame, m: int) -> DataFrame:
    """Return the first cell, size and bounding box of each connected region of cells with ``n3 > m``."""
    dense_cells = neighborhoods.filter(f"n3 > {m}")
    cells_with_ids, metrics = materialize_with_metrics(
        dense_cells.selectExpr(
            *CELL_COLUMNS_2D, "n", "monotonically_increasing_id() AS point_id"
        )
    )
    region_stats = aggregate(
        label_cell_regions(cells_with_ids, metrics.n_rows),
        ["label"],
        first="min(struct(cell_i, cell_j))",
        n_cells="count(*)",
        n_points="sum(n)",
        max_i="max(cell_i)",
        min_j="min(cell_j)",
        max_j="max(cell_j)",
    )
    return region_stats.selectExpr(
        "first.*", "n_cells", "n_points", "max_i", "min_j", "max_j"
    )


def density_clusters(points: DataFrame, d: float, m: int) -> DataFrame:
    """Add ``point_role`` and ``cluster_id`` using DBSCAN (Ester et al., KDD 1996).

    A 'core' point has more than ``m`` points within ``d``. Connected core points form a cluster,
    identified by its minimum core id. A 'border' point is assigned to the lowest cluster id within
    ``d`` of it, and all other points are 'noise'.
    """
    require_distance(d)
    locations = Locations.of(points)
    split = DensitySplit.of(locations, d, m)
    labeled = patch_components(split.sparse, locations.count, d, m)
    members = labeled.filter("home").selectExpr(*LOCATION_COLUMNS, "core", "label")
    members = members.union(
        split.members.selectExpr(*LOCATION_COLUMNS, "true", "crowd")
    )
    edges = patch_boundary_edges(labeled, d)
    if split.n_contacts:
        core_contacts = split.with_contacts(members.filter("core"))
        edges = edges.union(core_contacts.selectExpr("label", "near_crowd"))
        all_contacts = split.with_contacts(locations.rows)
        members = members.union(
            all_contacts.selectExpr(*LOCATION_COLUMNS, "false", "near_crowd")
        )

    roles = aggregate(
        merge_connected_labels(members, edges),
        AXIS_COLUMNS,
        core="bool_or(core)",
        cluster_id="min(label)",
    )
    role_expr = (
        "CASE WHEN core THEN 'core' WHEN NOT core THEN 'border' ELSE 'noise' END"
    )
    return add_columns(
        locations.hand_back(roles, points, "left"), point_role=role_expr
    ).drop("core")
