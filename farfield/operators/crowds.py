"""Separate out dense grid cells so that the remaining locations have bounded density.

All points in a 2x2 block of cells are within D of each other, so points in a dense block need no
neighbor search. The histogram alone shows that each has more than M neighbors and that adjacent
dense cells belong to the same region (the ``crowd`` column). Distances are computed only at region
boundaries, by a range-count join that distributes a region of any size across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from farfield.functions.cells import CELL_COLUMNS_2D, outer_cell_radius
from farfield.functions.frames import add_columns, aggregate
from farfield.functions.geometry import double
from farfield.operators.components import label_cell_regions
from farfield.operators.grid import block_aggregate, prefilter_near_cells, with_cell
from farfield.operators.locations import Locations
from farfield.operators.neighbors import count_within
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import materialize, materialize_with_metrics

# A cell is dense if the number of distinct locations in its 2x2 block exceeds both this and M.
DENSE_CELL_THRESHOLD = 32

LOCATION_COLUMNS = ["point_id", "n", "x0", "x1"]


@dataclass(frozen=True)
class DensitySplit:
    """2D locations, split by whether their cell is dense.

    ``sparse``: locations outside dense cells; ``support`` is the dense-cell weight within D.
    ``members``: locations in dense cells; ``crowd`` is the minimum id in their dense region.
    ``contacts``: ``point_id, near_crowd`` wherever a location is within D of a dense region other
    than its own, ``n_contacts`` rows in total.
    """

    sparse: DataFrame
    members: DataFrame
    contacts: DataFrame
    n_contacts: int

    @classmethod
    def of(cls, locations: Locations, d: float, m: int) -> DensitySplit:
        binned = with_cell(add_columns(locations.rows, coords="array(x0, x1)"), d).drop(
            "coords"
        )
        cells = aggregate(
            binned, CELL_COLUMNS_2D, size="count(*)", point_id="min(point_id)"
        )
        block_count_expr = (
            "sum(size) OVER (PARTITION BY shiftright(cell_i, 1), shiftright(cell_j, 1))"
        )
        cells = add_columns(
            cells, crowded=f"{block_count_expr} > {max(DENSE_CELL_THRESHOLD, m)}"
        )
        cells, metrics = materialize_with_metrics(
            cells, n_crowded="count_if(crowded)", fullest="max(size)"
        )
        dense_cells = cells.filter("crowded").select(*CELL_COLUMNS_2D, "point_id")
        if metrics.n_crowded > 1:
            dense_cells = materialize(
                label_cell_regions(dense_cells, metrics.n_crowded).selectExpr(
                    *CELL_COLUMNS_2D, "label AS crowd"
                )
            )
        else:
            dense_cells = dense_cells.selectExpr(*CELL_COLUMNS_2D, "point_id AS crowd")
        labeled = join_lookup(
            binned,
            dense_cells,
            CELL_COLUMNS_2D,
            "left",
            lookup_rows=metrics.n_crowded,
            rows_per_key=metrics.fullest,
        )
        members = labeled.filter("crowd IS NOT NULL")
        nearby_cells = prefilter_near_cells(
            cells.select(*CELL_COLUMNS_2D), dense_cells, metrics.n_crowded, blocks=1
        )
        boundary_cells, boundary_metrics = materialize_with_metrics(
            _find_boundary_cells(nearby_cells, dense_cells, d)
        )
        boundary_locations = join_lookup(
            binned,
            boundary_cells,
            CELL_COLUMNS_2D,
            lookup_rows=boundary_metrics.n_rows,
            rows_per_key=metrics.fullest,
        )
        contacts, n_contacts = _neighbor_cell_weights(boundary_locations, members, d)

        support = aggregate(contacts, ["point_id"], support="sum(n_within)")
        sparse = join_lookup(
            labeled.filter("crowd IS NULL"),
            support,
            ["point_id"],
            "left",
            lookup_rows=n_contacts,
            rows_per_key=1,
        )
        return cls(
            sparse.selectExpr(*LOCATION_COLUMNS, "coalesce(support, 0) AS support"),
            members.selectExpr(*LOCATION_COLUMNS, "crowd"),
            contacts.selectExpr("point_id", "near_crowd"),
            n_contacts,
        )

    def with_contacts(self, df: DataFrame) -> DataFrame:
        """Join each location to every ``near_crowd`` within D. ``df`` must have one row per location."""
        return join_lookup(
            df, self.contacts, ["point_id"], lookup_rows=self.n_contacts, rows_per_key=1
        )


def _cell_layer(d: float, prefix: str = "") -> str:
    """Return SQL for a third coordinate that separates the cells of any 7x7 block by more than ``d``."""
    width = 2 * outer_cell_radius() + 1
    return f"(pmod({prefix}cell_i, {width}) * {width} + pmod({prefix}cell_j, {width})) * {double(2 * d)}"


def _find_boundary_cells(
    cells: DataFrame, dense_cells: DataFrame, d: float
) -> DataFrame:
    """Pair each cell with the layer ``x2`` and ``near_crowd`` of other regions' dense cells in its block."""
    collect_expr = f"collect_list(struct({_cell_layer(d, 'other_')} AS x2, other_crowd AS near_crowd))"
    aggregates = {
        "near": f"{collect_expr} FILTER (WHERE crowd IS DISTINCT FROM other_crowd)"
    }
    labeled = cells.join(dense_cells, list(CELL_COLUMNS_2D), "left")
    return block_aggregate(
        labeled, dense_cells, outer_cell_radius(), aggregates
    ).selectExpr(*CELL_COLUMNS_2D, "inline(near)")


def _neighbor_cell_weights(
    boundary_locations: DataFrame, members: DataFrame, d: float
) -> tuple[DataFrame, int]:
    """Compute the weight within ``d`` for each location and nearby cell of another dense region.

    ``boundary_locations`` has one copy of the location in each such cell's layer, so each copy
    matches only that cell's points.
    """
    queries = Locations.store(
        boundary_locations.select(*LOCATION_COLUMNS, "x2", "near_crowd"), dim=3
    )
    if not queries.count:
        return add_columns(queries.rows, n_within="0L").filter("false"), 0
    layered_members = Locations.store(
        members.selectExpr(*LOCATION_COLUMNS, f"{_cell_layer(d)} AS x2"), dim=3
    )
    counts = count_within(layered_members, queries, d)
    contacts, metrics = materialize_with_metrics(counts.filter("n_within > 0"))
    return contacts, metrics.n_rows
