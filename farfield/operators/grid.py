"""Outlier detection on a sparse grid: cell counts, neighborhood counts and outlier totals.

A point is an outlier if at most M points, itself included, lie within distance D. Per-cell counts
give lower and upper bounds on that number without computing any distances. This module uses only
built-in Spark operators. Points are aggregated per cell before the first shuffle, so the cost of
later stages depends on the number of occupied cells, regardless of how many points they contain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.cells import (
    CELL_COLUMNS_2D,
    CELL_AXES,
    MAX_CELL_INDEX,
    cell_index,
    cell_side,
    is_definite_outlier,
    is_uncertain,
    outer_cell_radius,
    outlier_class,
    packed_key,
)
from farfield.functions.frames import add_columns, aggregate
from farfield.functions.geometry import (
    MAX_MAGNITUDE,
    coordinate_exprs,
    double,
    is_valid_point,
    require_distance,
)
from farfield.limits import Limits
from farfield.operators.shuffles import join_lookup

# These columns hold a cell index as a double when it overflows BIGINT, and 0 otherwise.
OVERFLOW_COLUMNS = ("remote_i", "remote_j")


def with_cell(points: DataFrame, d: float | str, dim: int = 2) -> DataFrame:
    """Add each point's grid cell, computed from its first ``dim`` coordinates.

    ``d`` is the neighborhood distance, or a SQL expression that evaluates to it for each row.
    """
    side = cell_side(d, dim)
    indexes = {
        axis: cell_index(value, side)
        for axis, value in zip(CELL_AXES, coordinate_exprs(dim))
    }
    return add_columns(points, **indexes)


def cell_counts(
    points: DataFrame, d: float | str, by: Sequence[str] = (), dim: int = 2
) -> DataFrame:
    """Return the point count ``n`` for each group and occupied cell."""
    return aggregate(with_cell(points, d, dim), [*by, *CELL_AXES[:dim]], n="count(*)")


def unbounded_cell_counts(
    points: DataFrame, d: float | str, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`cell_counts` in 2D, but supports distances so small that indexes may overflow.

    Consecutive doubles of that magnitude are over a thousand cells apart, so a cell has no other
    neighbors along such an axis. The ``OVERFLOW_COLUMNS`` therefore act as extra grouping keys.
    """
    if not isinstance(d, str) and 3 * MAX_MAGNITUDE < MAX_CELL_INDEX * require_distance(
        d
    ):
        return cell_counts(points, d, by)
    overflow_exprs, safe_coords = {}, []
    for name, value in zip(OVERFLOW_COLUMNS, coordinate_exprs(2)):
        index = f"{value} / {cell_side(d)}"
        overflows = (
            f"abs({index}) >= {double(MAX_CELL_INDEX)} AND abs({index}) < DOUBLE('inf')"
        )
        overflow_exprs[name] = f"coalesce(IF({overflows}, {index}, NULL), 0D)"
        safe_coords.append(f"IF({overflows}, 0D, {value})")
    return cell_counts(
        add_columns(
            points, **overflow_exprs, coords=f"array({', '.join(safe_coords)})"
        ),
        d,
        [*by, *OVERFLOW_COLUMNS],
    )


def _tile_bits(cell_radius: int, dim: int) -> int:
    """Return log2 of the tile width in cells. Wider tiles mean less replication but more cells to scan."""
    return 4 if dim == 2 else 2 if cell_radius == 1 else 3


def _with_tile_key(
    df: DataFrame, cell_radius: int, by: Sequence[str], dim: int
) -> DataFrame:
    indexes = [
        f"shiftright({axis}, {_tile_bits(cell_radius, dim)})"
        for axis in CELL_AXES[:dim]
    ]
    return df.selectExpr("*", f"{packed_key(indexes, by)} AS _tile")


def _replicate_to_neighbor_tiles(
    df: DataFrame, cell_radius: int, by: Sequence[str], dim: int
) -> DataFrame:
    replicated = df
    indexes = [f"_tile_{axis}" for axis in CELL_AXES[:dim]]
    for axis, index in zip(CELL_AXES, indexes):
        first, last = (
            f"shiftright({axis} {sign} {cell_radius}, {_tile_bits(cell_radius, dim)})"
            for sign in "-+"
        )
        replicated = replicated.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS {index}"
        )
    return replicated.selectExpr(*df.columns, f"{packed_key(indexes, by)} AS _tile")


def prefilter_near_cells(
    df: DataFrame, cells: DataFrame, n_cells: int, blocks: int, by: Sequence[str] = ()
) -> DataFrame:
    """Drop most rows that are more than ``blocks`` outer blocks away from all ``cells``.

    Uses a broadcast semi join, so a small update scans the stored data without shuffling it. If
    there are too many cells to broadcast, no rows are dropped.
    """
    cell_radius = blocks * outer_cell_radius()
    tiles_per_cell = (2 * cell_radius // 2 ** _tile_bits(cell_radius, 2) + 2) ** 2
    if tiles_per_cell * n_cells > Limits.of(df.sparkSession).broadcast_values:
        return df
    tiles = _replicate_to_neighbor_tiles(
        cells.select(*by, *CELL_COLUMNS_2D), cell_radius, by, dim=2
    )
    tile_keys = F.broadcast(tiles.select("_tile"))
    return (
        _with_tile_key(df, cell_radius, by, dim=2)
        .join(tile_keys, "_tile", "left_semi")
        .drop("_tile")
    )


def block_aggregate(
    cells: DataFrame,
    neighbors: DataFrame,
    cell_radius: int,
    aggregates: dict[str, str],
    *,
    by: Sequence[str] = (),
    dim: int = 2,
    how: str = "inner",
    only: str | None = None,
) -> DataFrame:
    """For each distinct row of ``cells``, add aggregates over the ``neighbors`` within ``cell_radius``.

    Aggregate expressions can reference the neighbor's columns as ``other_NAME`` and its Chebyshev
    distance in cells as ``steps``. Neighbors are replicated to the few tiles in range (1.9 on
    average in 2D) instead of to all 49 cells of their block. A tile has a fixed number of cells, so
    there are no hot join keys, and the aggregation reuses the partitioning of the join. Cells that
    fail the ``only`` predicate stay in the output but match no neighbors.
    """
    axes = CELL_AXES[:dim]
    left = _with_tile_key(cells, cell_radius, by, dim)
    if only:
        left = add_columns(left, _tile=f"IF({only}, _tile, ~_tile)")
        how = "left"
    right = _replicate_to_neighbor_tiles(neighbors, cell_radius, by, dim)
    right = right.toDF(*(f"other_{name.lstrip('_')}" for name in right.columns))

    steps = f"greatest({', '.join(f'abs({axis} - other_{axis})' for axis in axes)})"
    # Avoid the null-safe equality operator, which would become a second, slower join key.
    same_group = [
        f"coalesce({g} = other_{g}, {g} IS NULL AND other_{g} IS NULL)" for g in by
    ]
    condition = " AND ".join(
        ["_tile = other_tile", f"{steps} <= {cell_radius}", *same_group]
    )
    pairs = left.join(right.hint("merge"), F.expr(condition), how).selectExpr(
        "*", f"{steps} AS steps"
    )
    return aggregate(pairs, ["_tile", *cells.columns], **aggregates).drop("_tile")


def neighborhood_counts(
    cells: DataFrame,
    by: Sequence[str] = (),
    dim: int = 2,
    *,
    counts: Sequence[str] = ("n",),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``n3`` and ``n7``, the point counts of the 3x3 and 7x7 blocks around each cell.

    In 3D the outer count is ``n9``. ``counts`` lists the columns to sum instead of ``n``. If
    ``among`` is given, points are counted from that histogram instead of from ``cells``.
    """
    cell_radius = outer_cell_radius(dim)
    sums = {}
    for name in counts:
        sums[f"{name}3"] = f"sum(IF(steps <= 1, other_{name}, 0))"
        sums[f"{name}{2 * cell_radius + 1}"] = f"coalesce(sum(other_{name}), 0)"
    neighbors, how = (cells, "inner") if among is None else (among, "left")
    neighbors = neighbors.selectExpr(*by, *CELL_AXES[:dim], *counts)
    return block_aggregate(cells, neighbors, cell_radius, sums, by=by, dim=dim, how=how)


def pruned_neighborhood_counts(
    cells: DataFrame, m: int | str, by: Sequence[str] = (), dim: int = 2
) -> DataFrame:
    """Like :func:`neighborhood_counts`, but counting may stop early once ``n3`` exceeds ``m``.

    This is sufficient for outlier classes and totals, and skips most of the work in dense areas.
    """
    cell_radius = outer_cell_radius(dim)
    neighbors = cells.select(*by, *CELL_AXES[:dim], "n")
    inner_agg = {"n3": "coalesce(sum(IF(steps <= 1, other_n, NULL)), n)"}
    outer_agg = {
        f"n{2 * cell_radius + 1}": f"coalesce(sum(other_n), {'n' if dim == 2 else 'n3'})"
    }
    if dim == 2:
        return block_aggregate(
            cells,
            neighbors,
            cell_radius,
            inner_agg | outer_agg,
            by=by,
            only=f"n <= {m}",
        )
    # In 3D the outer block has 27 times as many cells as the inner one, so two passes are cheaper.
    inner_counts = block_aggregate(
        cells, neighbors, 1, inner_agg, by=by, dim=dim, only=f"n <= {m}"
    )
    return block_aggregate(
        inner_counts,
        neighbors,
        cell_radius,
        outer_agg,
        by=by,
        dim=dim,
        only=f"n3 <= {m}",
    )


def definite_outlier_cells(neighborhoods: DataFrame, m: int) -> DataFrame:
    """Return the cells whose points are all guaranteed to be outliers."""
    return neighborhoods.filter(is_definite_outlier(m))


def uncertain_cells(neighborhoods: DataFrame, m: int) -> DataFrame:
    """Return the cells whose points cannot be classified from grid counts alone."""
    return neighborhoods.filter(is_uncertain(m))


def outlier_totals(
    neighborhoods: DataFrame, m: int | str, by: Sequence[str] = (), dim: int = 2
) -> DataFrame:
    """Return ``n_points, n_cells, sure_outliers, uncertain_points``; the last two are point counts."""
    outer_column = f"n{2 * outer_cell_radius(dim) + 1}"
    return aggregate(
        neighborhoods,
        by,
        n_points="coalesce(sum(n), 0)",
        n_cells="count(*)",
        sure_outliers=f"coalesce(sum(n) FILTER (WHERE {is_definite_outlier(m, outer_column)}), 0)",
        uncertain_points=f"coalesce(sum(n) FILTER (WHERE {is_uncertain(m, outer=outer_column)}), 0)",
    )


def histogram_totals(
    cells: DataFrame, m: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`outlier_totals` for a 2D histogram, which may include ``OVERFLOW_COLUMNS``."""
    group_keys = [*by, *(name for name in OVERFLOW_COLUMNS if name in cells.columns)]
    return outlier_totals(pruned_neighborhood_counts(cells, m, group_keys), m, by)


def outlier_totals_delta(
    cells: DataFrame, added: DataFrame, m: int, by: Sequence[str]
) -> DataFrame:
    """Compute the change in ``n_points`` and the two outlier totals caused by the ``added`` counts.

    ``cells`` must hold the updated counts for at least two outer blocks around the added cells.
    Cells more than one block away contribute no change, even if their own block is incomplete.
    """
    keys = [*by, *CELL_COLUMNS_2D]
    partial_counts = cells.selectExpr(*keys, "n", "n AS old").union(
        added.selectExpr(*keys, "0L", "-n")
    )
    old_and_new_counts = aggregate(partial_counts, keys, n="sum(n)", old="sum(old)")
    definite = is_definite_outlier(m)
    was_definite = is_definite_outlier(m, "old7")
    uncertain = is_uncertain(m)
    was_uncertain = is_uncertain(m, "old3", "old7")
    return aggregate(
        neighborhood_counts(old_and_new_counts, by, counts=["n", "old"]),
        by,
        n_points="sum(n - old)",
        sure_outliers=f"sum(IF({definite}, n, 0) - IF({was_definite}, old, 0))",
        uncertain_points=f"sum(IF({uncertain}, n, 0) - IF({was_uncertain}, old, 0))",
    )


def approx_outliers(
    points: DataFrame, d: float | str, m: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute grid-based outlier totals over the first two coordinates, as a single lazy plan.

    For 2D points, the true number of outliers lies between ``sure_outliers`` and that value plus
    ``uncertain_points``. In higher dimensions only the lower bound holds.
    """
    return histogram_totals(unbounded_cell_counts(points, d, by), m, by)


def classify_points(points: DataFrame, d: float, m: int) -> DataFrame:
    """Add each point's cell, its ``n3`` and ``n7``, and its ``outlier_class``."""
    binned = with_cell(points, d)
    neighborhoods = neighborhood_counts(cell_counts(points, d)).drop("n")
    return add_columns(
        join_lookup(binned, neighborhoods, CELL_COLUMNS_2D),
        outlier_class=outlier_class(m),
    )


def label_rows(df: DataFrame, d: float, m: int) -> DataFrame:
    """Like :func:`classify_points` for unvalidated rows; rows that fail validation are labeled 'invalid'."""
    invalid = add_columns(
        df.filter(f"NOT {is_valid_point(2)}"), outlier_class="'invalid'"
    )
    classified = classify_points(df.filter(is_valid_point(2)), d, m)
    return classified.unionByName(invalid, allowMissingColumns=True)
