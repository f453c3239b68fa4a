"""Distance joins in two or three dimensions, implemented as equi-joins on coarse grid bins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farfield.functions.cells import (
    CELL_AXES,
    cell_index,
    outer_cell_radius,
    outlier_class,
    packed_key,
)
from farfield.functions.frames import add_columns, aggregate
from farfield.functions.geometry import double, require_distance, squared_distance
from farfield.operators.grid import pruned_neighborhood_counts, with_cell
from farfield.operators.locations import Locations, axis_names, with_axis_columns
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import materialize_with_metrics

BIN_KEY = "_square"

# Widens a search box just enough that floating-point error cannot exclude a match.
DISTANCE_MARGIN = 1 + 1e-9


def with_bin_key(rows: DataFrame, radii: Mapping[str, float]) -> DataFrame:
    """Add each row's bin key. Along each column, the bin width is twice the search radius."""
    indexes = [
        cell_index(column, double(2 * radius)) for column, radius in radii.items()
    ]
    return add_columns(rows, **{BIN_KEY: packed_key(indexes)})


def replicate_to_bins(probes: DataFrame, radii: Mapping[str, float]) -> DataFrame:
    """Replicate each row to the bins within its search radii, prefixing its columns with ``probe_``."""
    probe_columns = [f"probe_{name}" for name in probes.columns]
    replicated = probes.toDF(*probe_columns)
    for column, radius in radii.items():
        first, last = (
            cell_index(
                f"probe_{column} {sign} {double(radius * DISTANCE_MARGIN)}",
                double(2 * radius),
            )
            for sign in "-+"
        )
        replicated = replicated.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _at_{column}"
        )
    return replicated.selectExpr(
        *probe_columns, f"{packed_key([f'_at_{c}' for c in radii])} AS {BIN_KEY}"
    )


def probe_distance_sql(dim: int = 2) -> str:
    """Return a SQL expression for the distance between a row and its joined probe."""
    axes = axis_names(dim)
    return f"sqrt({squared_distance(axes, [f'probe_{axis}' for axis in axes])})"


def join_within_distance(
    probes: DataFrame,
    rows: DataFrame,
    d: float,
    dim: int = 2,
    *,
    also: Mapping[str, int] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Join each row to the probes within ``d`` of it, and add their ``distance``.

    ``also`` maps additional columns, such as time, to their maximum difference. The cost stays
    linear if every bin holds a bounded number of probes; skewed bins of ``rows`` are salted.
    """
    also = also or {}
    radii = dict.fromkeys(axis_names(dim), require_distance(d)) | also
    candidates = join_lookup(
        with_bin_key(rows, radii),
        replicate_to_bins(probes, radii),
        [BIN_KEY],
        rows_per_key=n_rows,
    )
    conditions = [
        f"distance <= {double(d)}",
        *(f"abs({c} - probe_{c}) <= {radius}" for c, radius in also.items()),
    ]
    return add_columns(candidates, distance=probe_distance_sql(dim)).filter(
        " AND ".join(conditions)
    )


def count_matches(pairs: DataFrame, probes: DataFrame, weight: str = "1") -> DataFrame:
    """Return the distinct matched probes, with the total weight of their matches as ``n_within``."""
    keys = [f"probe_{name}" for name in probes.columns]
    return aggregate(pairs, keys, n_within=f"sum({weight})").toDF(
        *probes.columns, "n_within"
    )


def exact_outliers(
    points: DataFrame, d: float, m: int, dim: int = 2, weight: str = "1"
) -> DataFrame:
    """Return the rows with at most ``m`` points within ``d``, adding ``n_within`` and ``grid_class``.

    The grid prunes most points as inliers. The rest lie in blocks of at most ``m`` points, so they
    are sparse probes and the distance join has linear cost. ``weight`` is the number of points each
    row represents. ``coords`` is returned as one column per axis.
    """
    cell_columns = CELL_AXES[:dim]
    gridded = with_axis_columns(with_cell(points, d, dim), dim).drop("coords")
    cells, metrics = materialize_with_metrics(
        aggregate(gridded, cell_columns, n=f"sum({weight})", size="count(*)"),
        fullest="coalesce(max(size), 0)",
    )
    grid_class = outlier_class(m, outer=f"n{2 * outer_cell_radius(dim) + 1}")
    candidate_cells = pruned_neighborhood_counts(cells.drop("size"), m, dim=dim).filter(
        f"n3 <= {m}"
    )
    candidate_cells = candidate_cells.selectExpr(
        *cell_columns, f"{grid_class} AS grid_class"
    )
    rows = gridded.drop(*cell_columns)
    candidates = join_lookup(
        gridded, candidate_cells, cell_columns, rows_per_key=metrics.fullest
    )
    candidates = aggregate(candidates, [*rows.columns, "grid_class"], copies="count(*)")
    counts = count_matches(
        join_within_distance(candidates, rows, d, dim), candidates, weight
    )
    outliers = counts.filter(f"n_within <= {m}")
    return add_columns(outliers, copies="explode(sequence(1, copies))").drop("copies")


def close_location_pairs(points: DataFrame, d: float, dim: int = 2) -> DataFrame:
    """Return the ids, weights and ``distance`` of each pair of distinct locations within ``d``.

    Locations in the same bin are mostly within ``d`` of each other, so the number of candidate
    pairs exceeds the result size by at most a constant factor.
    """
    locations = Locations.of(points, dim)
    pairs = join_within_distance(
        locations.rows, locations.rows, d, dim, n_rows=locations.count
    )
    return pairs.filter("probe_point_id < point_id").selectExpr(
        "probe_point_id AS point_id_a",
        "point_id AS point_id_b",
        "probe_n AS n_a",
        "n AS n_b",
        "distance",
    )
