from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from farfield.operators import grid
from farfield.operators.calibration import parameter_sweep
from farfield.operators.range_join import exact_outliers
from farfield.sources import tables
from tests import brute_force as brute
from tests.compare import normalize_rows
from tests.made_up import make_points_df

# This radius gives a cell width of exactly 1.
UNIT_CELL_RADIUS = 2 * math.sqrt(2)

# Includes a duplicate, negative coordinates, a point on a cell corner, and neighbors three and four cells away.
SCATTERED_POINTS = [
    (0.25, 0.25),
    (0.5, 0.5),
    (0.5, 0.5),
    (1.5, 0.5),
    (3.25, 0.5),
    (-2.5, -2.5),
    (-0.5, 7.5),
    (10.5, 10.5),
    (10.75, 10.25),
    (11, 10),
]

Z_AXIS_POINTS = [(0, 0, 0), (0, 0, 100), (0, 0, 101), (0, 0, 102)]


def test_cells_are_half_open_and_negative_coords_are_floored(spark):
    result_df = grid.with_cell(
        make_points_df(spark, [(0.0, -0.0), (-0.1, 1), (-1, 0.999)]), UNIT_CELL_RADIUS
    )
    assert normalize_rows(result_df.drop("coords")) == [
        (0, 0, 0),
        (1, -1, 1),
        (2, -1, 0),
    ]


def test_neighborhood_counts(spark):
    cells = grid.cell_counts(make_points_df(spark, SCATTERED_POINTS), UNIT_CELL_RADIUS)
    assert normalize_rows(grid.neighborhood_counts(cells)) == [
        (-3, -3, 1, 1, 4),
        (-1, 7, 1, 1, 1),
        (0, 0, 3, 4, 6),
        (1, 0, 1, 4, 5),
        (3, 0, 1, 1, 5),
        (10, 10, 2, 3, 3),
        (11, 10, 1, 3, 3),
    ]


def test_totals_at_every_threshold_boundary(spark):
    sweep_df = parameter_sweep(
        make_points_df(spark, SCATTERED_POINTS),
        [UNIT_CELL_RADIUS],
        [-1, 0, 1, 2, 3, 4, 10],
    )
    assert normalize_rows(
        sweep_df.select("m", "sure_outliers", "uncertain_points")
    ) == [
        (-1, 0, 0),
        (0, 0, 0),
        (1, 1, 2),
        (2, 1, 2),
        (3, 4, 2),
        (4, 5, 5),
        (10, 10, 0),
    ]


def test_approx_totals_bound_exact_outlier_count(spark):
    coords = np.round(np.random.default_rng(1).normal(0, 12, (600, 2)))
    exact_count = sum(
        len(neighbors) <= 6 for neighbors in brute.neighbor_lists(coords, 5.0)
    )
    totals = grid.approx_outliers(make_points_df(spark, coords), 5.0, 6).first()
    assert (totals.sure_outliers, totals.uncertain_points) == brute.grid_totals(
        coords, 5.0, 6
    )
    assert (
        0
        < totals.sure_outliers
        <= exact_count
        <= totals.sure_outliers + totals.uncertain_points
    )
    assert exact_outliers(make_points_df(spark, coords), 5.0, 6).count() == exact_count


def test_exact_outliers_count_duplicate_rows_separately(spark):
    points = make_points_df(spark, [(0, 0), (0.5, 0), (9, 9)])
    outliers = exact_outliers(points.union(points), 1.0, 3).select(
        "point_id", "n_within"
    )
    assert normalize_rows(outliers) == [(2, 2), (2, 2)]


def test_distant_cells_with_colliding_join_keys_are_not_neighbors(spark):
    colliding_points = make_points_df(
        spark, [(0.5, 0.5), (2**35 + 0.5, 0.5), (0.5, 0.5 - 2**35)]
    )
    assert (
        grid.approx_outliers(colliding_points, UNIT_CELL_RADIUS, 1)
        .first()
        .sure_outliers
        == 3
    )


def test_planar_grid_ignores_third_coordinate(spark):
    points = make_points_df(spark, Z_AXIS_POINTS)
    assert tuple(grid.approx_outliers(points, 2, 1).first()) == (4, 1, 0, 0)
    assert [row.point_id for row in exact_outliers(points, 2, 1, dim=3).collect()] == [
        0
    ]


@pytest.mark.parametrize("d", [0, -1, math.nan, math.inf, None])
def test_distance_must_be_finite_and_positive(spark, d):
    with pytest.raises(ValueError, match="finite and positive"):
        grid.approx_outliers(make_points_df(spark, SCATTERED_POINTS), d, 3)


@pytest.mark.parametrize("odd", [(math.nan, 1), (1e30, 1), (1,), None])
def test_invalid_point_raises_instead_of_defaulting_to_cell_zero(spark, odd):
    with pytest.raises(PySparkException, match="grid coordinate"):
        grid.cell_counts(make_points_df(spark, [(1, 1), odd]), 1).collect()


def test_totals_match_known_values_on_sample_events(spark, sample_dir):
    totals = grid.approx_outliers(tables.read_event_points(spark, sample_dir), 25, 10)
    assert tuple(totals.first()) == (10_000, 1672, 95, 412)
