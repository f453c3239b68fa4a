from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from farfield import limits
from farfield.functions.frames import add_columns
from farfield.operators import coverage, traversal
from farfield.operators.assignment import assign_nearest_center
from farfield.operators.kcenter import bucket_points, fit_centers, k_center
from farfield.operators.outlier_budget import k_center_with_outliers
from farfield.operators.profiles import cluster_separation
from farfield.operators.traversal import farthest_first
from farfield.plans.report import outlier_report
from farfield.sources import tables
from tests import brute_force as brute
from tests.compare import normalize_rows
from tests.made_up import make_points_df
from tests.sessions import settings

COLLINEAR_POINTS = [(0, 0), (1, 0), (4, 0), (9, 0), (10, 0), (20, 0)]
SQUARE_POINTS = [(0, 0), (2, 0), (0, 2), (2, 2), (1, 1)]
INTERLEAVED_POINTS = [(0, 0), (10, 0), (1, 0), (12, 0), (2, 0), (3, 0)]
DUPLICATE_POINTS = [(1, 1)] * 4
Z_AXIS_POINTS = [(0, 0, 0), (0, 0, 100), (0, 0, 101), (0, 0, 102)]
POINTS_1D = [(3,), (5,), (-4,)]

LATTICE_POINTS = np.random.default_rng(3).integers(0, 25, (900, 2)).astype(float)


def create_centers_df(spark, coords):
    return make_points_df(spark, coords).withColumnRenamed("point_id", "center_id")


@pytest.mark.parametrize(
    ("coords", "k", "l", "ids", "radius"),
    [
        (COLLINEAR_POINTS, 1, 1, [0], 20),
        (COLLINEAR_POINTS, 4, 2, [0, 5, 4, 2], 1),
        (COLLINEAR_POINTS, 9, 8, [0, 5, 4, 2, 1, 3], 0),
        (SQUARE_POINTS, 4, 1, [0, 3, 1, 2], math.sqrt(2)),
        (INTERLEAVED_POINTS, 2, 1, [0, 3], 3),
        (INTERLEAVED_POINTS, 2, 2, [0, 1], 3),
        (DUPLICATE_POINTS, 3, 2, [0], 0),
        (Z_AXIS_POINTS, 2, 1, [0, 3], 2),
        (POINTS_1D, 2, 1, [0, 2], 2),
    ],
)
def test_centers_and_radius(spark, coords, k, l, ids, radius):
    centers = k_center(make_points_df(spark, coords), k, l, dim=len(coords[0]))
    assert normalize_rows(
        centers.select("center_rank", "point_id", "n_points", "radius")
    ) == [
        (rank, point_id, len(coords), radius)
        for rank, point_id in enumerate(ids, start=1)
    ]


@pytest.mark.parametrize("many_large_groups", [False, True])
def test_multi_block_groups_match_sequential_traversal(
    spark, monkeypatch, many_large_groups
):
    conf_overrides = {
        limits.TASK_VALUES_KEY: 200,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 40,
    }
    if many_large_groups:
        monkeypatch.setattr(traversal, "UNSHUFFLED_GROUPS", 1)
        conf_overrides[limits.BROADCAST_VALUES_KEY] = 1
    group_ranges = {None: (0, 400), 1: (400, 880), 2: (880, 900)}
    group_expr = "CASE WHEN point_id >= 880 THEN 2 WHEN point_id >= 400 THEN 1 END"
    with settings(spark, conf_overrides):
        centers = farthest_first(
            add_columns(make_points_df(spark, LATTICE_POINTS), g=group_expr), 12, ["g"]
        )
        rows = normalize_rows(centers.select("g", "center_rank", "point_id", "radius"))
    assert rows == [
        (g, rank, start + row, radius)
        for g, (start, end) in group_ranges.items()
        for rank, (row, radius) in enumerate(
            zip(*brute.traverse(LATTICE_POINTS[start:end], 12)), start=1
        )
    ]


def test_centers_depend_on_seed_but_not_partitioning(spark):
    points = make_points_df(spark, LATTICE_POINTS[:14])
    seeded_centers = normalize_rows(fit_centers(points, 3, 4, seed=5))
    assert seeded_centers == normalize_rows(
        fit_centers(points.orderBy("coords").repartition(3), 3, 4, seed=5)
    )
    assert seeded_centers != normalize_rows(fit_centers(points, 3, 4))
    radius = brute.assign_to_centers(
        LATTICE_POINTS[:14], [row[1] for row in seeded_centers]
    )[1].max()
    assert radius <= 4 * brute.optimal_radius(LATTICE_POINTS[:14], 3)


@pytest.mark.parametrize(("k", "l"), [(0, 1), (1, 0), (1, -4)])
def test_k_and_l_must_be_positive(spark, k, l):
    with pytest.raises(ValueError, match="at least 1"):
        k_center(make_points_df(spark, COLLINEAR_POINTS), k, l)


def test_bucketing_rejects_l_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        bucket_points(make_points_df(spark, COLLINEAR_POINTS), 0, hashed=True)


def test_dimension_mismatch_raises(spark):
    with pytest.raises(PySparkException, match="must have 2 coordinates"):
        k_center(make_points_df(spark, [(1, 2), (1, 2, 3)]), 2, 1).collect()


def test_second_nearest_is_null_with_single_center(spark):
    points = make_points_df(spark, [(3, 4)])
    center = create_centers_df(spark, [(0, 0)])
    row = assign_nearest_center(points, center, runner_up=True).first()
    assert (row.center_id, row.distance, row.second_center_id, row.second_distance) == (
        0,
        5,
        None,
        None,
    )
    assert cluster_separation(points, center).isEmpty()
    assert assign_nearest_center(points, center.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("coords", "k", "z"),
    [
        ([*LATTICE_POINTS[:16], (1e6, 0), (0, -1e8)], 3, 2),
        ([*LATTICE_POINTS[:9] / 1e6, *LATTICE_POINTS[9:18] / 1e6 + 500, (9, 9)], 2, 1),
        ([*DUPLICATE_POINTS, *[(7, 7)] * 3, (7.01, 7), (50, 0)], 2, 2),
    ],
)
def test_k_center_with_outliers_is_within_four_times_optimal_radius(
    spark, coords, k, z
):
    centers, radius = k_center_with_outliers(make_points_df(spark, coords), k, z)
    center_coords = [row.coords for row in centers.collect()]
    assert 1 <= len(center_coords) <= k
    assert (
        radius
        == np.sort(brute.assign_to_centers(np.array(coords), center_coords)[1])[-1 - z]
    )
    assert radius <= 4 * brute.optimal_radius(np.array(coords), k, z)


def test_greedy_coverage_is_exact_when_shortlist_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(coverage, "SHORTLIST", 3)
    sites = LATTICE_POINTS[:30]
    selected_df = coverage.greedy_coverage(
        make_points_df(spark, LATTICE_POINTS), create_centers_df(spark, sites), 5, 5
    )
    assert normalize_rows(selected_df) == brute.greedy_max_coverage(
        LATTICE_POINTS, range(30), sites, 5, 5
    )


def test_report_matches_known_values_on_sample_events(spark, sample_dir):
    report = outlier_report(
        tables.read_event_points(spark, sample_dir), m=10, k=50, l=4
    ).first()
    assert tuple(report)[:7] == (10, 50, 4, 10_000, 74.87534573668664, 6, 45)
    assert len(report.centers) == 50


def test_report_totals_are_null_when_radius_is_zero(spark):
    report = outlier_report(
        make_points_df(spark, DUPLICATE_POINTS), m=1, k=2, l=2
    ).first()
    assert tuple(report) == (1, 2, 2, 4, 0.0, None, None, [[1.0, 1.0]])
