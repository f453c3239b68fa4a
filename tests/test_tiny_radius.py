"""Tests for radii so small that grid cell indexes far exceed the BIGINT range."""

from __future__ import annotations

import math

import pytest

from farfield.operators.grid import approx_outliers
from farfield.plans.daily import DailyReports
from farfield.plans.report import outlier_reports
from farfield.plans.report_job import run_report, run_tolerant_report
from farfield.plans.restartable import run_restartable_report
from tests import brute_force as brute
from tests.compare import normalize_rows
from tests.made_up import make_points_df

# Five centers match every point exactly, except one that differs from the first by a rounding error.
NEAR_DUPLICATE_POINTS = [
    (0.3, 0),
    (0.1 + 0.2, 0),
    (1000, 0),
    (-1000, 0),
    (0, 1000),
    (0, -1000),
    (0, -1000),
]
TINY_RADIUS = 0.1 + 0.2 - 0.3
TINY_RADIUS_REPORT = (
    len(NEAR_DUPLICATE_POINTS),
    TINY_RADIUS,
    *brute.grid_totals(NEAR_DUPLICATE_POINTS, TINY_RADIUS, 1),
)

BASELINE_POINTS = [(0, 0), (0, 1), *NEAR_DUPLICATE_POINTS[2:]]
BASELINE_REPORT = (len(BASELINE_POINTS), 1, *brute.grid_totals(BASELINE_POINTS, 1, 1))

REPORT_COLUMNS = ["n_points", "radius", "sure_outliers", "uncertain_points"]


@pytest.mark.parametrize("d", [1e-9, 1e-12, 1e-160])
def test_cells_with_huge_x_index_have_neighbors_only_along_y(spark, d):
    coords = [
        (x, y * d)
        for x in (1e9, math.nextafter(1e9, 0), -1e9, 0)
        for y in (0, 0.1, 1, 9)
    ]
    totals = approx_outliers(make_points_df(spark, coords), d, 1).first()
    assert totals == (
        16,
        len(set(brute.to_grid_cells(coords, d))),
        *brute.grid_totals(coords, d, 1),
    )


def test_file_based_and_restartable_reports_handle_tiny_radius(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "".join(f"{x!r},{y!r}\n" for x, y in NEAR_DUPLICATE_POINTS)
    )
    args = (spark, f"{tmp_path}/a.csv", 1, 5, 2, f"{tmp_path}/reports")
    reports = [
        run_report(*args),
        run_tolerant_report(*args, f"{tmp_path}/store"),
        run_restartable_report(
            make_points_df(spark, NEAR_DUPLICATE_POINTS),
            1,
            5,
            2,
            f"{tmp_path}/work",
            f"{tmp_path}/reports",
        ),
    ]
    assert [normalize_rows(report.select(REPORT_COLUMNS)) for report in reports] == [
        [TINY_RADIUS_REPORT]
    ] * 3


def test_tiny_radius_does_not_affect_other_groups_or_days(spark, tmp_path):
    points = make_points_df(spark, NEAR_DUPLICATE_POINTS + BASELINE_POINTS).selectExpr(
        "*", f"point_id DIV {len(NEAR_DUPLICATE_POINTS)} AS part"
    )
    daily = DailyReports(spark, str(tmp_path), m=1, k=5, l=2)
    event_time = "timestamp_seconds(part * 86400) AS event_time"
    daily.load(points.selectExpr("point_id AS reading_id", event_time, "coords"))
    for reports in (outlier_reports(points, 1, 5, 1, ["part"]), daily.read()):
        assert normalize_rows(reports.select(REPORT_COLUMNS)) == [
            TINY_RADIUS_REPORT,
            BASELINE_REPORT,
        ]
