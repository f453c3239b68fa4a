"""Run every built-in analysis against empty tables."""

from __future__ import annotations

import pytest

from farfield.queries.__main__ import ANALYSES
from tests.compare import assert_same_rows, run_sql
from tests.test_queries_by_sql import SQL_BY_QUERY

# Analyses that have no reference SQL and still return rows on empty input.
EXPECTED_ROWS_ON_EMPTY_INPUT = {
    "approx_occupied_cells": [(d, 0, 0) for d in (0.25, 1.0, 2.5, 10.0, 100.0, 1000.0)],
    "approx_outlier_share": [(d, 0, None) for d in (1.0, 1.5, 3.0)],
    "distance_for_outlier_share": [(percent, None) for percent in (1, 5, 10)],
    "outlier_report_vectors": [(10, 200, 64, 0, None, None, None, None)],
}


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_handles_empty_tables(spark, empty_dir, name):
    query = ANALYSES[name]
    expected = (
        run_sql(SQL_BY_QUERY[query], empty_dir)
        if query in SQL_BY_QUERY
        else EXPECTED_ROWS_ON_EMPTY_INPUT.get(name, [])
    )
    assert_same_rows(query(spark, empty_dir), expected)
