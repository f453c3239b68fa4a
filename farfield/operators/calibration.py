"""Calibrate the distance D and threshold M, evaluating all candidates in a single scan of the points."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.cells import CELL_COLUMNS_2D, is_definite_outlier
from farfield.functions.frames import add_columns, aggregate, create_local_df, top_rows
from farfield.functions.geometry import double_array_literal, require_distance
from farfield.operators.grid import (
    cell_counts,
    pruned_neighborhood_counts,
    neighborhood_counts,
    outlier_totals,
    with_cell,
)
from farfield.operators.isolation import isolation_scores

# A HyperLogLog sketch with 2 ** 16 registers has a standard error of 0.4%.
SKETCH_BITS = 16

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def _explode_distances(df: DataFrame, distances: Sequence[float]) -> DataFrame:
    return add_columns(
        df, d=f"explode({double_array_literal(map(require_distance, distances))})"
    )


def _explode_thresholds(df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    return add_columns(df, m=f"explode(array({', '.join(map(str, thresholds))}))")


def _fill_parameter_grid(
    results: DataFrame, schema: str, *param_values: Sequence
) -> DataFrame:
    """Return one row per parameter combination, filling missing results with zeros."""
    param_grid = create_local_df(
        results.sparkSession, itertools.product(*param_values), schema
    )
    return param_grid.join(F.broadcast(results), param_grid.columns, "left").fillna(0)


def parameter_sweep(
    points: DataFrame, distances: Sequence[float], thresholds: Sequence[int]
) -> DataFrame:
    """Compute the outlier totals for every combination of distance ``d`` and threshold ``m``."""
    cells = cell_counts(_explode_distances(points, distances), "d", ["d"])
    neighborhoods = _explode_thresholds(
        pruned_neighborhood_counts(cells, max(thresholds), ["d"]), thresholds
    )
    totals = outlier_totals(neighborhoods, "m", ["d", "m"])
    return _fill_parameter_grid(totals, "d DOUBLE, m INT", distances, thresholds)


def estimate_occupied_cells(points: DataFrame, distances: Sequence[float]) -> DataFrame:
    """Return ``n_points`` and the estimated number of occupied cells, ``est_cells``, for each ``d``.

    Only one fixed-size sketch per task and distance is shuffled.
    """
    point_cells = with_cell(_explode_distances(points, distances), "d")
    sketch_expr = f"hll_sketch_agg(xxhash64(cell_i, cell_j), {SKETCH_BITS})"
    estimates = aggregate(
        point_cells,
        ["d"],
        n_points="count(*)",
        est_cells=f"hll_sketch_estimate({sketch_expr})",
    )
    return _fill_parameter_grid(estimates, "d DOUBLE", distances)


def distances_for_outlier_rates(
    points: DataFrame, m: int, target_percents: Sequence[int]
) -> DataFrame:
    """For each ``target_percent``, estimate the ``d`` at which that percentage of points are outliers."""
    probabilities = double_array_literal(
        1 - percent / 100 for percent in target_percents
    )
    quantiles_expr = (
        f"percentile_approx(isolation, {probabilities}, {PERCENTILE_ACCURACY})"
    )
    row_exprs = (
        f"struct({p} AS target_percent, get(found, {i}) AS d)"
        for i, p in enumerate(target_percents)
    )
    quantiles_df = aggregate(isolation_scores(points, m), [], found=quantiles_expr)
    return quantiles_df.selectExpr(f"inline(array({', '.join(row_exprs)}))")


def tune_parameters(
    points: DataFrame,
    labels: DataFrame,
    distances: Sequence[float],
    thresholds: Sequence[int],
) -> DataFrame:
    """Evaluate the definite outliers for each ``d`` and ``m`` against ``point_id, is_anomaly, fold`` labels.

    Returns ``train_f1`` and ``test_f1``, with ``is_best`` marking the highest training score.
    """
    labeled_points = points.join(labels.filter("is_anomaly IS NOT NULL"), "point_id")
    labeled_cells = aggregate(
        with_cell(_explode_distances(labeled_points, distances), "d"),
        ["d", "fold", *CELL_COLUMNS_2D],
        anomalies="count_if(is_anomaly)",
        n_judged="count(*)",
    )
    cells = cell_counts(_explode_distances(points, distances), "d", ["d"])
    neighborhoods = neighborhood_counts(labeled_cells, ["d"], among=cells)

    def f1_expr(fold: str) -> str:
        true_positives = f"sum(anomalies) FILTER (WHERE fold = '{fold}' AND {is_definite_outlier('m')})"
        actual_plus_predicted = f"sum(anomalies + IF({is_definite_outlier('m')}, n_judged, 0)) FILTER (WHERE fold = '{fold}')"
        return f"try_divide(2 * {true_positives}, {actual_plus_predicted})"

    scores = aggregate(
        _explode_thresholds(neighborhoods, thresholds),
        ["d", "m"],
        train_f1=f1_expr("train"),
        test_f1=f1_expr("test"),
    )
    scores = _fill_parameter_grid(scores, "d DOUBLE, m INT", distances, thresholds)
    ranked = top_rows(
        scores, ["-train_f1", "d", "m"], len(distances) * len(thresholds), "place"
    )
    return add_columns(ranked, is_best="place = 1").drop("place")
