"""Iteratively remove outliers from a planar point set until none remain.

A removal affects only the points within D, so a patch with a halo of width w * D can compute w
waves (rounds) of removals locally. The first pass covers all patches. Later passes process only
those near the latest removals, with a halo that grows up to the capacity of a task, so even a long
chain of removals takes few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate, collect_aggregates
from farfield.functions.geometry import require_distance, squared_distance_threshold
from farfield.kernels.batches import extend, column_to_numpy
from farfield.kernels.proximity import compute_removal_rounds
from farfield.limits import Limits
from farfield.operators.crowds import DensitySplit
from farfield.operators.locations import Locations
from farfield.operators.patches import (
    MAX_REPLICATION,
    PATCH_COLUMNS,
    AXIS_COLUMNS,
    replicate_to_patches,
    map_patches,
)
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import materialize_with_metrics

INITIAL_WAVES = 8
WAVE_GROWTH_FACTOR = 8


def peel_outliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return the removed points, each with the 1-based ``wave`` in which it became an outlier."""
    require_distance(d)
    limits = Limits.of(points.sparkSession)
    locations = Locations.of(points)
    sparse = DensitySplit.of(locations, d, m).sparse

    def largest_patch_fits_task(patches: DataFrame) -> bool:
        max_patch_rows = collect_aggregates(
            aggregate(patches, PATCH_COLUMNS, n="count(*)"), n="max(n)"
        ).n
        return limits.fits_task(max_patch_rows, 3)

    n_waves = last_wave = INITIAL_WAVES
    removed = _peel_patches(
        replicate_to_patches(sparse, d, n_waves), locations.count, d, m, n_waves
    )
    while True:
        removed, metrics = materialize_with_metrics(
            removed, latest=f"count_if(wave = {last_wave})"
        )
        if not metrics.latest:
            return locations.hand_back(removed, points, n_results=metrics.n_rows)

        frontier = removed.filter(f"wave = {last_wave}")
        n_waves = n_waves * WAVE_GROWTH_FACTOR
        patches = _get_affected_patches(frontier, metrics.latest, sparse, d, n_waves)
        while n_waves > INITIAL_WAVES and not largest_patch_fits_task(patches):
            n_waves //= 2
            patches = _get_affected_patches(
                frontier, metrics.latest, sparse, d, n_waves
            )
        remaining = join_lookup(
            patches,
            removed.select("point_id"),
            ["point_id"],
            "left_anti",
            lookup_rows=metrics.n_rows,
            rows_per_key=MAX_REPLICATION,
        )
        newly_removed = add_columns(
            _peel_patches(remaining, locations.count, d, m, n_waves),
            wave=f"wave + {last_wave}",
        )
        removed = removed.union(newly_removed).hint("rebalance")
        last_wave = last_wave + n_waves


def _get_affected_patches(
    frontier: DataFrame, n_frontier: int, rows: DataFrame, d: float, n_waves: int
) -> DataFrame:
    """Replicate ``rows`` to the patches that the ``frontier`` removals can affect within ``n_waves``."""
    active_patches = (
        replicate_to_patches(frontier, d, n_waves).select(PATCH_COLUMNS).distinct()
    )
    max_active = MAX_REPLICATION * n_frontier
    return join_lookup(
        replicate_to_patches(rows, d, n_waves),
        active_patches,
        PATCH_COLUMNS,
        "left_semi",
        lookup_rows=max_active,
    )


def _peel_patches(
    patches: DataFrame, n_rows: int, d: float, m: int, n_waves: int
) -> DataFrame:
    threshold = squared_distance_threshold(d)

    def peel_batch(batch, coords):
        max_outlier_weight = m - column_to_numpy(batch, "support")
        wave = compute_removal_rounds(
            coords, column_to_numpy(batch, "n"), max_outlier_weight, threshold, n_waves
        )
        labeled = extend(batch.select(["point_id", *AXIS_COLUMNS]), wave=wave)
        return labeled.filter((wave > 0) & column_to_numpy(batch, "home"))

    return map_patches(
        patches,
        d,
        n_rows,
        peel_batch,
        "point_id BIGINT, x0 DOUBLE, x1 DOUBLE, wave INT",
    )
