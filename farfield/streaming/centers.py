"""Streaming jobs that assign readings to fixed centers or update centers incrementally."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from farfield.functions.frames import add_columns, aggregate
from farfield.functions.times import utc_day
from farfield.kernels.batches import coords_from_list_array, extend, column_to_numpy
from farfield.kernels.doubling import update_centers
from farfield.operators.assignment import farthest_id, assign_nearest_center
from farfield.operators.kcenter import build_coreset
from farfield.operators.shuffles import map_groups
from farfield.operators.traversal import require_positive
from farfield.sources.stored import AppendOnlyTable, KeyedTable
from farfield.streaming.job import FeedJob


class AssignReadings(FeedJob):
    """Appends each reading's nearest center to the ``assignments`` table."""

    SCHEMA = (
        "reading_id BIGINT, event_time TIMESTAMP, center_id BIGINT, distance DOUBLE"
    )

    def __init__(self, path: str, centers: DataFrame, disorder: str | None = None):
        super().__init__(centers.sparkSession, path, disorder)
        self.centers = centers
        self.assignments = AppendOnlyTable(
            self.spark, f"{path}/assignments", self.SCHEMA
        )

    def absorb(self, readings: DataFrame, batch_stats: Row, batch_id: int) -> None:
        self.assignments.append(assign_nearest_center(readings, self.centers), batch_id)


class TrackClusterRadius(FeedJob):
    """Maintains each center's reading count and radius per UTC day in the ``days`` table."""

    SCHEMA = (
        "event_day DATE, center_id BIGINT, n_readings BIGINT, radius DOUBLE, "
        "farthest_reading_id BIGINT"
    )

    def __init__(self, path: str, centers: DataFrame, disorder: str | None = None):
        super().__init__(centers.sparkSession, path, disorder)
        self.centers = centers
        self.days = KeyedTable(
            self.spark, f"{path}/days", self.SCHEMA, ["event_day", "center_id"]
        )

    def absorb(self, readings: DataFrame, batch_stats: Row, batch_id: int) -> None:
        assigned = assign_nearest_center(readings, self.centers)
        daily_stats = aggregate(
            add_columns(assigned, event_day=utc_day("event_time")),
            self.days.key,
            n_readings="count(*)",
            radius="max(distance)",
            farthest_reading_id=farthest_id("reading_id"),
        )
        farthest_expr = farthest_id("farthest_reading_id", "radius")
        self.days.accumulate(
            daily_stats,
            batch_id,
            {"radius": "max(radius)", "farthest_reading_id": farthest_expr},
        )


class MaintainCenters(FeedJob):
    """Maintains at most ``k`` centers covering all readings so far within 8 times the optimal radius.

    Applies the doubling algorithm of Charikar et al. (STOC 1997) to the coreset of each batch.
    The only state is the centers and a ``threshold``: every reading is within ``2 * threshold``
    of a center, and the optimal k-center radius is at least ``threshold / 4``.
    """

    SCHEMA = (
        "point_id BIGINT, coords ARRAY<DOUBLE>, radius_bound DOUBLE, threshold DOUBLE"
    )

    def __init__(self, spark: SparkSession, path: str, k: int, l: int):
        require_positive("k", k)
        require_positive("l", l)
        super().__init__(spark, path)
        self.k, self.l = k, l
        self.versions = AppendOnlyTable(spark, f"{path}/centers", self.SCHEMA)
        # Duplicates are covered by the same center as the original, so no deduplication state is needed.
        self.taken = None

    def absorb(self, readings: DataFrame, batch_stats: Row, batch_id: int) -> None:
        k = self.k
        coreset = build_coreset(
            readings.selectExpr("reading_id AS point_id", "coords"), k, self.l
        )
        coverage_radius = "min(radius) OVER (PARTITION BY bucket)"
        candidates = self.versions.last_added().union(
            coreset.selectExpr("point_id", "coords", coverage_radius, "NULL")
        )

        def update_state(batch, _):
            center_indices, radius_bound, threshold = update_centers(
                coords_from_list_array(batch.column("coords"), 2),
                column_to_numpy(batch, "radius_bound"),
                column_to_numpy(batch, "threshold"),
                k,
            )
            yield extend(
                batch.select(["point_id", "coords"]).take(center_indices),
                radius_bound=np.full(len(center_indices), radius_bound),
                threshold=np.full(len(center_indices), threshold),
            )

        self.versions.append(
            map_groups(candidates, [], update_state, self.SCHEMA, order=["point_id"]),
            batch_id,
        )

    def centers(self) -> DataFrame:
        """Return the current centers as ``reading_id, x, y, radius_bound``."""
        return self.versions.last_added().selectExpr(
            "point_id AS reading_id", "coords[0] AS x", "coords[1] AS y", "radius_bound"
        )
