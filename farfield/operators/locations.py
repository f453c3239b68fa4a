"""Deduplicate points into weighted locations before running a neighbor search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate
from farfield.functions.geometry import coordinate_exprs
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import materialize_with_metrics


def axis_names(dim: int) -> list[str]:
    return [f"x{axis}" for axis in range(dim)]


def with_axis_columns(points: DataFrame, dim: int) -> DataFrame:
    """Add one column per coordinate: ``x0``, ``x1`` and so on. Adding zero normalizes -0.0 to 0.0."""
    axis_exprs = (f"{expr} + 0D" for expr in coordinate_exprs(dim))
    return add_columns(points, **dict(zip(axis_names(dim), axis_exprs)))


@dataclass(frozen=True)
class Locations:
    """Materialized rows of ``point_id``, a weight ``n`` and one column per axis, with size metrics."""

    rows: DataFrame
    dim: int
    count: int
    n_points: int
    heaviest: int

    @classmethod
    def of(cls, points: DataFrame, dim: int = 2) -> Locations:
        """Deduplicate points by coordinates, keeping the lowest ``point_id`` if that column exists."""
        axes = axis_names(dim)
        id_expr = (
            "min(point_id)"
            if "point_id" in points.columns
            else f"xxhash64({', '.join(axes)})"
        )
        return cls.store(
            aggregate(
                with_axis_columns(points, dim), axes, point_id=id_expr, n="count(*)"
            ),
            dim,
        )

    @classmethod
    def store(cls, rows: DataFrame, dim: int) -> Locations:
        """Materialize rows that already have the locations schema and collect their metrics."""
        materialized, metrics = materialize_with_metrics(
            rows, total="sum(n)", heaviest="max(n)"
        )
        return cls(
            materialized, dim, metrics.n_rows, metrics.total or 0, metrics.heaviest or 0
        )

    @property
    def axes(self) -> list[str]:
        return axis_names(self.dim)

    def hand_back(
        self,
        results: DataFrame,
        points: DataFrame,
        how: str = "inner",
        n_results: int | None = None,
    ) -> DataFrame:
        """Join per-location results back to the original points on their coordinates.

        ``n_results`` is a guaranteed upper bound on the row count of ``results``, if one is known.
        """
        results = results.drop("point_id", "n")
        joined = join_lookup(
            with_axis_columns(points, self.dim),
            results,
            self.axes,
            how,
            lookup_rows=n_results,
            rows_per_key=self.heaviest,
        )
        return joined.drop(*self.axes)
