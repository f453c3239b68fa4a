"""Coordinate transforms fitted to the input points: standardization and PCA projection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate, collect_aggregates
from farfield.functions.geometry import coordinate_exprs, double
from farfield.kernels.batches import coords_from_list_array


def _per_axis_sql(template: str, dim: int) -> str:
    return (
        f"array({', '.join(template.format(expr) for expr in coordinate_exprs(dim))})"
    )


def standardize(points: DataFrame, dim: int) -> DataFrame:
    """Scale every axis to mean 0 and standard deviation 1; a constant axis becomes 0."""
    stats = collect_aggregates(
        points,
        means=_per_axis_sql("avg({0})", dim),
        spreads=_per_axis_sql("IF(min({0}) < max({0}), stddev_pop({0}), 0D)", dim),
    )
    scaled_exprs = (
        f"({expr} - {double(mean)}) / {double(stddev)}" if stddev else "0D"
        for expr, mean, stddev in zip(coordinate_exprs(dim), stats.means, stats.spreads)
    )
    return add_columns(points, coords=f"array({', '.join(scaled_exprs)})")


def project_to_principal_plane(points: DataFrame, dim: int) -> DataFrame:
    """Project the centered points onto their first two principal components. Distances never increase.

    Each component is a unit vector whose largest-magnitude entry is positive.
    """
    mean = np.array(
        collect_aggregates(
            points, means=_per_axis_sql("coalesce(avg({0}), 0D)", dim)
        ).means
    )

    def compute_partial_scatter(batches):
        total = np.zeros((dim, dim))
        for batch in batches:
            centered = (
                coords_from_list_array(batch.column("coords"), dim) - mean[:, None]
            )
            total += centered @ centered.T
        yield pa.record_batch({"entry": np.arange(dim * dim), "total": total.ravel()})

    partial_sums = points.selectExpr("coords").mapInArrow(
        compute_partial_scatter, "entry BIGINT, total DOUBLE"
    )
    entries = aggregate(partial_sums, ["entry"], total="sum(total)").toArrow()
    scatter_matrix = np.zeros(dim * dim)
    scatter_matrix[entries["entry"].to_numpy()] = entries["total"].to_numpy()

    projections = []
    for component in np.linalg.eigh(scatter_matrix.reshape(dim, dim)).eigenvectors.T[
        ::-1
    ][:2]:
        component = component * np.sign(component[np.abs(component).argmax()])
        terms = zip(coordinate_exprs(dim), mean, component)
        projections.append(
            " + ".join(
                f"({expr} - {double(mu)}) * {double(coef)}" for expr, mu, coef in terms
            )
        )
    return add_columns(points, coords=f"array({', '.join(projections)})")
