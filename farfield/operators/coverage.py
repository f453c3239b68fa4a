"""Greedy maximum coverage: select the candidate sites that cover the most 2D points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farfield.functions.frames import aggregate, create_local_df
from farfield.functions.geometry import squared_distance_threshold
from farfield.kernels.batches import coords_from_columns
from farfield.kernels.distances import squared_distance
from farfield.kernels.kdtree import KdTree
from farfield.operators.assignment import collect_layouts
from farfield.operators.locations import with_axis_columns
from farfield.operators.patches import AXIS_COLUMNS
from farfield.operators.range_join import join_within_distance
from farfield.operators.traversal import require_positive

# Number of sites whose overlaps are counted in one pass. Their circles divide the plane into fewer
# than SHORTLIST ** 2 regions, which bounds the overlap table regardless of the number of points.
SHORTLIST = 256


def greedy_coverage(
    points: DataFrame, sites: DataFrame, radius: float, k: int
) -> DataFrame:
    """Select up to ``k`` sites, each time taking the one that covers the most uncovered points.

    Returns ``pick_no, center_id, n_new, n_covered``; ties go to the lowest ``center_id``. One pass
    counts the points per site, and a second counts the points per overlap among the top sites.
    Marginal gains never increase, so selections from that shortlist are exact as long as they
    outrank the best site outside it. One round is usually enough; otherwise both passes repeat.
    """
    require_positive("k", k)
    squared_threshold = squared_distance_threshold(radius)
    uncovered = all_points = with_axis_columns(points, 2).drop("coords")
    selected, gains = [], []
    while len(selected) < k:
        top_sites = _site_counts(uncovered, sites, radius).orderBy(
            F.desc("n"), "center_id"
        )
        top_sites = top_sites.limit(SHORTLIST + 1).collect()
        if not top_sites:
            break
        cutoff = (
            (top_sites[-1].n, -top_sites[-1].center_id)
            if len(top_sites) > SHORTLIST
            else None
        )
        shortlist = sorted(top_sites[:SHORTLIST], key=lambda site: site.center_id)
        patterns, weights = _count_coverage_patterns(
            uncovered, shortlist, squared_threshold
        )
        while len(selected) < k:
            site_gains = weights @ patterns
            best_idx = site_gains.argmax()
            if not site_gains[best_idx] or (
                cutoff
                and (site_gains[best_idx], -shortlist[best_idx].center_id) < cutoff
            ):
                break
            selected.append(shortlist[best_idx])
            gains.append(int(site_gains[best_idx]))
            weights = np.where(patterns[:, best_idx], 0, weights)
        if cutoff is None:
            break
        uncovered = _filter_uncovered(all_points, list(selected), squared_threshold)

    rows = [
        (i + 1, site.center_id, gains[i], sum(gains[: i + 1]))
        for i, site in enumerate(selected)
    ]
    schema = "pick_no INT, center_id BIGINT, n_new BIGINT, n_covered BIGINT"
    return create_local_df(points.sparkSession, rows, schema)


def _site_counts(points: DataFrame, sites: DataFrame, radius: float) -> DataFrame:
    """Return ``center_id, x0, x1, n`` for each site that covers at least one point."""
    layouts = collect_layouts(sites, "center_id", (), 2)
    squared_threshold = squared_distance_threshold(radius)

    def count_covered_points(batches):
        for batch in filter(len, batches):
            tree = KdTree(coords_from_columns(batch, AXIS_COLUMNS))
            for _, ids, search in layouts:
                n = tree.weight_within(search.centers, squared_threshold)
                yield pa.record_batch(
                    [ids, *search.centers, n], ["id", *AXIS_COLUMNS, "n"]
                ).filter(n > 0)

    if layouts is None:
        pairs = join_within_distance(
            with_axis_columns(sites, 2).drop("coords"), points, radius
        )
        partial_counts = pairs.selectExpr(
            *(f"probe_{c} AS {c}" for c in ["center_id", *AXIS_COLUMNS]), "1L AS n"
        )
    else:
        schema = "center_id BIGINT, x0 DOUBLE, x1 DOUBLE, n BIGINT"
        partial_counts = points.select(AXIS_COLUMNS).mapInArrow(
            count_covered_points, schema
        )
    return aggregate(partial_counts, ["center_id", *AXIS_COLUMNS], n="sum(n)")


def _coverage_mask(
    batch: pa.RecordBatch, sites: list[Row], squared_threshold: float
) -> np.ndarray:
    """Return a boolean matrix of shape (points, sites), true where the site covers the point."""
    coords = coords_from_columns(batch, AXIS_COLUMNS)
    return np.stack(
        [
            squared_distance(coords, (site.x0, site.x1)) <= squared_threshold
            for site in sites
        ]
    ).T


def _filter_uncovered(
    points: DataFrame, sites: list[Row], squared_threshold: float
) -> DataFrame:
    def filter_batches(batches):
        for batch in batches:
            yield batch.filter(
                ~_coverage_mask(batch, sites, squared_threshold).any(axis=1)
            )

    return points.mapInArrow(filter_batches, points.schema)


def _count_coverage_patterns(
    points: DataFrame, sites: list[Row], squared_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct combination of covering sites, as a row of flags, and its point count."""

    def count_patterns(batches):
        for batch in batches:
            mask = _coverage_mask(batch, sites, squared_threshold)
            flags = np.ascontiguousarray(np.packbits(mask[mask.any(axis=1)], axis=1))
            unique_flags, n = np.unique(
                flags.view(f"V{flags.shape[1]}"), return_counts=True
            )
            yield pa.record_batch(
                {"flags": pa.array(unique_flags.tolist(), pa.binary()), "n": n}
            )

    partial_counts = points.select(AXIS_COLUMNS).mapInArrow(
        count_patterns, "flags BINARY, n BIGINT"
    )
    pattern_counts = aggregate(partial_counts, ["flags"], n="sum(n)").toArrow()
    flags = np.frombuffer(b"".join(pattern_counts["flags"].to_pylist()), dtype=np.uint8)
    patterns = np.unpackbits(
        flags.reshape(len(pattern_counts), -1), axis=1, count=len(sites)
    )
    return patterns, pattern_counts["n"].to_numpy()
