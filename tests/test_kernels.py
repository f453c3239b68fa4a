"""Properties of the steps that run inside tasks, on inputs full of ties and copies."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farfield.functions.geometry import squared_distance_threshold
from farfield.kernels import batches, proximity, trimmed_cover
from farfield.kernels.assignment import NearestCenterIndex
from farfield.kernels.doubling import update_centers
from farfield.kernels.kdtree import MedianSplits, KdTree
from farfield.kernels.logistic import fit_logistic
from farfield.kernels.traversal import farthest_first_traversal
from tests import brute_force as brute

settings.register_profile(
    "kernels", deadline=None, database=None, derandomize=True, max_examples=60
)
settings.load_profile("kernels")


def lattice_points(most: int, width: int = 6):
    coordinate = st.integers(-width, width).map(float)
    return st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=most).map(
        np.array
    )


def make_clustered_points(n: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(dim)
    middles = rng.normal(1000, 20, (12, dim))
    return (
        np.round(
            (middles[rng.integers(12, size=n)] + rng.normal(0, 3 / dim, (n, dim))) * 2
        )
        / 2
    )


@given(st.floats(1e-100, 1e100))
def test_squared_limit_is_the_last_square_within_the_distance(d):
    assert (
        math.sqrt(squared_distance_threshold(d))
        <= d
        < math.sqrt(math.nextafter(squared_distance_threshold(d), math.inf))
    )


@given(st.lists(lattice_points(25), min_size=1, max_size=6), st.integers(1, 12))
def test_stacked_groups_are_traversed_as_if_alone(groups, k):
    points = np.vstack(groups)
    offsets = np.cumsum([0, *map(len, groups)])
    picks = farthest_first_traversal(
        points.T.copy(), np.full(len(points), np.inf), offsets, k, None
    )
    expected = [
        (start + row, rank, radius)
        for start, group in zip(offsets, groups)
        for rank, (row, radius) in enumerate(zip(*brute.traverse(group, k)), start=1)
    ]
    assert sorted(zip(picks.row, picks.rank, np.sqrt(picks.squared_radius))) == sorted(
        expected
    )


@pytest.mark.parametrize("batch_rows", [1, 2, 5])
def test_no_group_is_cut_in_two(monkeypatch, batch_rows):
    monkeypatch.setattr(batches, "CHUNK_ROWS", 3)
    keys = [None] * 4 + [1, 1, 2, 2, 3] + [4] * 7 + [5]
    incoming = pa.table({"key": keys}).to_batches(batch_rows)
    chunks = [
        chunk["key"].to_pylist()
        for chunk in batches.rebatch_by_group(incoming, ["key"])
    ]
    assert len(chunks) > 1 and sum(chunks, []) == keys
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))


@pytest.mark.parametrize(
    "odd", [None, [1.0], [1.0, 2.0, 3.0], [1.0, None], [math.nan, 0], [1e200, 0]]
)
def test_bad_coordinates_are_errors(odd):
    with pytest.raises(ValueError):
        batches.coords_from_list_array(pa.array([[0.0, 0.0], odd]), 2)


@pytest.mark.parametrize("dim", [1, 2, 3, 16])
def test_tree_searches_are_exact(dim):
    points = make_clustered_points(2500, dim)
    queries = np.vstack([points[:150], points[:50] + 7.5])
    weight = np.arange(len(points)) % 3 + 1
    table = np.array([brute.squared_distances(points, query) for query in queries])
    tree = KdTree(points.T.copy(), weight)

    assert np.array_equal(tree.weight_within(queries.T, 2.25), (table <= 2.25) @ weight)
    pairs = [pair for portion in tree.pairs(queries.T, 2.25) for pair in zip(*portion)]
    assert sorted(pairs) == list(zip(*np.nonzero(table <= 2.25)))
    found, squared = tree.nearest(queries.T, 11)
    assert np.array_equal(found, np.argsort(table, axis=1, kind="stable")[:, :11])
    assert np.array_equal(squared, np.sort(table, axis=1)[:, :11])


def test_cuts_stay_even_when_most_points_lie_on_one_line():
    rng = np.random.default_rng(0)
    coords = rng.random((2, 8000))
    coords[0] = np.where(rng.random(8000) < 0.9, 5.0, 1e4 * coords[0])
    assert (
        np.bincount(MedianSplits(coords[:, ::4], depth=4).leaf_of(coords)).max()
        < 2 * 8000 / 16
    )


@pytest.mark.parametrize("n_centers", [1, 40, 700])
def test_center_search_ranks_by_distance_and_then_position(n_centers):
    centers, points = np.split(make_clustered_points(n_centers + 300, 2), [n_centers])
    ranking = np.argsort(
        [brute.squared_distances(centers, point) for point in points],
        axis=1,
        kind="stable",
    )
    found, _ = NearestCenterIndex(centers.T.copy()).nearest(points.T.copy(), places=2)
    assert np.array_equal(
        found.T, np.pad(ranking, [(0, 0), (0, 1)], constant_values=-1)[:, :2]
    )


def test_a_second_feature_is_used_only_if_it_explains_the_labels_and_agrees_with_the_first():
    features = np.array([(a, b) for a in range(6) for b in range(6)], dtype=float).T

    def fitted(second_weight: float) -> np.ndarray:
        chance = 1 / (1 + np.exp(-2 + features[0] - second_weight * features[1]))
        return fit_logistic(
            features, np.random.default_rng(0).binomial(5000, chance), np.full(36, 5000)
        )

    assert fitted(-0.5) == pytest.approx([2, -1, -0.5], rel=0.05)
    assert fitted(0.0) == pytest.approx([2, -1, 0], rel=0.05)
    assert fitted(0.5)[2] == 0


def test_a_long_shuffled_path_is_one_component():
    path = np.random.default_rng(0).permutation(5000)
    assert not proximity.union_components(np.arange(5000), path[:-1], path[1:]).any()


@given(lattice_points(80))
def test_spaced_subset_is_spaced_and_covers(points):
    kept = points[
        proximity.maximal_independent_set(
            np.vstack([points.T, np.zeros(len(points))]), 4.0
        )
    ]
    assert all(len(row) == 1 for row in brute.neighbor_lists(kept, 2.0))
    assert brute.assign_to_centers(points, kept)[1].max() <= 2.0


@given(lattice_points(9, width=40), st.integers(1, 3), st.integers(0, 4))
def test_bounds_on_the_best_trimmed_radius_hold(points, k, z):
    points = np.unique(points, axis=0)
    weight = np.arange(len(points)) % 3 + 1.0
    weight[0] += z
    best = brute.optimal_radius(np.repeat(points, weight.astype(int), axis=0), k, z)
    centers, too_small = trimmed_cover.search_cover_radius(
        points.T, weight, k, z, spread=3.0
    )
    radius, _ = trimmed_cover.fill_remaining_centers(points.T, weight, centers, k, z)
    assert (
        max(too_small, trimmed_cover.separation_bound(points.T, weight, k, z, 0.0) / 2)
        <= best + 1e-9
    )
    assert best <= radius <= 3 * trimmed_cover.TOLERANCE * too_small + 1e-9


@given(
    st.lists(lattice_points(5), min_size=1, max_size=8),
    st.integers(1, 3),
    st.floats(1, 4),
)
def test_doubling_keeps_its_guarantee_after_every_batch(arrivals, k, growth):
    centers = seen = np.empty((0, 2))
    bound = threshold = 0.0
    for at, batch in enumerate(arrivals):
        batch = batch * growth**at
        picks, radii = brute.traverse(batch, k)
        pool = np.vstack([centers, batch[picks]])
        seen = np.vstack([seen, batch])
        stands_for = np.array([bound] * len(centers) + [radii[-1]] * len(picks))
        thresholds = np.array([threshold] * len(centers) + [math.nan] * len(picks))
        kept, bound, threshold = update_centers(
            pool.T.copy(), stands_for, thresholds, k
        )
        centers = pool[kept]
        assert 1 <= len(np.unique(centers, axis=0)) == len(centers) <= k
        assert (
            brute.assign_to_centers(seen, centers)[1].max()
            <= bound
            <= 8 * brute.optimal_radius(seen, k)
        )
