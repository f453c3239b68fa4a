"""Per-task memory usage of neighbor searches on data where bounding-box pruning is ineffective."""

from __future__ import annotations

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from farfield import limits
from farfield.kernels import kdtree
from farfield.kernels.batches import rebatch_by_group
from farfield.kernels.kdtree import BoundingBoxes, KdTree
from farfield.operators.isolation import neighbor_counts, outlier_shares
from farfield.operators.locations import axis_names
from farfield.operators.neighbors import _NearestNeighborKernels
from farfield.operators.tiles import Tile
from tests import brute_force as brute
from tests.compare import normalize_rows
from tests.made_up import make_points_df
from tests.sessions import settings

DIM = 16
AXES = axis_names(DIM)
MB = 1 << 20


def make_random_coords(n: int) -> np.ndarray:
    return np.random.default_rng(n).random((DIM, n))


def make_location_batch(coords: np.ndarray) -> pa.RecordBatch:
    ids = np.arange(coords.shape[1])
    columns = [ids, np.ones_like(ids), np.full(len(ids), np.inf), *coords]
    return pa.record_batch(columns, ["point_id", "n", "_reach", *AXES])


def make_nearest_steps_with_overlapping_tiles(n_tiles: int) -> _NearestNeighborKernels:
    low = np.zeros((DIM, n_tiles))
    ones = np.ones(n_tiles, dtype=np.int64)
    boxes = BoundingBoxes(n_tiles, np.arange(n_tiles), low, low + 1, ones)
    return _NearestNeighborKernels(
        AXES, ["point_id", "n", *AXES], boxes, ones, 11, True, np.inf, 1.0
    )


def test_tree_search_memory_is_bounded_when_no_leaf_is_pruned(monkeypatch):
    monkeypatch.setattr(kdtree, "PRODUCT_LEAF_POINTS", 8)
    points = make_random_coords(2000)
    queries = make_random_coords(8000)
    tree = KdTree(points)
    tracemalloc.start()
    try:
        counts = tree.weight_within(queries, 1.5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts.tolist() == [
        (brute.squared_distances(points.T, query) <= 1.5).sum() for query in queries.T
    ]
    assert peak_bytes < 32 * MB


@pytest.mark.parametrize("box_pairs", [1, 100])
def test_query_is_not_split_across_chunks(monkeypatch, box_pairs):
    boxes = KdTree(make_random_coords(5000)[:2]).boxes
    queries = make_random_coords(200)[:2]
    search_bounds = np.linspace(0, 1, 200)
    expected, enclosed = np.zeros((2, 200), dtype=np.int64)
    (unchunked_pairs,) = boxes.reached(queries, search_bounds, expected)
    monkeypatch.setattr(kdtree, "BOX_PAIRS", box_pairs)
    chunks = []
    for query_idx, leaf_idx in boxes.reached(queries, search_bounds, enclosed):
        assert len(query_idx) <= box_pairs or len(set(query_idx)) == 1
        assert np.array_equal(enclosed[query_idx], expected[query_idx])
        chunks.append((query_idx, leaf_idx))
    assert np.array_equal(np.hstack(chunks), unchunked_pairs) and np.array_equal(
        enclosed, expected
    )


def test_batch_size_is_bounded_when_routing_to_many_tiles():
    coords = make_random_coords(4000)
    routed_batches = make_nearest_steps_with_overlapping_tiles(256).route(
        make_location_batch(coords), coords
    )
    row_counts, byte_sizes = zip(
        *((len(batch), batch.nbytes) for batch in routed_batches)
    )
    assert sum(row_counts) == 4000 * 256 and max(byte_sizes) < 32 * MB


def test_result_batch_size_is_bounded_for_many_queries():
    tile = Tile(0, make_location_batch(make_random_coords(50)), AXES)
    queries = make_location_batch(make_random_coords(50_000))
    result_batches = list(
        tile.receive(queries, make_nearest_steps_with_overlapping_tiles(2).candidates)
    )
    assert max(batch.nbytes for batch in result_batches) < 16 * MB
    assert sorted(pa.concat_batches(result_batches)["point_id"].to_pylist()) == list(
        range(50_000)
    )


def test_rebatching_large_group_releases_input_batches():
    batch_refs = []

    def generate_batches():
        for i in range(40):
            batch = pa.record_batch({"key": pa.repeat(i // 20, 10_000)})
            batch_refs.append(weakref.ref(batch))
            yield batch

    for group in rebatch_by_group(generate_batches(), ["key"]):
        assert (
            len(group) == 200_000 and sum(ref() is not None for ref in batch_refs) <= 1
        )


def test_searches_are_exact_when_no_tile_is_pruned(spark):
    coords = make_random_coords(2400).T
    coords = np.vstack([coords, coords[:100], coords[:5].repeat(12, axis=0)])
    points = make_points_df(spark, coords)
    isolation = brute.isolation(coords, 10)
    with settings(spark, {limits.TASK_VALUES_KEY: 2_000}):
        counts = normalize_rows(neighbor_counts(points, 1.3, DIM).drop("coords"))
        shares = normalize_rows(outlier_shares(points, [0.9, 1, 1.1], 10, DIM))
    assert counts == list(enumerate(map(len, brute.neighbor_lists(coords, 1.3))))
    assert shares == [(d, (isolation > d).mean(), len(coords)) for d in (0.9, 1, 1.1)]
