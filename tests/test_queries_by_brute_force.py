"""Check queries without a SQL equivalent against brute-force results or their stated guarantees."""

from __future__ import annotations

import itertools
import math
import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from farfield.operators import traversal
from farfield.queries import (
    clustering,
    distances,
    feed,
    grid,
    layouts,
    learning,
    reports,
    upkeep,
)
from farfield.queries.settings import D, M
from tests import brute_force as brute
from tests.compare import assert_same_rows, normalize_rows


def load_points(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    return brute.to_arrays(brute.load(data_dir))


def load_feature_vectors(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    return brute.to_arrays(brute.load(data_dir, "feature_vectors", 16))


def load_point_cloud(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        [*row.values()]
        for row in pq.read_table(f"{data_dir}/scan_points.parquet").to_pylist()
    ]
    valid_rows = np.array([row for row in rows if brute.is_valid_point(row[1:], 3)])
    return valid_rows[:, 0].astype(int), valid_rows[:, 1:]


def load_center_layout(
    data_dir: str, name: str = "current"
) -> tuple[np.ndarray, np.ndarray]:
    return brute.to_arrays(brute.load(data_dir, "given_centers", layout=name))


def test_buckets_are_balanced_with_patterned_ids(spark, odd_dir):
    ids, points = load_points(odd_dir)
    rows = normalize_rows(clustering.bucket_points(spark, odd_dir))
    assert [row[:3] for row in rows] == list(zip(ids, *points.T))
    sizes = np.bincount([row[3] for row in rows], minlength=64)
    mean_size = len(ids) / 64
    assert (
        len(sizes) == 64
        and np.abs(sizes - mean_size).max() <= 5 * math.sqrt(mean_size) + 3
    )


def assert_farthest_first_traversal(
    centers: np.ndarray, points: np.ndarray, k: int
) -> None:
    """Assert that centers are chosen farthest-first, stopping at ``k`` or when no distinct points remain."""
    for i in range(1, len(centers)):
        assert (
            brute.assign_to_centers(centers[[i]], centers[:i])[1]
            == brute.assign_to_centers(points, centers[:i])[1].max()
            > 0
        )
    assert len(centers) == min(k, len(np.unique(points, axis=0)))


def test_stored_buckets_are_balanced_with_duplicate_rows_and_used_for_clustering(
    spark, odd_dir
):
    result_pdf = clustering.k_center_stored_split(spark, odd_dir).toPandas()

    def get_ranked_coords(pdf, rank_col: str) -> np.ndarray:
        ranked_pdf = pdf.dropna(subset=rank_col).sort_values(rank_col)
        assert ranked_pdf[rank_col].tolist() == list(range(1, len(ranked_pdf) + 1))
        return ranked_pdf[["x", "y", "z"]].to_numpy()

    points = result_pdf[["x", "y", "z"]].to_numpy()
    mean_size = len(result_pdf) / 64
    assert sorted(points.tolist()) == sorted(load_point_cloud(odd_dir)[1].tolist())
    assert (
        np.abs(np.bincount(result_pdf.bucket, minlength=64) - mean_size).max()
        <= 5 * math.sqrt(mean_size) + 3
    )
    for _, bucket_pdf in result_pdf.groupby("bucket"):
        assert_farthest_first_traversal(
            get_ranked_coords(bucket_pdf, "coreset_rank"), points[bucket_pdf.index], 50
        )
    centers = get_ranked_coords(result_pdf, "center_rank")
    assert_farthest_first_traversal(
        centers, points[result_pdf.coreset_rank.notna()], 50
    )
    assert set(result_pdf.radius) == {brute.assign_to_centers(points, centers)[1].max()}


def test_k_center_vectors_first_stage_is_single_pass_at_any_size(
    spark, odd_dir, any_limits, monkeypatch
):
    original_of_large_groups = traversal._Traversal.of_large_groups

    def guarded_of_large_groups(self, *args):
        assert "bucket" not in self.by
        return original_of_large_groups(self, *args)

    monkeypatch.setattr(
        traversal._Traversal, "of_large_groups", guarded_of_large_groups
    )
    ids, vectors = load_feature_vectors(odd_dir)
    ranks, center_ids, gaps, radii = zip(
        *normalize_rows(clustering.k_center_vectors(spark, odd_dir))
    )
    centers = vectors[np.searchsorted(ids, center_ids)]
    assert ranks == tuple(range(1, 33)) and set(radii) == {
        brute.assign_to_centers(vectors, centers)[1].max()
    }
    assert gaps == (
        None,
        *(
            brute.assign_to_centers(centers[[i]], centers[:i])[1][0]
            for i in range(1, 32)
        ),
    )
    assert list(gaps[1:]) == sorted(gaps[1:], reverse=True)
    assert radii[0] <= 4 * brute.traverse(vectors, 32)[1][-1] / 2


def test_outlier_report_vectors(spark, odd_dir):
    ids, vectors = load_feature_vectors(odd_dir)
    radius = brute.assign_to_centers(
        vectors, vectors[brute.two_stage_centers(ids, vectors, 200, 64)]
    )[1].max()
    counts = (
        len(set(brute.to_grid_cells(vectors, radius))),
        *brute.grid_totals(vectors, radius, M),
    )
    expected = [(M, 200, 64, len(ids), radius, *counts)]
    assert_same_rows(reports.outlier_report_vectors(spark, odd_dir), expected)


def test_two_level_centers(spark, odd_dir):
    ids, points = load_points(odd_dir)
    parent = brute.assign_to_centers(
        points, points[brute.two_stage_centers(ids, points, 20, 64)]
    )[0]
    expected = []
    for rank in range(20):
        member_ids, members = ids[parent == rank], points[parent == rank]
        children = brute.two_stage_centers(member_ids, members, 20, 64)
        child, distance = brute.assign_to_centers(members, members[children])
        expected += [
            (
                rank + 1,
                i + 1,
                member_ids[center_idx],
                (child == i).sum(),
                distance[child == i].max(),
            )
            for i, center_idx in enumerate(children)
        ]
    assert_same_rows(clustering.two_level_centers(spark, odd_dir), expected)


def test_density_hot_spots(spark, odd_dir):
    counts = Counter(brute.to_grid_cells(load_points(odd_dir)[1], D))
    n3, n7 = (
        {
            cell: sum(counts[nbr] for nbr in brute.neighborhood_cells(cell, radius))
            for cell in counts
        }
        for radius in (1, 3)
    )
    ranks = {
        cell: i
        for i, cell in enumerate(sorted(counts, key=lambda cell: (-n3[cell], cell)))
    }
    peaks = [
        c
        for c in ranks
        if all(
            ranks.get(nbr, math.inf) >= ranks[c]
            for nbr in brute.neighborhood_cells(c, 3)
        )
    ]
    expected = [
        (rank, *cell, counts[cell], n3[cell], n7[cell])
        for rank, cell in enumerate(peaks[:100], 1)
    ]
    assert_same_rows(grid.density_hot_spots(spark, odd_dir), expected)


def test_grid_outliers_3d(spark, odd_dir):
    scan_ids, points = load_point_cloud(odd_dir)
    cells = np.floor(points / (D / math.sqrt(12)))
    chebyshev_dist = np.abs(cells[:, None] - cells).max(axis=2)
    sparse, definite = (
        (chebyshev_dist <= radius).sum(axis=1) <= M for radius in (1, 4)
    )
    masks = {scan_id: scan_ids == scan_id for scan_id in scan_ids}
    expected = [
        (scan_id, mask.sum(), definite[mask].sum(), (sparse & ~definite)[mask].sum())
        for scan_id, mask in masks.items()
    ]
    assert_same_rows(grid.grid_outliers_3d(spark, odd_dir), expected)


def test_emerging_dense_cells(spark, odd_dir):
    readings = brute.load(odd_dir, "point_feed")
    known_counts = Counter(brute.to_grid_cells(load_points(odd_dir)[1], D))
    times_by_cell, expected = defaultdict(list), []
    for reading, cell in zip(
        readings, brute.to_grid_cells(brute.to_arrays(readings)[1], D)
    ):
        times_by_cell[cell].append(int(reading["event_time"].timestamp()) * 10**6)
    for cell, event_times in times_by_cell.items():
        feed_n3 = sum(
            len(times_by_cell.get(nbr, ())) for nbr in brute.neighborhood_cells(cell, 1)
        )
        known_n7 = sum(known_counts[nbr] for nbr in brute.neighborhood_cells(cell, 3))
        if known_n7 <= M < feed_n3:
            expected.append(
                (*cell, len(event_times), feed_n3, known_n7, min(event_times))
            )
    assert expected
    assert_same_rows(grid.emerging_dense_cells(spark, odd_dir), expected)


def test_outlier_class_changes(spark, odd_dir):
    def classify_points(state: dict) -> dict:
        valid = {
            point_id: coords
            for point_id, coords in state.items()
            if brute.is_valid_point(coords)
        }
        return defaultdict(
            lambda: "absent", zip(valid, brute.grid_classes([*valid.values()], D, M))
        )

    state = {row["id"]: row["coords"] for row in brute.load(odd_dir)}
    before = classify_points(state)
    changelog = pq.read_table(f"{odd_dir}/point_changes.parquet").to_pylist()
    for change in sorted(
        changelog, key=lambda change: (change["changed_at"], change["change_id"])
    ):
        if change["change_kind"] in ("upsert", "delete"):
            state[change["point_id"]] = (
                change["coords"] if change["change_kind"] == "upsert" else None
            )
    after = classify_points(state)
    expected = [(i, before[i], after[i]) for i in state if before[i] != after[i]]
    assert_same_rows(upkeep.outlier_class_changes(spark, odd_dir), expected)


def test_tune_outlier_parameters(spark, odd_dir):
    ids, points = load_points(odd_dir)
    reviews = pq.read_table(f"{odd_dir}/point_reviews.parquet").drop_null().to_pylist()
    rows = []
    for d, m in itertools.product([1.0, 2.5, 5.0, 10.0], [1, 3, 10, 30]):
        flagged = dict(zip(ids, brute.neighborhood_counts(points, d, 3) <= m))
        confusion = Counter(
            (r["fold"], flagged.get(r["point_id"]), r["is_anomaly"]) for r in reviews
        )
        f1 = (
            2
            * confusion[f, 1, 1]
            / max(1, 2 * confusion[f, 1, 1] + confusion[f, 1, 0] + confusion[f, 0, 1])
            for f in ("train", "test")
        )
        rows.append((d, m, *f1))
    best = max(rows, key=lambda row: row[2])
    assert_same_rows(
        learning.tune_outlier_parameters(spark, odd_dir),
        [(*row, row is best) for row in rows],
    )


def test_held_out_labels_do_not_leak_into_anomaly_scores(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/points.parquet", tmp_path)
    reviews = pq.read_table(f"{odd_dir}/point_reviews.parquet")
    flipped_labels = pc.xor(
        reviews["is_anomaly"], pc.not_equal(reviews["fold"], "train")
    )
    pq.write_table(
        reviews.set_column(1, "is_anomaly", flipped_labels),
        tmp_path / "point_reviews.parquet",
    )
    assert_same_rows(
        learning.anomaly_model(spark, str(tmp_path)),
        learning.anomaly_model(spark, odd_dir),
    )


def test_approx_occupied_cells_is_within_tolerance(spark, odd_dir):
    _, points = load_points(odd_dir)
    rows = normalize_rows(grid.approx_occupied_cells(spark, odd_dir))
    assert [row[0] for row in rows] == [0.25, 1, 2.5, 10, 100, 1000]
    for d, n_points, estimate in rows:
        assert n_points == len(points)
        assert estimate == pytest.approx(
            len(set(brute.to_grid_cells(points, d))), rel=0.05, abs=2
        )


def test_dense_cell_regions(spark, odd_dir, any_limits):
    _, points = load_points(odd_dir)
    is_dense = brute.neighborhood_counts(points, D, 1) > M
    dense_counts = Counter(brute.to_grid_cells(points[is_dense], D))
    regions = defaultdict(list)
    for cell, root in brute.connected_components(
        dense_counts, lambda cell: brute.neighborhood_cells(cell, 1)
    ).items():
        regions[root].append(cell)
    expected = [
        (*root, len(cells), sum(map(dense_counts.get, cells)), max(i), min(j), max(j))
        for root, cells in regions.items()
        for i, j in [zip(*cells)]
    ]
    assert_same_rows(grid.dense_cell_regions(spark, odd_dir), expected)


def test_centers_until_radius(spark, odd_dir, any_limits):
    ids, points = load_points(odd_dir)
    center_indices, radii = brute.traverse(points, 500)
    n_centers = next(i for i, radius in enumerate(radii) if radius <= radii[0] / 20) + 1
    expected = list(zip(range(1, n_centers + 1), ids[center_indices], radii))
    assert_same_rows(clustering.centers_until_radius(spark, odd_dir), expected)


def test_best_of_runs_reports_exact_radii_and_flags_smallest(spark, odd_dir):
    ids, points = load_points(odd_dir)
    runs = defaultdict(list)
    for run_no, *center in normalize_rows(
        clustering.k_center_best_of_runs(spark, odd_dir)
    ):
        runs[run_no].append(center)
    assert list(runs) == [1, 2, 3, 4, 5]
    assert len({centers[0][1] for centers in runs.values()}) > 1
    best_run = min(runs, key=lambda run_no: runs[run_no][0][2])
    for run_no, centers in runs.items():
        ranks, center_ids, radii, best_flags = zip(*centers)
        coords = points[np.searchsorted(ids, center_ids)]
        gaps = [
            brute.squared_distances(coords[:i], coords[i]).min() for i in range(1, 20)
        ]
        assert (
            ranks == tuple(range(1, 21))
            and gaps == sorted(gaps, reverse=True)
            and gaps[-1] > 0
        )
        assert set(radii) == {brute.assign_to_centers(points, coords)[1].max()}
        assert set(best_flags) == {run_no == best_run}


def test_outlier_budget_reports_exact_radius_and_coverage(spark, odd_dir):
    ids, points = load_points(odd_dir)
    center_ids, radii, n_covered = zip(
        *normalize_rows(clustering.k_center_with_outlier_budget(spark, odd_dir))
    )
    centers = points[np.searchsorted(ids, center_ids)]
    nearest, distance = brute.assign_to_centers(points, centers)
    assert 1 <= len(np.unique(centers, axis=0)) == len(center_ids) <= 20
    assert set(radii) == {np.sort(distance)[-101]}
    assert list(n_covered) == np.bincount(nearest[distance <= radii[0]]).tolist()


def test_distance_quantiles_have_rank_error_within_half_a_percent(spark, odd_dir):
    (_, points), (center_ids, centers) = load_points(odd_dir), load_center_layout(
        odd_dir
    )
    nearest, distance = brute.assign_to_centers(points, centers)
    rows = normalize_rows(layouts.approx_distance_quantiles(spark, odd_dir))
    assert [row[0] for row in rows] == sorted(set(center_ids[nearest]))
    for center_id, n_points, radius, *estimates in rows:
        cluster_dists = distance[center_ids[nearest] == center_id]
        assert (n_points, radius) == (len(cluster_dists), cluster_dists.max())
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in cluster_dists
            assert (
                (cluster_dists <= estimate).mean()
                >= quantile - 0.005
                >= (cluster_dists < estimate).mean() - 0.01
            )


def test_refine_centers_by_means(spark, odd_dir):
    (_, points), (center_ids, centers) = load_points(odd_dir), load_center_layout(
        odd_dir
    )
    for _ in range(10):
        nearest, _ = brute.assign_to_centers(points, centers)
        for i in set(nearest):
            centers[i] = points[nearest == i].mean(axis=0)
    sizes = np.bincount(
        brute.assign_to_centers(points, centers)[0], minlength=len(centers)
    )
    expected = list(zip(center_ids, *centers.T, sizes))
    assert_same_rows(layouts.refine_centers_by_means(spark, odd_dir), expected)


def test_enclosing_circles_are_within_one_percent_of_minimum_radius(spark, odd_dir):
    (_, points), (center_ids, centers) = load_points(odd_dir), load_center_layout(
        odd_dir
    )
    nearest, distance = brute.assign_to_centers(points, centers)
    rows = normalize_rows(layouts.enclosing_circles(spark, odd_dir))
    assert [row[0] for row in rows] == sorted(set(center_ids[nearest]))
    for center_id, n_points, radius_before, x, y, radius_after in rows:
        in_cluster = center_ids[nearest] == center_id
        assert (n_points, radius_before) == (
            in_cluster.sum(),
            distance[in_cluster].max(),
        )
        assert radius_after == math.sqrt(
            brute.squared_distances(points[in_cluster], (x, y)).max()
        )
        assert radius_after <= min(
            radius_before, 1.01 * brute.smallest_circle_radius(points[in_cluster])
        )


def test_greedy_coverage_centers(spark, odd_dir, any_limits):
    expected = brute.greedy_max_coverage(
        load_points(odd_dir)[1], *load_center_layout(odd_dir, "candidates"), 2000, 20
    )
    assert_same_rows(layouts.greedy_coverage_centers(spark, odd_dir), expected)


def test_nearest_known_point(spark, odd_dir, any_limits):
    ids, points = load_points(odd_dir)
    expected = []
    for reading in brute.load(odd_dir, "point_feed"):
        sq_dists = brute.squared_distances(points, reading["coords"])
        expected.append(
            (reading["id"], ids[sq_dists.argmin()], math.sqrt(sq_dists.min()))
        )
    assert_same_rows(distances.nearest_known_point(spark, odd_dir), expected)


def test_top_isolated_points(spark, odd_dir, any_limits):
    ids, points = load_points(odd_dir)
    isolation = brute.isolation(points, 10)
    top_indices = np.argsort(-isolation, kind="stable")[:100]
    expected = list(zip(range(1, 101), ids[top_indices], isolation[top_indices]))
    assert_same_rows(distances.top_isolated_points(spark, odd_dir), expected)


def test_suggested_distances_yield_target_outlier_percentages(spark, odd_dir):
    isolation = brute.isolation(load_points(odd_dir)[1], 10)
    rows = normalize_rows(distances.distance_for_outlier_share(spark, odd_dir))
    assert [row[0] for row in rows] == [1, 5, 10]
    for percent, d in rows:
        assert 100 * (isolation > d).mean() <= percent + 0.5
        assert 100 * (isolation >= d).mean() >= percent - 0.5


def test_local_outlier_factor(spark, odd_dir, any_limits):
    ids, points = load_points(odd_dir)
    _, first_idx, counts = np.unique(
        points + 0.0, axis=0, return_index=True, return_counts=True
    )
    counts = counts[np.argsort(first_idx)]
    first_idx = np.sort(first_idx)
    locations = points[first_idx]
    knn = np.array(
        [
            np.argsort(brute.squared_distances(locations, p), kind="stable")[
                1:11
            ].copy()
            for p in locations
        ]
    )
    knn_dists = np.sqrt(
        [
            brute.squared_distances(locations[row], location)
            for location, row in zip(locations, knn)
        ]
    )
    density = 1 / np.maximum(knn_dists, knn_dists[knn, -1]).mean(axis=1)
    expected = list(
        zip(
            ids[first_idx],
            counts,
            knn_dists[:, -1],
            density[knn].mean(axis=1) / density,
        )
    )
    assert_same_rows(distances.local_outlier_factor(spark, odd_dir), expected)


def test_density_clusters(spark, odd_dir, any_limits):
    ids, points = load_points(odd_dir)
    neighbors = brute.neighbor_lists(points, D)
    core_indices = [i for i, row in enumerate(neighbors) if len(row) > M]
    components = brute.connected_components(
        core_indices, lambda i: neighbors[i].tolist()
    )
    expected = []
    for i, row in enumerate(neighbors):
        adjacent_clusters = [
            ids[components[nbr]] for nbr in row.tolist() if nbr in components
        ]
        role = "core" if i in components else "border" if adjacent_clusters else "noise"
        expected.append((ids[i], role, min(adjacent_clusters, default=None)))
    assert_same_rows(distances.density_clusters(spark, odd_dir), expected)


def test_peel_outliers(spark, odd_dir, any_limits):
    ids, points = load_points(odd_dir)
    neighbors, active, expected, iteration = (
        brute.neighbor_lists(points, D),
        np.ones(len(ids), bool),
        [],
        0,
    )
    while to_remove := [
        i for i in np.flatnonzero(active) if active[neighbors[i]].sum() <= M
    ]:
        iteration += 1
        active[to_remove] = False
        expected += [(ids[i], iteration) for i in to_remove]
    assert_same_rows(distances.peel_outliers(spark, odd_dir), expected)


def test_spaced_point_net_satisfies_separation_and_coverage(spark, odd_dir, any_limits):
    ids, points = load_points(odd_dir)
    rows = normalize_rows(distances.spaced_point_net(spark, odd_dir))
    net_ids = np.unique([row[1] for row in rows])
    net_points = points[np.searchsorted(ids, net_ids)]
    assert all(len(row) == 1 for row in brute.neighbor_lists(net_points, D))
    nearest, distance = brute.assign_to_centers(points, net_points)
    assert distance.max() <= D
    assert rows == list(zip(ids, net_ids[nearest], distance))


def test_vector_outlier_shares(spark, odd_dir, any_limits):
    isolation = brute.isolation(load_feature_vectors(odd_dir)[1], 10)
    expected = [(d, len(isolation), (isolation > d).mean()) for d in (1.0, 1.5, 3.0)]
    assert_same_rows(distances.approx_outlier_share(spark, odd_dir), expected)


def test_approx_vector_isolation_is_upper_bound_within_ten_percent(
    spark, odd_dir, any_limits
):
    ids, vectors = load_feature_vectors(odd_dir)
    result_ids, estimate = map(
        np.array,
        zip(*normalize_rows(distances.approx_vector_isolation(spark, odd_dir))),
    )
    exact = brute.isolation(vectors, 10)
    assert result_ids.tolist() == ids.tolist()
    assert (exact <= estimate).all() and (estimate <= 1.1 * exact).all()


def test_principal_plane_outliers(spark, odd_dir):
    ids, vectors = load_feature_vectors(odd_dir)
    centered = vectors - vectors.mean(axis=0)
    axes = np.linalg.svd(centered, full_matrices=False).Vh[:2]
    axes *= np.sign([[axis[np.abs(axis).argmax()]] for axis in axes])
    result_ids, x, y, classes = zip(
        *normalize_rows(distances.principal_plane_outliers(spark, odd_dir))
    )
    assert list(result_ids) == ids.tolist()
    np.testing.assert_allclose([x, y], axes @ centered.T, atol=1e-9)
    assert list(classes) == brute.grid_classes(np.column_stack([x, y]), 1.5, M)


def test_anomaly_model_matches_density_baseline_auc_on_test_fold(spark, odd_dir):
    ids, points = load_points(odd_dir)
    result_ids, scores = map(
        np.array, zip(*normalize_rows(learning.anomaly_model(spark, odd_dir)))
    )
    assert (
        result_ids.tolist() == ids.tolist() and 0 <= scores.min() <= scores.max() <= 1
    )
    test_labels = {
        row["point_id"]: row["is_anomaly"]
        for row in pq.read_table(f"{odd_dir}/point_reviews.parquet").to_pylist()
        if row["fold"] == "test" and row["is_anomaly"] is not None
    }
    is_test = np.isin(ids, list(test_labels))
    y_true = np.array([test_labels[point_id] for point_id in ids[is_test]])
    baseline_auc = brute.roc_auc(
        -brute.neighborhood_counts(points, D, 3)[is_test], y_true
    )
    assert brute.roc_auc(scores[is_test], y_true) >= baseline_auc - 0.03


def test_prototype_classifier_meets_nearest_centroid_baseline_on_test_fold(
    spark, odd_dir
):
    rows = brute.load(odd_dir, "feature_vectors", 16)
    ids, vectors = brute.to_arrays(rows)
    labels = np.array([row["class_name"] or "" for row in rows])
    is_train, is_test = (
        np.array(
            [row["fold"] == fold and row["class_name"] is not None for row in rows]
        )
        for fold in ("train", "test")
    )
    result_ids, prototype_ids, predicted = zip(
        *normalize_rows(learning.prototype_classifier(spark, odd_dir))
    )
    prototypes = np.searchsorted(ids, np.unique(prototype_ids))
    nearest, _ = brute.assign_to_centers(vectors, vectors[prototypes])
    assert (
        list(result_ids) == ids.tolist()
        and list(prototype_ids) == ids[prototypes][nearest].tolist()
    )
    assert len(prototypes) <= 500 and is_train[prototypes].all()
    votes = [
        Counter(sorted(labels[is_train & (nearest == i)]))
        for i in range(len(prototypes))
    ]
    assert list(predicted) == [votes[i].most_common(1)[0][0] for i in nearest]

    classes = np.unique(labels[is_train])
    centroids = [
        vectors[is_train & (labels == label)].mean(axis=0) for label in classes
    ]
    baseline_accuracy = (
        classes[brute.assign_to_centers(vectors, centroids)[0]] == labels
    )[is_test].mean()
    assert (np.array(predicted) == labels)[is_test].mean() >= baseline_accuracy


def test_stream_k_center_covers_all_readings(spark, odd_dir):
    ids, readings = brute.to_arrays(brute.load(odd_dir, "point_feed"))
    center_ids, x, y, bounds = zip(
        *normalize_rows(feed.stream_k_center(spark, odd_dir))
    )
    centers = readings[np.searchsorted(ids, center_ids)]
    assert (
        np.array_equal(centers.T, [x, y])
        and len(np.unique(centers, axis=0)) == len(center_ids) <= 50
    )
    optimum_lower_bound = brute.traverse(readings, 50)[1][-1] / 2
    assert len(set(bounds)) == 1
    assert (
        brute.assign_to_centers(readings, centers)[1].max()
        <= bounds[0]
        <= 8 * optimum_lower_bound
    )
