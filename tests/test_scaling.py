"""Tests for physical plans and for code paths that only run on large or skewed data."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest

from farfield import limits
from farfield.functions.frames import aggregate, create_local_df
from farfield.operators import quantiles, tiles
from farfield.operators.components import merge_connected_labels
from farfield.operators.crowds import DensitySplit
from farfield.operators.density import density_clusters
from farfield.operators.isolation import (
    isolation_scores,
    most_isolated,
    neighbor_counts,
    outlier_shares,
)
from farfield.operators.locations import Locations
from farfield.operators.neighbors import kth_distance
from farfield.operators.patches import PATCH_COLUMNS, replicate_to_patches
from farfield.operators.shuffles import join_lookup
from farfield.queries import clustering, distances, grid, layouts
from farfield.sources.point_files import read_points
from farfield.sources.scratch import materialize, get_checkpoint_dir, store
from tests import brute_force as brute
from tests.compare import normalize_rows
from tests.made_up import make_points_df
from tests.sessions import settings

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        with settings(spark, AQE_DISABLED_CONF):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def count_rows_per_task(df) -> list[int]:
    counts_df = aggregate(
        df.selectExpr("spark_partition_id() AS task"), ["task"], n="count(*)"
    )
    return [row.n for row in counts_df.collect()]


def test_approx_outliers_scans_one_column_once_without_python_udfs(plan_of):
    plan = plan_of(grid.approx_outliers)
    assert (
        plan.count("FileScan") == 1
        and "ReadSchema: struct<coords:array<double>>" in plan
    )
    assert "Python" not in plan and "Arrow" not in plan and "Broadcast" not in plan


def test_nearest_center_does_not_shuffle_points(plan_of):
    plan = plan_of(layouts.nearest_center)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_coreset_uses_one_shuffle_with_balanced_partitions(spark, sample_dir, plan_of):
    assert plan_of(clustering.coreset).count("Exchange") == 1
    with settings(spark, {limits.TASK_VALUES_KEY: 5_000}):
        assert count_rows_per_task(clustering.coreset(spark, sample_dir)) == [400] * 8


@pytest.mark.parametrize(
    "query", [distances.exact_outliers, distances.close_location_pairs]
)
def test_distance_joins_are_equi_joins(plan_of, query):
    plan = plan_of(query)
    assert (
        "SortMergeJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_distributes_hot_key_without_changing_result(spark, how):
    skewed_df = spark.range(6000).selectExpr("IF(id % 3 = 2, id, id % 3) AS key", "id")
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    with settings(spark, AQE_DISABLED_CONF | {limits.HOT_ROWS_KEY: 200}):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
        assert max(count_rows_per_task(joined_df)) < 1000
        assert normalize_rows(joined_df) == normalize_rows(
            skewed_df.join(lookup_df, "key", how)
        )


def test_join_lookup_distributes_hot_key_with_duplicate_rows(spark, tmp_path):
    for part in range(50):
        (tmp_path / f"{part}.csv").write_text(
            "1,1\n" * 80 + "".join(f"{x},{part}\n" for x in range(40))
        )
    points_df = read_points(spark, str(tmp_path))
    with settings(
        spark,
        AQE_DISABLED_CONF
        | {limits.HOT_ROWS_KEY: 200, "spark.sql.files.minPartitionNum": 50},
    ):
        row_counts = count_rows_per_task(
            join_lookup(
                points_df, points_df.select("point_id").distinct(), ["point_id"]
            )
        )
    assert sum(row_counts) == 6000 and max(row_counts) < 1500


def test_store_keeps_size_estimate_bounded_across_iterations(spark):
    state_df = spark.range(10)
    for _ in range(3):
        state_df = store(state_df.join(state_df, "id"))
    assert (
        state_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000
    )


def test_graphs_exceeding_task_limit_are_contracted(spark):
    path = np.random.default_rng(0).permutation(150).tolist()
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 1000)),
        (7000, 7000),
    ]
    nodes = [*path, *range(900, 1001), 7000]
    nodes_df = create_local_df(spark, zip(nodes, nodes), "node BIGINT, label BIGINT")
    with settings(spark, {limits.TASK_VALUES_KEY: 160, limits.HOT_ROWS_KEY: 80}):
        labeled_df = merge_connected_labels(
            nodes_df, create_local_df(spark, edges, "a BIGINT, b BIGINT")
        )
        labels = dict(normalize_rows(labeled_df.select("node", "label")))
    assert labels == {
        node: 0 if node < 900 else 900 if node <= 1000 else node for node in nodes
    }


def test_neighbor_counts_are_exact_for_dense_region_spanning_many_tiles(spark):
    rng = np.random.default_rng(2)
    coords = np.vstack([rng.uniform(0, 0.5, (1200, 2)), rng.uniform(-2, 2, (300, 2))])
    with settings(spark, {limits.TASK_VALUES_KEY: 400}):
        actual = normalize_rows(
            neighbor_counts(make_points_df(spark, coords), 1.0).drop("coords")
        )
    assert actual == list(enumerate(map(len, brute.neighbor_lists(coords, 1.0))))


def test_isolation_scores_stay_within_approximation_factor_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "VISITORS_AT_A_TIME", 40)
    coords = np.random.default_rng(6).standard_t(2, (1500, 6))
    with settings(spark, {limits.TASK_VALUES_KEY: 3_000}):
        scores_df = isolation_scores(
            make_points_df(spark, coords), 4, dim=6, slack=1.3
        ).drop("coords")
        ratios = np.array(
            [row[1] for row in normalize_rows(scores_df)]
        ) / brute.isolation(coords, 4)
    assert ratios.min() == 1 < ratios.max() <= 1.3


def test_cross_tile_search_is_pruned_to_top_n_candidates(spark):
    coords = np.random.default_rng(7).uniform(0, 150, (3000, 2)).round()
    points_df = make_points_df(spark, coords)
    isolation = brute.isolation(coords, 4)
    with settings(spark, {limits.TASK_VALUES_KEY: 3_000}):
        locations = Locations.of(points_df)
        assert kth_distance(locations, locations, 5, top=20).count() < 300
        actual = normalize_rows(
            most_isolated(points_df, 4, 20).select(
                "isolation_rank", "point_id", "isolation"
            )
        )
    top_ids = np.argsort(-isolation, kind="stable")[:20]
    assert actual == [
        (rank, point_id, isolation[point_id])
        for rank, point_id in enumerate(top_ids, 1)
    ]


def test_outlier_shares_are_exact_on_large_lattice(spark):
    lattice_df = spark.range(300**2).selectExpr(
        "id AS point_id", "array(id % 300D, id DIV 300) AS coords"
    )
    shares = normalize_rows(outlier_shares(lattice_df, [0.5, 1, 1.5], 4, dim=2))
    assert shares == [
        (d, n / 300**2, 300**2) for d, n in [(0.5, 300**2), (1, 4 * 299), (1.5, 4)]
    ]


def test_density_split_keeps_patches_small_in_dense_regions(spark):
    coords = np.random.default_rng(8).uniform(0, 50, (80_000, 2))
    points_df = make_points_df(spark, [*coords, (52, 25), (60, 60)])
    patches_df = replicate_to_patches(
        DensitySplit.of(Locations.of(points_df), 2.5, 50).sparse, 2.5, 2
    )
    assert (
        max(
            row.n
            for row in aggregate(patches_df, PATCH_COLUMNS, n="count(*)").collect()
        )
        < 2000
    )
    role_counts_df = aggregate(
        density_clusters(points_df, 2.5, 50), ["point_role", "cluster_id"], n="count(*)"
    )
    assert normalize_rows(role_counts_df) == [
        ("border", 0, 1),
        ("core", 0, 80_000),
        ("noise", None, 1),
    ]


def test_exact_percentile_converges_to_single_value(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BINS", 16)
    groups = {
        None: [*np.random.default_rng(0).exponential(1, 333)],
        1: [2.0] * 9 + [5.0],
        2: [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result_df = quantiles.exact_percentile(
        create_local_df(spark, rows, "g INT, v DOUBLE"), ["g"], "v", 90
    )
    assert normalize_rows(result_df) == [
        (None, sorted(groups[None])[299]),
        (1, 2.0),
        (2, 4.0),
    ]


def test_materialize_uses_shared_checkpoint_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        get_checkpoint_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
