"""Failure recovery and idempotency of jobs that persist state to storage."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from farfield.functions.frames import add_columns, create_local_df
from farfield.operators.grid import cell_counts
from farfield.operators.kcenter import build_coreset, build_weighted_coreset
from farfield.plans import restartable
from farfield.plans.changes import CellHistogram, PointTable
from farfield.plans.daily import DailyReports
from farfield.plans.models import AnomalyModel, KCenterModel, PrototypeClassifier
from farfield.plans.report import outlier_report, read_reports, write_report
from farfield.plans.splits import write_bucketed_points
from farfield.queries.upkeep import MERGED_POINTS_SQL
from farfield.sources import stored, tables
from farfield.sources.stored import AppendOnlyTable, KeyedTable, publish, read_published
from tests.compare import assert_same_rows, normalize_rows, run_sql
from tests.made_up import make_points_df
from tests.stops import stopping_before_commit

SAMPLE_POINTS = [(i * (i % 3 - 1), i * i % 17) for i in range(40)]


def list_commit_markers(directory: Path) -> set[str]:
    return {
        marker.name for marker in directory.rglob(f"{stored.COMMIT_MARKER_DIR}/[!.]*")
    }


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(spark.range(50).filter("assert_true(id < 49) IS NULL"), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 2
    publish(spark.range(3), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3


def test_append_is_idempotent_per_revision(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().isEmpty()
    for revision in (0, 2, 2):
        table.append(spark.range(revision + 1), revision)
    assert (
        table.read().count(),
        table.last_added().count(),
        table.next_revision(),
    ) == (4, 3, 3)


def test_compaction_preserves_keyed_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 3)
    table, expected = (
        KeyedTable(spark, str(tmp_path), "key INT, n INT", ["key"], live="n > 0"),
        {},
    )
    for revision, change in enumerate(
        [{1: 1, 2: 1}, {1: 0}, {1: 5, 3: 1}, {2: 0}, {3: 7}]
    ):
        table.upsert(create_local_df(spark, change.items(), table.schema), revision)
        table.upsert(create_local_df(spark, [(9, 9)], table.schema), revision)
        expected = {key: n for key, n in (expected | change).items() if n}
        assert dict(normalize_rows(table.read())) == expected
    assert [commit.generation for commit in table.commits.unmerged()] == [1, 0]
    assert normalize_rows(table.changes(3)) == [(2, 0)]


def test_compaction_skips_older_generations_and_keeps_tombstones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 1)
    table = KeyedTable(
        spark, str(tmp_path), "key INT, n INT", ["key"], live="n > 0", part="key DIV 2"
    )
    for revision in range(7):
        table.upsert(
            create_local_df(spark, [(revision, 1), (revision - 4, 0)], table.schema),
            revision,
        )
    assert [commit.generation for commit in table.commits.unmerged()] == [2, 1, 0]
    assert normalize_rows(table.read()) == [(3, 1), (4, 1), (5, 1), (6, 1)]
    assert normalize_rows(table.read({2})) == [(4, 1), (5, 1)]
    assert all("/part=2/" in path for path in table.read({2}).inputFiles())


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_write_report_is_idempotent_per_run_id(spark, tmp_path, format):
    for n_points, run_id in [(1, "a"), (2, "a"), (3, "b")]:
        write_report(
            create_local_df(spark, [(n_points,)], "n_points BIGINT"),
            str(tmp_path),
            format,
            run_id,
        )
    assert normalize_rows(read_reports(spark, str(tmp_path), format)) == [(1,), (3,)]


def test_interrupted_report_resumes_after_last_committed_stage(
    spark, tmp_path, monkeypatch
):
    points = make_points_df(spark, SAMPLE_POINTS)
    work_dir = tmp_path / "work"
    reports_dir = f"{tmp_path}/reports"

    def run(df=points, m=2, k=4):
        return restartable.run_restartable_report(
            df, m, k, 3, str(work_dir), reports_dir
        )

    with stopping_before_commit(monkeypatch, "/radius-"):
        run()
    markers_before = list_commit_markers(work_dir)
    assert len(markers_before) == 2
    assert_same_rows(run(), outlier_report(points, 2, 4, 3).drop("centers"))
    assert len(list_commit_markers(work_dir) - markers_before) == 2

    run(points.repartition(3))
    run(m=5)
    assert (
        len(list_commit_markers(work_dir)) == 4
        and read_reports(spark, reports_dir).count() == 2
    )
    assert_same_rows(run(k=2), outlier_report(points, 2, 2, 3).drop("centers"))
    assert len(list_commit_markers(work_dir)) == 8


def test_coreset_reuses_stored_bucket_assignments(spark, tmp_path):
    points = add_columns(make_points_df(spark, SAMPLE_POINTS), point_id="4 * point_id")
    with pytest.raises(ValueError, match="at least 1"):
        write_bucketed_points(points, 0, str(tmp_path))
    buckets = dict(
        normalize_rows(
            write_bucketed_points(points, 4, str(tmp_path)).select("point_id", "bucket")
        )
    )
    coreset = build_coreset(read_published(spark, str(tmp_path)), 2).collect()
    assert len(coreset) == 8 and all(
        row.bucket == buckets[row.point_id] for row in coreset
    )
    assert len(list(tmp_path.glob("*/bucket=*"))) == 4
    weights = build_weighted_coreset(read_published(spark, str(tmp_path)), 1, 4).select(
        "bucket", "weight"
    )
    assert dict(normalize_rows(weights)) == Counter(buckets.values())


def test_different_inputs_have_different_fingerprints(spark):
    variants = [SAMPLE_POINTS, [*SAMPLE_POINTS[:-1], (0, 0.5)], SAMPLE_POINTS[::-1], []]
    assert (
        len(
            {
                restartable.fingerprint(make_points_df(spark, coords))
                for coords in variants
            }
        )
        == 4
    )


def test_merge_is_unaffected_by_order_batching_replays_and_failures(
    spark, odd_dir, tmp_path, monkeypatch
):
    original, changes = (
        tables.read_table(spark, odd_dir, t) for t in ("points", "point_changes")
    )
    points = PointTable(spark, f"{tmp_path}/rows")
    histogram = CellHistogram(spark, f"{tmp_path}/h", 2.5)
    points.create(original)
    with stopping_before_commit(monkeypatch, "/rows/"):
        points.merge(changes)
    assert points.read().filter("origin = 'kept'").count() == original.count()

    points.merge(changes.filter("change_id >= 250"))
    histogram.catch_up(points)
    points.merge(changes.filter("change_id < 250"))
    with stopping_before_commit(monkeypatch, "/h/"):
        histogram.catch_up(points)
    histogram.catch_up(points)
    expected = run_sql(MERGED_POINTS_SQL, odd_dir).drop_columns(["x", "y"])
    assert_same_rows(points.read().drop("coords"), expected)
    assert_same_rows(
        histogram.read(), cell_counts(tables.filter_valid_points(points.read()), 2.5)
    )

    markers_before = list_commit_markers(tmp_path)
    points.merge(changes)
    histogram.catch_up(points)
    assert list_commit_markers(tmp_path) == markers_before


def test_incremental_load_recomputes_only_days_with_new_readings(
    spark, tmp_path, monkeypatch
):
    feed = make_points_df(spark, SAMPLE_POINTS).selectExpr(
        "point_id AS reading_id",
        "timestamp_seconds(point_id % 3 * 86400) AS event_time",
        "coords",
    )
    daily = DailyReports(spark, str(tmp_path), m=2, k=2, l=2)
    daily.load(feed.filter("reading_id < 39"))
    with stopping_before_commit(monkeypatch, "m2_k2_l2"):
        daily.load(feed.filter("reading_id > 30"))
    daily.load(feed.filter("reading_id > 30"))
    assert [str(row.event_day) for row in daily.reports.changes(1).collect()] == [
        "1970-01-01"
    ]
    assert [row[1] for row in normalize_rows(daily.read())] == [14, 13, 13]

    markers_before = list_commit_markers(tmp_path)
    daily.load(feed)
    assert list_commit_markers(tmp_path) == markers_before


def test_kcenter_model_round_trip_preserves_params_and_labels(spark, tmp_path):
    points = make_points_df(spark, SAMPLE_POINTS)
    fitted = KCenterModel.fit(points, 4, 3)
    fitted.save(str(tmp_path))
    loaded = KCenterModel.load(spark, str(tmp_path))
    labels = loaded.label(points).toArrow()
    assert_same_rows(labels, fitted.label(points))
    radius = max(labels["distance"].to_pylist())
    assert (
        normalize_rows(loaded.table.select("k", "l", "radius")) == [(4, 3, radius)] * 4
    )


def test_models_without_training_data_return_default_predictions(spark):
    points = make_points_df(spark, SAMPLE_POINTS)
    labels = create_local_df(
        spark, [(0, None), (999, True)], "point_id BIGINT, is_anomaly BOOLEAN"
    )
    scores = AnomalyModel.fit(points, labels, 2.5).score(points)
    assert [row.score for row in scores.collect()] == [0.5] * 40
    untrained = PrototypeClassifier.fit(
        add_columns(points, class_name="'a'").limit(0), 5, dim=2
    )
    assert [
        row.predicted_class for row in untrained.classify(points, dim=2).collect()
    ] == [None] * 40
