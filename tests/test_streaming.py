"""Streaming jobs must produce exact results with incremental input and mid-batch failures."""

from __future__ import annotations

import itertools

import pyarrow.parquet as pq
import pytest

from farfield.queries import feed, sql_parts
from farfield.queries.settings import D, M
from farfield.sources import stored, tables
from farfield.sources.point_files import stream_lines
from farfield.sources.stored import read_folders
from farfield.streaming import alerts
from farfield.streaming.alerts import IsolationAlerts, isolated_readings
from farfield.streaming.centers import (
    AssignReadings,
    MaintainCenters,
    TrackClusterRadius,
)
from farfield.streaming.grids import (
    HourlyCellCounts,
    IngestPointFiles,
    NovelReadings,
    WindowOutliers,
)
from farfield.streaming.job import FeedJob, read_feed_stream
from tests import brute_force as brute
from tests.compare import assert_same_rows, normalize_rows, run_sql
from tests.sessions import settings
from tests.stops import stopping_before_commit


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, monkeypatch):
    """Run a new job instance on each half of the feed; the second run fails before a commit and is retried."""
    feed_table = pq.read_table(f"{odd_dir}/point_feed.parquet")
    input_dir = tmp_path / "inbox"
    halves = [
        feed_table.slice(0, len(feed_table) // 2),
        feed_table.slice(len(feed_table) // 2),
    ]
    input_dir.mkdir()

    def run(make_job, failing_table: str, newest_first: bool = False):
        def run_job():
            job = make_job(f"{tmp_path}/job")
            job.catch_up(read_feed_stream(spark, str(input_dir)))
            return job

        first, second = reversed(halves) if newest_first else halves
        pq.write_table(first, input_dir / "1.parquet")
        run_job()
        pq.write_table(second, input_dir / "2.parquet")
        with stopping_before_commit(monkeypatch, f"/job/{failing_table}/"):
            run_job()
        return run_job()

    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield run


@pytest.fixture
def centers(spark, odd_dir):
    return tables.read_layout(spark, odd_dir, "current")


def test_assignments_are_written_exactly_once(odd_dir, centers, deliver):
    job = deliver(
        lambda path: AssignReadings(path, centers), "assignments", newest_first=True
    )
    assert_same_rows(
        job.assignments.read(), run_sql(feed.READING_ASSIGNMENTS_SQL, odd_dir)
    )


def test_daily_radii_include_late_readings(odd_dir, centers, deliver):
    job = deliver(
        lambda path: TrackClusterRadius(path, centers), "days", newest_first=True
    )
    assert_same_rows(job.days.read(), run_sql(feed.DAILY_RADII_SQL, odd_dir))


def test_hourly_counts_with_bounded_state_account_for_every_reading(
    spark, odd_dir, deliver
):
    job = deliver(
        lambda path: HourlyCellCounts(spark, path, D, 2, disorder="1 minute"), "clocks"
    )
    counts = normalize_rows(job.counts.read())
    assert counts == normalize_rows(run_sql(feed.HOURLY_CELL_COUNTS_SQL, odd_dir))
    late_ids = [row.reading_id for row in job.late.read().collect()]
    n_readings = len(
        run_sql(sql_parts.build_query(sql_parts.READINGS, "FROM readings"), odd_dir)
    )
    assert (
        len(set(late_ids))
        == len(late_ids)
        == n_readings - sum(row[-1] for row in counts)
        > 0
    )
    assert normalize_rows(job.closed_hours()) == counts


def test_window_totals_are_updated_by_late_readings(spark, odd_dir, deliver):
    job = deliver(
        lambda path: WindowOutliers(spark, path, D, M, 24, 6),
        "totals",
        newest_first=True,
    )
    assert_same_rows(job.totals.read(), run_sql(feed.WINDOW_OUTLIERS_SQL, odd_dir))


def test_window_totals_stay_exact_over_many_small_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    feed_table = pq.read_table(f"{odd_dir}/point_feed.parquet")
    input_dir = tmp_path / "in, box [1]"
    input_dir.mkdir()
    for start, end in itertools.pairwise([0, 400, 403, 410, len(feed_table)]):
        pq.write_table(feed_table[start:end], input_dir / f"{start}.parquet")
    job = WindowOutliers(spark, f"{tmp_path}/job", D, M, 24, 6)
    job.catch_up(read_feed_stream(spark, str(input_dir), files_per_batch=1))
    assert job.totals.next_revision() == 4
    assert_same_rows(job.totals.read(), run_sql(feed.WINDOW_OUTLIERS_SQL, odd_dir))


def test_hourly_window_closes_only_after_grace_period(spark, tmp_path):
    def ingest_reading(reading_id: int, event_time: int, received_at: int) -> list[int]:
        time_exprs = (
            f"timestamp_seconds({event_time}) event_time",
            f"timestamp_seconds({received_at}) received_at",
        )
        reading = spark.range(1).selectExpr(
            f"{reading_id}L reading_id", *time_exprs, "array(0D, 0D) coords"
        )
        reading.write.mode("append").parquet(f"{tmp_path}/inbox")
        job = HourlyCellCounts(spark, f"{tmp_path}/job", D, grace_hours=2)
        job.catch_up(read_feed_stream(spark, f"{tmp_path}/inbox"))
        return [row.n for row in job.closed_hours().collect()]

    assert ingest_reading(1, event_time=10, received_at=3 * 3600) == []
    assert ingest_reading(2, event_time=20, received_at=3 * 3600 + 1) == [1]


def test_novel_readings_are_classified_exactly_once(spark, odd_dir, deliver):
    job = deliver(
        lambda path: NovelReadings(path, tables.points(spark, odd_dir), D, M), "judged"
    )
    assert_same_rows(job.judged.read(), run_sql(feed.NOVEL_READINGS_SQL, odd_dir))


@pytest.mark.parametrize("newest_first", [False, True])
def test_alerts_are_exact_and_written_once_if_feed_is_in_order(
    spark, odd_dir, deliver, newest_first
):
    job = deliver(
        lambda path: IsolationAlerts(spark, path, D, M, 3, 2), "frontiers", newest_first
    )
    job.flush()
    job.flush()
    expected = run_sql(feed.ISOLATED_READINGS_SQL, odd_dir)
    assert_same_rows(job.alerts(), expected)
    if not newest_first:
        n_written = sum(
            job.raised.changes(revision).count()
            for revision in range(job.raised.next_revision())
        )
        assert n_written == len(expected)


def create_hourly_readings(spark, event_hour: int, received_hour: int):
    """Create 50 readings for one hour, with ids and coordinates that depend only on the event hour."""
    hours = {"event_time": event_hour, "received_at": received_hour}
    time_exprs = (
        f"timestamp_seconds({3600 * hour}) AS {name}" for name, hour in hours.items()
    )
    return spark.range(
        50 * event_hour, 50 * event_hour + 50, numPartitions=1
    ).selectExpr("id AS reading_id", *time_exprs, "array(100D * id, 0D) AS coords")


def test_per_batch_io_stays_bounded_as_duplicates_arrive(spark, tmp_path, monkeypatch):
    class RowCountingJob(FeedJob):
        def absorb(self, readings, seen, batch_id):
            new_row_counts.append(seen.n_rows)

    def read_folders_spy(spark, folders, schema):
        folder_counts.append(len(folders))
        return read_folders(spark, folders, schema)

    new_row_counts = []
    folder_counts = []
    cumulative_bytes = [0]
    monkeypatch.setattr(stored, "read_folders", read_folders_spy)
    job = RowCountingJob(spark, str(tmp_path))
    for day in range(40):
        duplicates = create_hourly_readings(spark, 24 * (day // 2), 24 * (day // 2))
        job.process(
            create_hourly_readings(spark, 24 * day, 24 * day).union(duplicates), day
        )
        cumulative_bytes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )
    assert new_row_counts == [50] * 40
    assert sorted(folder_counts)[-3:] == [
        1,
        stored.COMPACT_AFTER + 1,
        stored.COMPACT_AFTER + 1,
    ]
    assert cumulative_bytes[40] - cumulative_bytes[20] < 1.1 * cumulative_bytes[20]


def test_feed_job_has_no_stateful_operators(spark, odd_dir, centers, tmp_path):
    feed_stream = read_feed_stream(spark, tables.table_path(odd_dir, "point_feed"))
    query = AssignReadings(str(tmp_path), centers).start(feed_stream, availableNow=True)
    query.awaitTermination()
    assert query.lastProgress.numInputRows and not query.lastProgress.stateOperators


def test_reading_past_grace_period_does_not_reopen_evaluated_hours(
    spark, tmp_path, monkeypatch
):
    def isolated_readings_spy(readings, *args):
        input_counts.append(readings.count())
        return isolated_readings(readings, *args)

    job = IsolationAlerts(spark, str(tmp_path), D, M, 3, 2)
    input_counts = []
    monkeypatch.setattr(alerts, "isolated_readings", isolated_readings_spy)
    job.process(
        create_hourly_readings(spark, 10, 10).union(
            create_hourly_readings(spark, 50, 50)
        ),
        0,
    )
    job.process(
        create_hourly_readings(spark, 9, 51).union(
            create_hourly_readings(spark, 51, 51)
        ),
        1,
    )
    assert input_counts == [50, 0] and job.alerts().count() == 50


def test_centers_cover_readings_from_earlier_runs(spark, odd_dir, deliver):
    rows = (
        deliver(lambda path: MaintainCenters(spark, path, 6, 4), "centers")
        .centers()
        .collect()
    )
    _, readings = brute.to_arrays(brute.load(odd_dir, "point_feed"))
    actual_radius = brute.assign_to_centers(readings, [(row.x, row.y) for row in rows])[
        1
    ].max()
    optimum_lower_bound = brute.traverse(readings, 6)[1][-1] / 2
    assert (
        1 <= len(rows) <= 6
        and actual_radius <= rows[0].radius_bound <= 8 * optimum_lower_bound
    )


def test_new_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    def write_input_file(name: str, text: str):
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(text)

    def run_job():
        job = IngestPointFiles(spark, f"{tmp_path}/job", d=1, m=2)
        job.catch_up(stream_lines(spark, f"{tmp_path}/inbox", files_per_batch=1))
        return job

    write_input_file("north/1.csv", "x,y\n0,0\n0,0\n9,9\n")
    write_input_file("south/1.csv", "1,2,3\n")
    assert normalize_rows(run_job().totals.read()) == [
        ("north", 3, 1, 3, 0),
        ("south", 0, 1, 0, 0),
    ]
    write_input_file("north/2.csv", "0,0\n\n0.8,0\n")
    with stopping_before_commit(monkeypatch, "/job/totals/"):
        run_job()
    job = run_job()
    assert normalize_rows(job.totals.read()) == [
        ("north", 5, 2, 1, 1),
        ("south", 0, 1, 0, 0),
    ]
    assert (job.store.points().count(), job.store.quarantine().count()) == (5, 3)
