"""Tests for reading, ingesting and writing point files, and for the report job that uses them."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from farfield.__main__ import main
from farfield.functions.frames import create_local_df
from farfield.plans import report_job
from farfield.plans.ingest import CleanExport, PointStore, validate_files
from farfield.plans.report import read_reports
from farfield.plans.report_job import (
    Arguments,
    RunFailed,
    run_report,
    run_requests,
    run_tolerant_report,
)
from farfield.sources.point_files import (
    parse_lines,
    read_lines,
    read_points,
    split_paths,
    write_points,
)
from tests import brute_force as brute
from tests.compare import normalize_rows
from tests.made_up import BAD_LINES, make_points_df
from tests.sessions import settings
from tests.stops import stopping_before_commit

SAMPLE_POINTS = np.random.default_rng(5).standard_t(3, (300, 3))
SAMPLE_POINTS_CSV = "".join(
    ",".join(map(repr, point)) + "\n" for point in SAMPLE_POINTS.tolist()
)


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_read_points_accepts_all_supported_formats(spark, tmp_path):
    files = {
        "a.csv": "1,2\r\n+.5 , -1E3\r\n",
        "deep/b": "1,2\n\t12.,1e9,0",
        "empty.csv": "",
    }
    points = normalize_rows(
        read_points(spark, write_files(tmp_path, files)).select("coords")
    )
    assert points == [([0.5, -1000],), ([1, 2],), ([1, 2],), ([12, 1e9, 0],)]


def test_parse_lines_flags_invalid_lines_and_accepts_long_valid_lines(spark):
    lines_df = create_local_df(
        spark, zip([*BAD_LINES, ",".join(["1.5"] * 50_000)]), "line_text STRING"
    )
    parsed = {row.line_text: row for row in parse_lines(lines_df).collect()}
    assert {text for text, row in parsed.items() if row.reason} == set(BAD_LINES)
    assert all((row.coords is None) == bool(row.reason) for row in parsed.values())
    reasons = [parsed[text].reason for text in ("", "x,y", "2e9,1")]
    assert reasons == ["blank_line", "not_numbers", "out_of_range"]


def test_read_points_error_includes_invalid_line(spark, tmp_path):
    with pytest.raises(PySparkException, match='a.csv: "1;2"'):
        read_points(spark, write_files(tmp_path, {"a.csv": "1,2\n1;2\n"})).collect()


def test_coordinates_round_trip_exactly(spark, tmp_path):
    coords = [*(SAMPLE_POINTS * [1e-12, 1, 1e7]).tolist(), [5e-324, 0.1 + 0.2, -1e9]]
    write_points(make_points_df(spark, coords), f"{tmp_path}/out")
    assert sorted(
        row.coords for row in read_points(spark, f"{tmp_path}/out").collect()
    ) == sorted(coords)


def test_load_files_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    store = PointStore(spark, f"{tmp_path}/store [1]", dim=2)
    input_dir = write_files(
        tmp_path / "in", {"site a+b/1 %.csv": "x,y\n1,2\n1,2\n1,2,3\n"}
    )
    store.load_files(input_dir)
    write_files(tmp_path / "in", {"other/1 %.csv": "3,4\n"})
    store.load_files(input_dir)
    store.load_files(input_dir)
    assert normalize_rows(store.points()) == [
        ("other", "1 %.csv", 2, [3, 4]),
        *[("site a+b", "1 %.csv", 2, [1, 2])] * 2,
    ]
    assert normalize_rows(store.quarantine()) == [
        ("site a+b", "1 %.csv", "1,2,3", "wrong_dimension"),
        ("site a+b", "1 %.csv", "x,y", "not_numbers"),
    ]


def test_load_files_strips_only_one_leading_bom_per_file(spark, tmp_path):
    store = PointStore(spark, f"{tmp_path}/store")
    store.load_files(
        write_files(
            tmp_path / "in", {"a": "\ufeff1,2\n\ufeff3,4\n", "b": "\ufeff\ufeff5,6\n"}
        )
    )
    assert [row.coords for row in store.points().collect()] == [[1, 2]]
    assert {row.line_text for row in store.quarantine().collect()} == {
        "\ufeff3,4",
        "\ufeff5,6",
    }


def test_validate_files_reports_line_numbers_across_input_splits(spark, tmp_path):
    invalid_csv = "1,2\n" * 700 + "oops\n" + "1,2,3\n" * 300 + "\n"
    path = write_files(
        tmp_path, {"x/a": invalid_csv, "y/x/a": "1\n" * 900, "x/b": "1,2\n3,4,5"}
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 999,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        results = normalize_rows(
            validate_files(read_lines(spark, path)).drop("file_path")
        )
    assert results == [
        ("x", "a", 900, 0, None, None, 1, 1, "one_dimension"),
        ("x", "a", 1002, 2, 701, "oops", 2, 3, "bad_lines"),
        ("x", "b", 2, 0, None, None, 2, 3, "ragged"),
    ]


def test_path_list_unions_matches_and_fails_on_missing_path(spark, tmp_path):
    assert split_paths(r"a,b/{c,d},e\,f") == ["a", "b/{c,d}", r"e\,f"]
    root = write_files(
        tmp_path / "in", {"north/a": "0,0\n1,0\n", "south/a": "5,5\n", "west/a": "x\n"}
    )
    args = (spark, f"{root}/north,{root}/*th", 1, 1, 2, f"{tmp_path}/reports")
    assert run_report(*args).first().n_points == 5
    assert run_tolerant_report(*args, f"{tmp_path}/store").first().n_points == 5
    with pytest.raises(RunFailed, match="east"):
        run_report(spark, f"{root}/north,{root}/east", *args[2:])


def test_reused_store_reports_only_on_current_input_files(spark, tmp_path):
    def get_report_counts(subdir: str, text: str) -> tuple[int, int]:
        path = write_files(tmp_path / subdir, {"a.csv": text})
        report = run_tolerant_report(
            spark, path, 1, 1, 1, f"{tmp_path}/reports", f"{tmp_path}/store"
        ).first()
        return report.n_points, report.n_rejected

    assert get_report_counts("first", "1,1\n2,2\n3,3\n4;4\n") == (3, 1)
    assert get_report_counts("first", "1,1\n2,2\n3,3\n4,4\n5,5\n") == (5, 0)
    assert get_report_counts("second", "9,9\n") == (1, 0)


def test_mirror_mode_syncs_same_size_updates_and_deletes(spark, tmp_path, monkeypatch):
    store = PointStore(spark, f"{tmp_path}/store")
    input_dir = write_files(
        tmp_path / "in", {"changed": "1;1\n", "gone": "2,2\nx\n", "same": "3,3\n"}
    )
    store.load_files(input_dir, mirror=True)
    write_files(tmp_path / "in", {"changed": "1,1\n"})
    (tmp_path / "in" / "gone").unlink()
    with stopping_before_commit(monkeypatch, "/store/"):
        store.load_files(input_dir, mirror=True)
    assert (store.points().count(), store.quarantine().count()) == (2, 2)
    store.load_files(input_dir, mirror=True)
    store.load_files(input_dir, mirror=True)
    stored_df = store.lines().select("file_name", "coords", "revision")
    assert normalize_rows(stored_df) == [("changed", [1, 1], 1), ("same", [3, 3], 0)]
    assert store.commits.next_revision() == 2


def test_rerun_retries_crashed_request_and_preserves_other_outcomes(
    spark, tmp_path, monkeypatch
):
    root = write_files(tmp_path / "in", {"a": "0,0\n3,4\n"})
    request_rows = [(m, ["a", str(m), "1", "1"]) for m in (1, 2)]
    requests_df = create_local_df(
        spark, request_rows, "request_id BIGINT, args ARRAY<STRING>"
    )
    args = (
        requests_df,
        f"{root}/{{}}".format,
        f"{tmp_path}/reports",
        f"{tmp_path}/outcomes",
    )
    attempts = []

    def flaky_run_report(spark, path, m, *rest):
        attempts.append(m)
        if m == 1 and attempts.count(m) == 1:
            spark.sql("SELECT raise_error('lost')").collect()
        return run_report(spark, path, m, *rest)

    monkeypatch.setattr(report_job, "run_report", flaky_run_report)
    with pytest.raises(ExceptionGroup):
        run_requests(*args)
    assert normalize_rows(run_requests(*args).select("request_id", "status")) == [
        (1, "ok"),
        (2, "ok"),
    ]
    assert sorted(attempts) == [1, 1, 2]


def test_export_records_removed_points_and_overwrites_previous_export(spark, tmp_path):
    export = CleanExport(spark, str(tmp_path))
    export.write(make_points_df(spark, [(7, 7)] * 3), d=1, m=1)
    export.write(
        make_points_df(spark, [(0, 0), (0, 0), (0.1, 0), (50, 50), (1,), None]),
        d=1,
        m=2,
    )
    exported_df = read_points(spark, export.point_files()).select("coords")
    assert normalize_rows(exported_df) == [([0, 0],), ([0, 0],), ([0.1, 0],)]
    removal_reasons = dict(normalize_rows(export.removed()))
    assert removal_reasons == {
        3: "sure_outlier",
        4: "invalid_coords",
        5: "invalid_coords",
    }


@pytest.mark.parametrize(
    "args",
    [
        None,
        [],
        ["p", "1", "2"],
        ["p", "1", "2", "3", "4"],
        [None, "1", "2", "3"],
        *(
            ["p", m, "2", "3"]
            for m in ["", "ten", "2.5", "1_0", "\uff12", "2147483648", None]
        ),
        ["p", "1", "0", "3"],
        ["p", "1", "2", "-4"],
    ],
)
def test_parse_rejects_invalid_arguments(args):
    with pytest.raises(RunFailed) as exc_info:
        Arguments.parse(args)
    assert exc_info.value.status == "bad_arguments"


def test_parse_accepts_padded_and_signed_integers():
    assert Arguments.parse(["p", "-2147483648", " +7\t", "0" * 20 + "3"]) == (
        "p",
        -(2**31),
        7,
        3,
    )


def test_arguments_are_validated_before_reading_data():
    with pytest.raises(RunFailed, match="at least 1"):
        run_report(None, "nowhere", 1, 0, 1, "reports")


def test_failed_request_does_not_block_other_requests(spark, tmp_path):
    files = {
        "good/a": SAMPLE_POINTS_CSV,
        "dirty/a": "1,2\nnan,3\n",
        "ragged/a": "1,2\n1,2,3\n",
        "narrow/a": "1\n2\n",
        "few/a": "1,1\n1.0,1\n2,2\n",
        "blank/a": "",
    }
    root = write_files(tmp_path / "in", files)
    subdirs = ["good", "dirty", "ragged", "narrow", "few", "blank", "absent", "good"]
    request_args = [*([subdir, "3", "8", "4"] for subdir in subdirs), ["good", "3"]]
    requests_df = create_local_df(
        spark, enumerate(request_args), "request_id BIGINT, args ARRAY<STRING>"
    )

    def run_and_collect():
        outcomes_df = run_requests(
            requests_df,
            lambda subdir: f"{root}/{subdir}",
            f"{tmp_path}/reports",
            f"{tmp_path}/outcomes",
        )
        return outcomes_df.orderBy("request_id").collect()

    outcomes = run_and_collect()
    expected_statuses = [
        "ok",
        *["bad_input"] * 3,
        "zero_radius",
        "no_input",
        "no_input",
        "ok",
        "bad_arguments",
    ]
    assert [row.status for row in outcomes] == expected_statuses
    assert '"nan,3"' in outcomes[1].message and outcomes[1].n_points is None

    report = outcomes[0]
    assert report.n_points == 300 and len(report.centers) == 8
    assert all(center in SAMPLE_POINTS.tolist() for center in report.centers)
    assert (
        report.radius == brute.assign_to_centers(SAMPLE_POINTS, report.centers)[1].max()
    )
    assert (report.sure_outliers, report.uncertain_points) == brute.grid_totals(
        SAMPLE_POINTS, report.radius, 3
    )

    assert run_and_collect() == outcomes
    stored_df = read_reports(spark, f"{tmp_path}/reports").select(
        "path", "m", "k", "l", "radius"
    )
    assert normalize_rows(stored_df) == [(f"{root}/good", 3, 8, 4, report.radius)]


def test_cli_fails_on_invalid_line_unless_quarantine_is_enabled(
    spark, tmp_path, capsys
):
    path = write_files(tmp_path / "in", {"a.csv": "x,y\n0,0\n0,0\n3,4\n"})
    argv = [path, "2", "1", "2", "--reports", f"{tmp_path}/reports"]
    assert main(argv) == 1
    assert '"x,y"' in capsys.readouterr().err
    assert main([*argv, "--quarantine", f"{tmp_path}/store"]) == 0
    stdout_lines = set(capsys.readouterr().out.splitlines())
    assert {
        "n_points = 3",
        "n_rejected = 1",
        "radius = 5.0",
        "sure_outliers = 0",
    } <= stdout_lines
