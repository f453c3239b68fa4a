"""Small synthetic test tables, including invalid rows and malformed text."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farfield.functions.frames import create_local_df

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

ID = pa.int64()
TEXT = pa.string()
COORDS = pa.list_(pa.float64())
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

BAD_LINES = [
    "x,y",
    "",
    "   \r",
    "1,2,",
    ",2",
    "1;2",
    "1 2",
    '"1","2"',
    "nan,1",
    "inf,1",
    "1d,2",
    "0x1p3,2",
    "1_000,2",
    "1e,2",
    ".,2",
    "2e9,1",
    "1e999,1",
    "\u22121,2",
    "\uff11,2",
    "1,\u00a02",
    "\ufeff1,2",
    "1,2\r3,4",
    "1.5,-2.5" * 3000,
]


def make_points_df(spark: SparkSession, coords) -> DataFrame:
    """Create a points DataFrame, using each point's list index as its ``point_id``."""
    rows = [
        (i, None if point is None else [*map(float, point)])
        for i, point in enumerate(coords)
    ]
    return create_local_df(spark, rows, "point_id BIGINT, coords ARRAY<DOUBLE>")


def make_invalid_coords(dim: int) -> list:
    valid_prefix = [1.0] * (dim - 1)
    invalid_values = [None, math.nan, math.inf, -math.inf, 1e30]
    return [
        None,
        [],
        valid_prefix,
        [*valid_prefix, 1.0, 1.0],
        *([*valid_prefix, value] for value in invalid_values),
    ]


def make_planar_points(rng: np.random.Generator) -> list[list[float]]:
    """Generate 2D points that cover edge cases in neighbor search and tie-breaking."""
    x_offsets = np.arange(0, 150, 0.4)
    parts = [
        rng.normal((0, 0), 2.5, (90, 2)),
        rng.normal((-240, 480), 2.0, (70, 2)),
        np.round(rng.normal((30, -20), 3.0, (120, 2)) * 2) / 2,
        np.column_stack([170 + x_offsets, np.full(len(x_offsets), 7.0)]),
        rng.uniform((239.6, 59.3), (240.3, 60.0), (60, 2)),
        rng.uniform((242.3, 59.3), (243.8, 60.0), (110, 2)),
        rng.normal((241, 60), 3.5, (50, 2)),
        rng.uniform(-9000, 9000, (150, 2)),
        np.tile([(0.0, 0.0), (-0.0, 0.0), (0.0, -0.0)], (180, 1)),
        [(500, 500), (501.5, 502), (500.006, 500.008), (500, 500), (1e9, -1e9)],
    ]
    return rng.permutation(np.vstack(parts)).tolist()


def _make_ids(rng: np.random.Generator, n: int) -> list[int]:
    """Generate unique IDs, some negative. A third are multiples of 1024, which skews them into one bucket."""
    return [
        int(i * 1024 if i % 3 == 0 else i * 1025 + 1) for i in rng.permutation(n) - 20
    ]


def _pick(rng: np.random.Generator, choices: list):
    return choices[rng.integers(len(choices))]


def _make_arrow_table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def _build_readings_table(rng: np.random.Generator) -> pa.Table:
    coords = (
        make_planar_points(rng)[:700]
        + rng.normal((700, 700), 0.8, (30, 2)).tolist()
        + make_invalid_coords(2)
    )
    rows = []
    for reading_id, position in zip(_make_ids(rng, len(coords)), coords):
        measured_at = START_TIME + timedelta(minutes=30 * int(rng.integers(100)))
        delay = timedelta(
            seconds=_pick(rng, [-60, 1, 5, 30, 30, 7200, 7201, 9000, 10800, 90000])
        )
        event_time = None if rng.random() < 0.02 else measured_at
        rows.append((reading_id, 1, event_time, measured_at + delay, position))
    rows.sort(key=lambda row: row[3])
    for i in rng.integers(len(rows), size=40):
        rows.insert(rng.integers(i, len(rows)) + 1, rows[i])
    return _make_arrow_table(
        rows,
        reading_id=ID,
        set_id=ID,
        event_time=TIMESTAMP_TYPE,
        received_at=TIMESTAMP_TYPE,
        coords=COORDS,
    )


def _build_point_changes_table(
    rng: np.random.Generator, point_ids: list[int]
) -> pa.Table:
    target_ids = point_ids[:150] + list(range(2, 60))
    positions = make_planar_points(rng)[:200] + make_invalid_coords(2)
    rows = []
    for change_id in range(500):
        kind = _pick(
            rng, ["upsert", "upsert", "upsert", "delete", "delete", "touch", "UPSERT"]
        )
        values = (
            (_pick(rng, [1, 2, None]), _pick(rng, positions))
            if kind != "delete"
            else (None, None)
        )
        changed_at = START_TIME + timedelta(days=int(rng.integers(3)))
        rows.append((change_id, _pick(rng, target_ids), kind, changed_at, *values))
    columns = {
        "change_id": ID,
        "point_id": ID,
        "change_kind": TEXT,
        "changed_at": TIMESTAMP_TYPE,
    }
    return _make_arrow_table(rows + rows[::9], **columns, set_id=ID, coords=COORDS)


def _build_feature_vectors_table(rng: np.random.Generator) -> pa.Table:
    centroids = rng.normal(0, 3, (6, 16))
    feature_scales = np.append(np.linspace(0.05, 0.5, 15), 0)
    rows = []
    for cluster in rng.integers(6, size=700):
        noise_std = 8 if rng.random() < 0.05 else 1
        values = (
            np.round(
                (centroids[cluster] + rng.normal(0, noise_std, 16) * feature_scales)
                * 1024
            )
            / 1024
        )
        fold = _pick(rng, ["train", "train", "test", None])
        rows.append(([*values[:15], 1.0], fold and f"state {cluster % 3}", fold))
    rows += (
        [rows[0]] * 12
        + [rows[1]] * 3
        + [(invalid, "state 0", "train") for invalid in make_invalid_coords(16)]
    )
    rows = [
        (vector_id, *row) for vector_id, row in zip(_make_ids(rng, len(rows)), rows)
    ]
    return _make_arrow_table(
        rows, vector_id=ID, coords=COORDS, class_name=TEXT, fold=TEXT
    )


def _build_centers_table(rng: np.random.Generator) -> pa.Table:
    edge_cases = [
        [3.0, 4.0],
        [-4.0, 3.0],
        [240.0, 7.0],
        [240.0, 7.0],
        [-5e8, 5e8],
        None,
        [1.0],
    ]
    layouts = {
        "current": edge_cases + rng.uniform(-8000, 8000, (40, 2)).tolist(),
        "proposed": [
            [0.0, 1.0],
            [math.nan, 0.0],
            *rng.uniform(-8000, 8000, (7, 2)).tolist(),
        ],
        "candidates": edge_cases + rng.uniform(-9000, 9000, (400, 2)).tolist(),
        "profiles": [
            [0.5] * 16,
            [0.5] * 16,
            [0.5] * 15,
            *rng.normal(0, 3, (9, 16)).tolist(),
        ],
    }
    rows = [(name, coords) for name, centers in layouts.items() for coords in centers]
    rows = [
        (center_id, *row) for center_id, row in zip(_make_ids(rng, len(rows)), rows)
    ]
    return _make_arrow_table(rows, center_id=ID, layout=TEXT, coords=COORDS)


def _build_file_lines_table(rng: np.random.Generator) -> pa.Table:
    planar_lines = [f"{x!r},{y!r}" for x, y in make_planar_points(rng)[:400]]
    files = {
        ("flat", "a.csv"): planar_lines[:300],
        ("flat", "_b 100%.csv"): [f"{line}\r" for line in planar_lines[300:]]
        + ["+.5 , -1E3", "12.,\t0"],
        ("dirty", "a.csv"): planar_lines[:5] + BAD_LINES + planar_lines[:40],
        ("junk", "a.csv"): ["\ufeff1,2"],
        ("solid", "a.csv"): [
            ",".join(map(repr, p)) for p in rng.normal(0, 9, (80, 3)).tolist()
        ],
        ("ragged", "a.csv"): ["1,2", "1,2,3"],
        ("line", "a.csv"): ["1", "2", "7"],
        ("Flat", "a.csv"): ["1,1", "1.0,1", "2,2"],
    }
    rows = [
        (name, i + 1, folder, text)
        for (folder, name), lines in files.items()
        for i, text in enumerate(lines)
    ]
    return _make_arrow_table(
        rows, file_name=TEXT, line_no=ID, folder=TEXT, line_text=TEXT
    )


def build_tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = np.random.default_rng(seed)
    coords = make_planar_points(rng) + make_invalid_coords(2)
    ids = _make_ids(rng, len(coords))
    points = [
        (i, _pick(rng, [1, 1, 1, 1, 2, 3, 4, 5, 6, 99, None]), c)
        for i, c in zip(ids, coords)
    ]
    points += [(70, 7, [1.0, 1.0]), (71, 7, [1.0, 1.0]), (72, 8, None)]
    point_sets = [
        (1, 2.5, 10),
        (2, 25.0, 3),
        (3, math.nan, 3),
        (4, 0.0, 3),
        (5, 4.0, None),
        (6, 4.0, 0),
    ]
    point_sets += [
        (7, None, 1),
        (8, 1.0, 1),
        (9, -1.0, 1),
        (10, 1.0, 1),
        (11, math.inf, 1),
    ]
    reviews = [
        (
            i,
            _pick(rng, [is_far] * 12 + [not is_far, None]),
            _pick(rng, ["train", "train", "test", "Test"]),
        )
        for i, position in zip([*ids[:1200], 75], coords)
        for is_far in [math.hypot(*position) > 900]
    ]
    point_cloud = np.vstack(
        [
            rng.normal(0, (3, 3, 0.2), (150, 3)),
            rng.normal((1, 1, 20), (0.3, 0.3, 15), (50, 3)),
            rng.uniform(-40, 40, (30, 3)),
            np.full((120, 3), 9.0),
        ]
    ).tolist()
    point_cloud += point_cloud[195:205] + make_invalid_coords(3)[4:]
    naive_start = START_TIME.replace(tzinfo=None)
    events = [
        (
            i % 290,
            naive_start + timedelta(seconds=rng.uniform(0, 1e6)),
            rng.exponential(20),
        )
        for i in range(300)
    ]
    events += [
        (1, None, 1.0),
        (2, naive_start, None),
        (3, naive_start, math.nan),
        (4, naive_start, 2e9),
        events[0],
    ]
    embeddings = (
        rng.normal(0, 1, (90, 64)).tolist()
        + [[0.25] * 64] * 3
        + make_invalid_coords(64)
    )
    return {
        "points": _make_arrow_table(points, point_id=ID, set_id=ID, coords=COORDS),
        "point_sets": _make_arrow_table(
            [(i, "set", d, m) for i, d, m in point_sets],
            set_id=ID,
            set_name=TEXT,
            d=pa.float64(),
            m=pa.int32(),
        ),
        "point_reviews": _make_arrow_table(
            reviews, point_id=ID, is_anomaly=pa.bool_(), fold=TEXT
        ),
        "point_changes": _build_point_changes_table(rng, ids),
        "point_feed": _build_readings_table(rng),
        "point_lines": _build_file_lines_table(rng),
        "feature_vectors": _build_feature_vectors_table(rng),
        "given_centers": _build_centers_table(rng),
        "scan_points": _make_arrow_table(
            [(i % 3, *point) for i, point in enumerate(point_cloud)],
            scan_id=ID,
            **dict.fromkeys("xyz", pa.float64()),
        ),
        "events": _make_arrow_table(
            events, event_id=ID, ts=pa.timestamp("us"), value=pa.float64()
        ),
        "embeddings": _make_arrow_table(
            [
                (i, values, _pick(rng, [0, 0, 1, 2, None]))
                for i, values in enumerate(embeddings)
            ],
            vec_id=ID,
            embedding=pa.list_(pa.float32()),
            label=pa.int32(),
        ),
    }


def write_tables(output_dir: Path, rows: int | None = None, seed: int = 7) -> str:
    """Write each table to ``output_dir`` as Parquet, optionally limited to its first ``rows`` rows."""
    for name, table in build_tables(seed).items():
        pq.write_table(table.slice(0, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
