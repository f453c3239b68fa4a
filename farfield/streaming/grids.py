"""Streaming grid-based outlier detection, using stored cell counts instead of historical rows.

Lateness is determined from each reading's event and receive times rather than from a watermark,
which would make results depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from farfield.functions.cells import CELL_COLUMNS_2D, outlier_class
from farfield.functions.frames import (
    add_columns,
    aggregate,
    create_local_df,
    collect_aggregates,
)
from farfield.functions.geometry import require_distance
from farfield.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_day_range,
    micros_between,
    period_index,
    period_start,
)
from farfield.operators.grid import (
    cell_counts,
    prefilter_near_cells,
    neighborhood_counts,
    outlier_totals_delta,
    with_cell,
)
from farfield.operators.shuffles import join_lookup
from farfield.plans.ingest import PointStore
from farfield.sources.scratch import materialize_with_metrics
from farfield.sources.stored import AppendOnlyTable, CommitLog, KeyedTable
from farfield.streaming.job import FeedJob, StreamJob

CELL_COUNT_SCHEMA = "cell_i BIGINT, cell_j BIGINT, n BIGINT"
TOTALS_SCHEMA = "sure_outliers BIGINT, uncertain_points BIGINT"

FOLDER_PARTITION_EXPR = "pmod(xxhash64(folder), 256)"


def _daily_partitioned_counts(
    spark: SparkSession, path: str, time_col: str
) -> KeyedTable:
    schema = f"{time_col} TIMESTAMP, {CELL_COUNT_SCHEMA}"
    return KeyedTable(
        spark,
        path,
        schema,
        [time_col, *CELL_COLUMNS_2D],
        part=period_index(time_col, MICROS_PER_DAY),
    )


class HourlyCellCounts(FeedJob):
    """Maintains hourly cell counts in ``counts``; readings past the grace period go to ``late``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        d: float,
        grace_hours: int,
        disorder: str | None = None,
    ):
        super().__init__(spark, path, disorder)
        self.d = require_distance(d)
        self.open_for = (1 + grace_hours) * MICROS_PER_HOUR
        self.counts = _daily_partitioned_counts(spark, f"{path}/counts", "window_start")
        late_schema = "reading_id BIGINT, event_time TIMESTAMP, received_at TIMESTAMP, coords ARRAY<DOUBLE>"
        self.late = AppendOnlyTable(spark, f"{path}/late", late_schema)
        self.clocks = AppendOnlyTable(spark, f"{path}/clocks", "clock BIGINT")

    def absorb(self, readings: DataFrame, batch_stats: Row, batch_id: int) -> None:
        hourly = add_columns(
            readings, window_start=period_start("event_time", MICROS_PER_HOUR)
        )
        is_on_time = (
            f"{micros_between('window_start', 'received_at')} <= {self.open_for}"
        )
        self.late.append(hourly.filter(f"NOT {is_on_time}"), batch_id)
        batch_counts = cell_counts(hourly.filter(is_on_time), self.d, ["window_start"])
        self.counts.accumulate(batch_counts, batch_id)
        self.clocks.append(
            create_local_df(self.spark, [(batch_stats.clock,)], self.clocks.schema),
            batch_id,
        )

    def closed_hours(self) -> DataFrame:
        """Return the final counts for hours whose grace period has passed on the feed clock."""
        clock = collect_aggregates(
            self.clocks.read(), clock="coalesce(max(clock), 0)"
        ).clock
        return self.counts.read().filter(
            f"window_start < timestamp_micros({clock - self.open_for}L)"
        )


class WindowOutliers(FeedJob):
    """Maintains outlier totals per sliding window in ``totals``, updating them for late readings.

    Cell counts are stored once per slide interval, and each batch recomputes only the cells near
    those it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        d: float,
        m: int,
        window_hours: int,
        slide_hours: int,
        disorder: str | None = None,
    ):
        if slide_hours < 1 or window_hours < 1 or window_hours % slide_hours:
            raise ValueError("the window must be a positive multiple of the slide")
        super().__init__(spark, path, disorder)
        self.d, self.m = require_distance(d), m
        self.window = window_hours * MICROS_PER_HOUR
        self.slide = slide_hours * MICROS_PER_HOUR
        self.slides = _daily_partitioned_counts(spark, f"{path}/slides", "slide_start")
        totals_schema = f"window_start TIMESTAMP, n_readings BIGINT, {TOTALS_SCHEMA}"
        self.totals = KeyedTable(
            spark, f"{path}/totals", totals_schema, ["window_start"]
        )

    def absorb(self, readings: DataFrame, batch_stats: Row, batch_id: int) -> None:
        binned = add_columns(
            readings, slide_start=period_start("event_time", self.slide)
        )
        scan_start = batch_stats.earliest - self.window
        scan_end = batch_stats.latest + self.window
        range_filter = f"slide_start BETWEEN timestamp_micros({scan_start}L) AND timestamp_micros({scan_end}L)"
        batch_counts, metrics = materialize_with_metrics(
            cell_counts(binned, self.d, ["slide_start"])
        )
        self.slides.accumulate(batch_counts, batch_id)

        stored_counts = self.slides.read(epoch_day_range(scan_start, scan_end)).filter(
            range_filter
        )
        nearby_cells = prefilter_near_cells(
            stored_counts, batch_counts, metrics.n_rows, blocks=2
        )
        delta = outlier_totals_delta(
            self._in_windows(nearby_cells),
            self._in_windows(batch_counts),
            self.m,
            self.totals.key,
        )
        self.totals.accumulate(
            delta.withColumnRenamed("n_points", "n_readings"), batch_id
        )

    def _in_windows(self, df: DataFrame) -> DataFrame:
        offsets_expr = (
            f"explode(sequence(0L, {self.window - self.slide}L, {self.slide}L))"
        )
        window_start_expr = "timestamp_micros(unix_micros(slide_start) - back)"
        return add_columns(
            add_columns(df, back=offsets_expr), window_start=window_start_expr
        )


class NovelReadings(FeedJob):
    """Classifies each reading as if it alone were added to the known points, appending to ``judged``.

    The cell counts of the known points are stored once and reused across batches and restarts.
    """

    SCHEMA = "reading_id BIGINT, n3 BIGINT, n7 BIGINT, outlier_class STRING"

    def __init__(
        self, path: str, known: DataFrame, d: float, m: int, disorder: str | None = None
    ):
        super().__init__(known.sparkSession, path, disorder)
        self.d, self.m = require_distance(d), m
        self.judged = AppendOnlyTable(self.spark, f"{path}/judged", self.SCHEMA)
        self.known_cells = CommitLog(self.spark, f"{path}/known").once(
            f"d{self.d!r}", CELL_COUNT_SCHEMA, lambda: cell_counts(known, d)
        )

    def absorb(self, readings: DataFrame, batch_stats: Row, batch_id: int) -> None:
        reading_cells = with_cell(readings, self.d).select(
            "reading_id", *CELL_COLUMNS_2D
        )
        nearby_cells = prefilter_near_cells(
            self.known_cells, reading_cells, batch_stats.n_rows, blocks=1
        )
        neighbor_counts = neighborhood_counts(
            reading_cells.select(*CELL_COLUMNS_2D).distinct(), among=nearby_cells
        )
        neighbor_counts = add_columns(neighbor_counts, n3="n3 + 1", n7="n7 + 1")
        enriched = join_lookup(
            reading_cells,
            neighbor_counts,
            CELL_COLUMNS_2D,
            rows_per_key=batch_stats.n_rows,
        )
        self.judged.append(
            add_columns(enriched, outlier_class=outlier_class(self.m)), batch_id
        )


class IngestPointFiles(StreamJob):
    """Ingests incoming 2D point files into ``store`` and incrementally updates per-folder ``totals``."""

    def __init__(self, spark: SparkSession, path: str, d: float, m: int):
        super().__init__(spark, path)
        self.d, self.m = require_distance(d), m
        self.store = PointStore(spark, f"{path}/store", dim=2)
        counts_schema = "folder STRING, n_points BIGINT, n_rejected BIGINT"
        self.totals = KeyedTable(
            spark, f"{path}/totals", f"{counts_schema}, {TOTALS_SCHEMA}", ["folder"]
        )
        self.cells = KeyedTable(
            spark,
            f"{path}/cells",
            f"folder STRING, {CELL_COUNT_SCHEMA}",
            ["folder", *CELL_COLUMNS_2D],
            part=FOLDER_PARTITION_EXPR,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        group_cols = ["folder"]
        lines = self.store.add(batch, batch_id)
        batch_counts, metrics = materialize_with_metrics(
            cell_counts(lines.filter("reason IS NULL"), self.d, group_cols)
        )
        self.cells.accumulate(batch_counts, batch_id)

        stored_counts = self.cells.read(self.cells.parts_of(batch_counts))
        nearby_cells = prefilter_near_cells(
            stored_counts, batch_counts, metrics.n_rows, blocks=2, by=group_cols
        )
        rejected_counts = aggregate(lines, group_cols, n_rejected="count(reason)")
        delta = rejected_counts.join(
            outlier_totals_delta(nearby_cells, batch_counts, self.m, group_cols),
            group_cols,
            "left",
        ).fillna(0)
        self.totals.accumulate(delta, batch_id)
