"""Exact alerts for streaming readings that have few neighbors in both space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from farfield.functions.cells import cell_index
from farfield.functions.frames import (
    add_columns,
    aggregate,
    create_local_df,
    collect_aggregates,
)
from farfield.functions.geometry import double, require_distance
from farfield.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_day_range,
    micros_between,
    period_index,
)
from farfield.operators.locations import with_axis_columns
from farfield.operators.range_join import count_matches, join_within_distance
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import materialize
from farfield.sources.stored import AppendOnlyTable, KeyedTable
from farfield.streaming.job import FeedJob

READING_SCHEMA = "reading_id BIGINT, instant BIGINT, x0 DOUBLE, x1 DOUBLE"
ALERT_SCHEMA = "reading_id BIGINT, instant BIGINT, n_within BIGINT"

BEFORE_ANY_TIME, AFTER_ANY_TIME = -(2**62), 2**62


def isolated_readings(
    readings: DataFrame, d: float, m: int, span_micros: int
) -> DataFrame:
    """Return the readings with at most ``m`` readings within distance ``d`` and ``span_micros``.

    Readings in the same small space-time grid cell are all neighbors. Only those in cells with at
    most ``m`` readings probe the range join, so a burst at one location avoids quadratic work.
    """
    n_rows = readings.count()
    cell_sizes = {"x0": 0.7 * d, "x1": 0.7 * d, "instant": span_micros}
    cell_exprs = {
        f"box_{column}": cell_index(column, double(size))
        for column, size in cell_sizes.items()
    }
    binned = add_columns(readings, **cell_exprs)
    sparse_cells = aggregate(binned, list(cell_exprs), n="count(*)").filter(f"n <= {m}")
    candidates = join_lookup(
        binned, sparse_cells, list(cell_exprs), "left_semi", rows_per_key=n_rows
    ).drop(*cell_exprs)
    pairs = join_within_distance(
        candidates, readings, d, also={"instant": span_micros}, n_rows=n_rows
    )
    return count_matches(pairs, candidates).filter(f"n_within <= {m}")


class IsolationAlerts(FeedJob):
    """Emits an alert for each reading with at most ``m`` readings within ``d`` and ``span_hours``.

    Readings received more than ``grace_hours`` after their event time are dropped. A reading's
    result is therefore final once the feed clock is ``span_hours + grace_hours`` past it, and its
    alert is written once at that point. If the feed still delivers out of order, the affected
    alerts are corrected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        d: float,
        m: int,
        span_hours: int,
        grace_hours: int,
        disorder: str | None = None,
    ):
        super().__init__(spark, path, disorder)
        self.d, self.m = require_distance(d), m
        self.span = span_hours * MICROS_PER_HOUR
        self.grace = grace_hours * MICROS_PER_HOUR
        day_partition = period_index("timestamp_micros(instant)", MICROS_PER_DAY)
        self.readings = AppendOnlyTable(
            spark, f"{path}/readings", READING_SCHEMA, part=day_partition
        )
        self.frontiers = AppendOnlyTable(
            spark, f"{path}/frontiers", "judged_before BIGINT"
        )
        self.raised = KeyedTable(
            spark,
            f"{path}/alerts",
            ALERT_SCHEMA,
            ["instant", "reading_id"],
            live="n_within > 0",
            part=day_partition,
        )

    def absorb(self, readings: DataFrame, batch_stats: Row, batch_id: int) -> None:
        on_time = readings.filter(
            f"{micros_between('event_time', 'received_at')} <= {self.grace}"
        )
        on_time = add_columns(
            with_axis_columns(on_time, 2), instant="unix_micros(event_time)"
        )
        self.readings.append(on_time, batch_id)
        watermark = batch_stats.clock - self.grace
        earliest = collect_aggregates(on_time, earliest="min(instant)").earliest
        affected_from = AFTER_ANY_TIME if earliest is None else earliest - self.span
        # Batches use even revisions, reserving the odd revision after each one for a flush.
        self._judge(2 * batch_id, affected_from, watermark - self.span)

    def flush(self) -> None:
        """Evaluate the readings that are still pending. Call this when the feed ends or pauses."""
        latest = collect_aggregates(self.readings.read(), latest="max(instant)").latest
        if latest is not None:
            self._judge((self.frontiers.next_revision() - 1) | 1, latest, latest + 1)

    def alerts(self) -> DataFrame:
        """Return the current alerts as ``reading_id, event_time, n_within``."""
        event_time_expr = "timestamp_micros(instant) AS event_time"
        return self.raised.read().selectExpr("reading_id", event_time_expr, "n_within")

    def _judge(self, revision: int, affected_from: int, final_before: int) -> None:
        if revision < self.frontiers.next_revision():
            return
        frontier = self.frontiers.last_added().first()
        evaluated_before = frontier.judged_before if frontier else BEFORE_ANY_TIME
        start = min(evaluated_before, affected_from)
        end = max(evaluated_before, final_before)

        scan_start = start - self.span
        scan_end = end + self.span
        days = epoch_day_range(scan_start, scan_end)
        nearby_readings = self.readings.read(days).filter(
            f"instant BETWEEN {scan_start} AND {scan_end}"
        )
        range_filter = f"instant >= {start} AND instant < {end}"
        alerts = isolated_readings(nearby_readings, self.d, self.m, self.span).filter(
            range_filter
        )
        alerts = alerts.select(self.raised.columns)
        if start < evaluated_before:
            alerts = materialize(alerts)
            existing_alerts = self.raised.read(days).filter(range_filter)
            tombstones = add_columns(
                existing_alerts.join(alerts, "reading_id", "left_anti"), n_within="0L"
            )
            alerts = alerts.subtract(existing_alerts).unionByName(tombstones)
        self.raised.upsert(alerts, revision)
        self.frontiers.append(
            create_local_df(self.spark, [(end,)], self.frontiers.schema), revision
        )
