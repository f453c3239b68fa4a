"""Daily outlier reports, updated incrementally from a feed of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.frames import add_columns, collect_aggregates
from farfield.functions.times import utc_day
from farfield.plans.report import outlier_reports
from farfield.sources.scratch import materialize_with_metrics
from farfield.sources.stored import AppendOnlyTable, KeyedTable
from farfield.sources.tables import deduplicate_readings

READING_SCHEMA = "event_day DATE, reading_id BIGINT, coords ARRAY<DOUBLE>"
REPORT_SCHEMA = "event_day DATE, n_points BIGINT, radius DOUBLE, sure_outliers BIGINT, uncertain_points BIGINT"


class DailyReports:
    """One radius-calibrated report per UTC day, recomputed only when that day has new readings."""

    def __init__(self, spark: SparkSession, path: str, m: int, k: int, l: int):
        self.settings = (m, k, l)
        self.readings = AppendOnlyTable(
            spark, f"{path}/readings", READING_SCHEMA, part="unix_date(event_day)"
        )
        self.reports = KeyedTable(
            spark, f"{path}/m{m}_k{k}_l{l}", REPORT_SCHEMA, ["event_day"]
        )

    def load(self, feed: DataFrame) -> None:
        """Deduplicate and append new readings, then recompute the reports for the affected days."""
        day_expr = utc_day("event_time")
        new_readings_df = add_columns(deduplicate_readings(feed), event_day=day_expr)
        if self.readings.next_revision():
            existing_df = self._stored_on_days_of(add_columns(feed, event_day=day_expr))
            new_readings_df = new_readings_df.join(
                existing_df.hint("merge"), "reading_id", "left_anti"
            )
        new_readings_df, metrics = materialize_with_metrics(new_readings_df)
        if metrics.n_rows:
            sorted_df = new_readings_df.sortWithinPartitions("event_day")
            self.readings.append(sorted_df, self.readings.next_revision())

        # This also recovers any earlier load that wrote its readings but failed before its reports.
        for revision in range(
            self.reports.next_revision(), self.readings.next_revision()
        ):
            readings_df = self._stored_on_days_of(self.readings.changes(revision))
            points_df = readings_df.withColumnRenamed("reading_id", "point_id")
            self.reports.upsert(
                outlier_reports(points_df, *self.settings, ["event_day"]), revision
            )

    def backfill(self, feed: DataFrame, loads: int) -> None:
        """Load a historical feed in batches of equal ``received_at`` intervals, oldest first."""
        received_expr = "unix_micros(received_at)"
        min_micros, max_micros = collect_aggregates(
            feed, first=f"min({received_expr})", last=f"max({received_expr})"
        )
        if min_micros is not None:
            interval = (max_micros - min_micros) // loads + 1
            for start in range(min_micros, max_micros + 1, interval):
                bounds = (
                    f"timestamp_micros({micros}L)"
                    for micros in (start, start + interval - 1)
                )
                self.load(feed.filter(f"received_at BETWEEN {' AND '.join(bounds)}"))

    def read(self) -> DataFrame:
        return self.reports.read()

    def _stored_on_days_of(self, df: DataFrame) -> DataFrame:
        """Read the stored readings for the day partitions that appear in ``df``."""
        return self.readings.read(self.readings.parts_of(df))
