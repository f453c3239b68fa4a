"""Shared base for streaming jobs: the feed source and exactly-once micro-batch processing.

After a restart, Spark replays an unfinished micro-batch with the same batch id. Jobs write each
table as a revision keyed by that id, so a replay skips existing revisions and writes are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farfield.functions.frames import create_local_df
from farfield.functions.times import MICROS_PER_DAY, period_index
from farfield.limits import Limits
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import materialize_with_metrics
from farfield.sources.stored import AppendOnlyTable, literal_path
from farfield.sources.tables import SCHEMAS, filter_valid_readings


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet feed at ``path``, a landing directory or a single file, as a stream."""
    reader = spark.readStream.schema(SCHEMAS["point_feed"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark can only stream a single file through a glob, so wrap the name in a one-alternative pattern.
    parent, slash, name = literal_path(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def start(self, stream_df: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", f"{self.path}/progress")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""


class FeedJob(StreamJob):
    """A streaming job that deduplicates a feed and processes each valid reading exactly once.

    By default the stream is stateless and assumes no delivery order. A duplicate is identical to its
    original, so each batch is checked against the processed ids of only the day partitions it touches.
    If first deliveries are out of ``received_at`` order by at most some interval, pass it as ``disorder``,
    for example ``"1 hour"``. Bounded streaming state then replaces the id table, with the same results:
    a duplicate keeps its original ``received_at``, so the watermark drops it once its id is evicted.
    """

    def __init__(self, spark: SparkSession, path: str, disorder: str | None = None):
        super().__init__(spark, path)
        self.disorder, self.taken = disorder, None
        if disorder is None:
            schema = "reading_id BIGINT, event_time TIMESTAMP"
            day_partition = period_index("event_time", MICROS_PER_DAY)
            self.taken = AppendOnlyTable(
                spark, f"{path}/taken", schema, part=day_partition
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = filter_valid_readings(stream_df).drop("set_id")
        if self.disorder is None:
            return readings_df
        watermarked_df = readings_df.withWatermark("received_at", self.disorder)
        return watermarked_df.dropDuplicates(["reading_id", "received_at"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df, metrics = materialize_with_metrics(
            self._not_taken(batch_df) if self.taken else batch_df,
            earliest="unix_micros(min(event_time))",
            latest="unix_micros(max(event_time))",
            clock="unix_micros(max(received_at))",
        )
        if metrics.n_rows:
            # A micro-batch may have one partition per state store, and its session may have AQE disabled.
            # A union inherits the session of its first operand, which rebinds the batch to the job's session.
            readings_df = readings_df.coalesce(
                Limits.of(self.spark).tasks(metrics.n_rows, len(batch_df.columns))
            )
            rebound_df = create_local_df(
                self.spark, [], readings_df.schema.toDDL()
            ).union(readings_df)
            self.absorb(rebound_df, metrics, batch_id)
            # Record the ids last, so a replayed batch finds its readings either all new or all processed.
            if self.taken:
                self.taken.append(rebound_df, batch_id)

    def _not_taken(self, batch_df: DataFrame) -> DataFrame:
        deduped_df = batch_df.dropDuplicates(["reading_id"])
        if not self.taken.next_revision():
            return deduped_df
        deduped_df, metrics = materialize_with_metrics(deduped_df)
        processed_df = self.taken.read(self.taken.parts_of(deduped_df))
        ids_df = deduped_df.select("reading_id")
        duplicates_df = join_lookup(
            processed_df,
            ids_df,
            ids_df.columns,
            "left_semi",
            lookup_rows=metrics.n_rows,
            rows_per_key=1,
        )
        return deduped_df.join(duplicates_df, "reading_id", "left_anti")

    @abstractmethod
    def absorb(self, readings_df: DataFrame, metrics: Row, batch_id: int) -> None:
        """Ingest a batch of new, deduplicated readings.

        ``metrics`` holds the row count (``n_rows``), the event time range (``earliest`` and ``latest``)
        and the maximum ``received_at`` (``clock``). Timestamps are in microseconds.
        """
