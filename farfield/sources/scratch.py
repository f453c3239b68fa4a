"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farfield-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but backed by Parquet. Use this for state in iterative joins.

    A checkpoint retains Spark's size estimate, and each join multiplies the estimates of its
    inputs, so after a dozen iterations the estimate itself is large enough to exhaust memory.
    A Parquet table takes its estimate from the file sizes instead.
    """
    path = new_folder(rows.sparkSession, "state")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Row]:
    """Materialize the DataFrame, collecting ``n_rows`` and the given aggregates in the same job."""
    return _observe_metrics(materialize, rows, metrics)


def store_with_metrics(rows: DataFrame, /, **metrics: str) -> tuple[DataFrame, Row]:
    """Like :func:`materialize_with_metrics`, but writes Parquet via :func:`store`."""
    return _observe_metrics(store, rows, metrics)


def _observe_metrics(
    materialize_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: dict[str, str],
) -> tuple[DataFrame, Row]:
    observation = Observation()
    metrics = {"n_rows": "count(*)"} | metrics
    expressions = (F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    return materialize_fn(rows.observe(observation, *expressions)), Row(
        **observation.get
    )
