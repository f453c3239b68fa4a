"""SparkSession factories with recommended settings. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
}

# Use RocksDB to keep streaming state on executor disks instead of the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def get_job_session(app_name: str) -> SparkSession:
    """Return the active session, or create one for a submitted job (the cluster sets the master)."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | CLUSTER_SETTINGS
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session for development and tests, with optional config overrides."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("farfield")
    return builder.config(
        map=SETTINGS | LOCAL_SETTINGS | dict(settings or {})
    ).getOrCreate()
