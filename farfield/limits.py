"""Size limits that control partitioning and parallelism. They never affect exact results."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

TASK_VALUES_KEY = "spark.farfield.taskValues"
BROADCAST_VALUES_KEY = "spark.farfield.broadcastValues"
SAMPLE_VALUES_KEY = "spark.farfield.sampleValues"
HOT_ROWS_KEY = "spark.farfield.hotRows"

DEFAULTS = {
    TASK_VALUES_KEY: 8_000_000,
    BROADCAST_VALUES_KEY: 1_000_000,
    SAMPLE_VALUES_KEY: 20_000_000,
    HOT_ROWS_KEY: 50_000,
}

# Below this many values, the overhead of another task outweighs the added parallelism.
MIN_TASK_VALUES = 16_384

# Caps shuffle partitions per core, unless spark.sql.shuffle.partitions is higher.
MAX_TASKS_PER_CORE = 16

# Lower bound on the core count used to detect skew, so that even on a small cluster a group
# with over a quarter of a large dataset is split.
MIN_SHARES = 8


@dataclass(frozen=True)
class Limits:
    """Size limits for a Spark session.

    ``task_values``: maximum number of values from one group that a task holds in memory.
    ``broadcast_values``: maximum number of values in a collected or broadcast table.
    ``sample_values``: maximum number of values in the sample used for spatial partitioning.
    ``hot_rows``: row count above which a key is skewed enough to split across tasks.
    """

    task_values: int
    broadcast_values: int
    sample_values: int
    hot_rows: int
    cores: int
    widest_shuffle: int

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        settings = (
            int(spark.conf.get(key, str(default))) for key, default in DEFAULTS.items()
        )
        cores = spark.sparkContext.defaultParallelism
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            *settings,
            cores,
            widest_shuffle=max(shuffle_partitions, MAX_TASKS_PER_CORE * cores),
        )

    def fits_task(self, n_rows: int | None, dim: int) -> bool:
        """Return whether ``n_rows`` rows fit in one task. An unknown count (None) does not fit."""
        return n_rows is not None and n_rows * dim <= self.task_values

    def group_rows(self, total_rows: int, dim: int) -> int:
        """Return the maximum size of an unsplit group, which must fit in a task and not be a straggler."""
        skew_threshold = 2 * total_rows // max(self.cores, MIN_SHARES)
        return max(1, min(self.task_values // dim, max(self.hot_rows, skew_threshold)))

    def portions(self, n_rows: int, dim: int) -> int:
        """Return the number of equal chunks needed to fit each in a task and keep the cores busy."""
        n_values = n_rows * dim
        parallelism = min(self.cores, math.ceil(n_values / MIN_TASK_VALUES))
        return max(1, parallelism, math.ceil(n_values / self.task_values))

    def tasks(self, n_rows: int, dim: int) -> int:
        """Return the number of shuffle partitions. A task with more than one chunk streams its groups."""
        return min(self.portions(n_rows, dim), self.widest_shuffle)
