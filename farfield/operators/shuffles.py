"""Skew-resistant joins and grouped maps that prevent a single key from overloading a task."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.frames import (
    GROUP_KEY,
    add_columns,
    aggregate,
    create_local_df,
    collect_aggregates,
    with_group_key,
)
from farfield.kernels.batches import group_offsets, sort_within_groups, rebatch_by_group
from farfield.limits import Limits

# Maximum number of keys to salt. Any other key has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot-key threshold.
HOT_KEY_SAMPLES = 200

# Salts are hash-partitioned, so many small salt buckets balance better than a few large ones.
SALTS_AT_HOT_THRESHOLD = 12

GroupKernel = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    kernel: GroupKernel,
    schema: str,
    *,
    order: Sequence[str] = (),
    tasks: int | None = None,
    number: str | None = None,
) -> DataFrame:
    """Apply ``kernel(batch, offsets)`` to batches of complete groups, each sorted by ``order``.

    Unlike ``applyInPandas``, one call processes many small groups. The caller must ensure that each
    group fits in a task. ``number`` is a SQL expression for a dense group index. With ``tasks``, it
    distributes a few large groups evenly, where hash partitioning would leave some tasks idle.
    """

    def process_partition(batches):
        for batch in rebatch_by_group(batches, by):
            offsets = group_offsets(batch, by)
            batch = sort_within_groups(batch, offsets, order)
            yield from kernel(batch, offsets)
            # Release this batch before the next one is buffered.
            del batch

    if not by:
        return df.repartition(1).mapInArrow(process_partition, schema)
    if tasks and number:
        partitioned_df = df.repartitionById(
            tasks, F.expr(f"CAST(pmod({number}, {tasks}) AS INT)")
        )
    else:
        partitioned_df = df.repartition(tasks, *by) if tasks else df.repartition(*by)
    return partitioned_df.sortWithinPartitions(*by).mapInArrow(
        process_partition, schema
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    rows_per_key: int | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per join key.

    ``lookup_rows`` is a guaranteed upper bound on the row count of ``lookup_df``, which is
    broadcast if small enough. ``rows_per_key`` is a guaranteed upper bound on the rows per key in
    ``df``. Unless it rules out skew, ``df`` is sampled to detect hot keys. Their rows are salted,
    and the matching lookup rows are replicated for each salt.
    """
    on = list(on)
    limits = Limits.of(df.sparkSession)
    if lookup_rows is not None and _fits_broadcast(lookup_df, lookup_rows, limits):
        return df.join(F.broadcast(lookup_df), on, how)
    is_skew_free = rows_per_key is not None and rows_per_key <= limits.hot_rows
    hot_keys_df = None if is_skew_free else _find_hot_keys(df, on, limits)
    if hot_keys_df is None:
        return df.join(lookup_df.hint("merge"), on, how)

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = add_columns(side_df, _key=_key_hash_sql(on)).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )
        return add_columns(joined_df, _salt=salt_expr).drop("_key", "_salts")

    # Derive the salt from the row's values and input partition id, which are stable across task
    # retries. The partition id spreads duplicate rows across salts.
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    hash_expr = f"shiftright({_key_hash_sql(hashable_cols)}, 1) + spark_partition_id()"
    df = add_salt(df, f"IF(_salts IS NULL, 0L, pmod({hash_expr}, _salts))")
    lookup_df = add_salt(lookup_df, "explode(sequence(0L, coalesce(_salts, 1L) - 1))")
    return df.join(lookup_df.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_groups(
    df: DataFrame,
    lookup_df: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Run a null-safe :func:`join_lookup` on the grouping columns."""
    keyed_lookup_df = with_group_key(lookup_df, by).drop(*by)
    joined_df = join_lookup(
        with_group_key(df, by),
        keyed_lookup_df,
        [GROUP_KEY],
        how,
        lookup_rows=lookup_rows,
    )
    return joined_df.drop(GROUP_KEY)


def _fits_broadcast(df: DataFrame, n_rows: int, limits: Limits) -> bool:
    """Return whether ``df`` is small enough to broadcast, based on its row and field counts.

    Variable-length columns also count their size in bytes when cast to strings.
    """
    n_values = n_rows * sum(max(1, dtype.count(":")) for _, dtype in df.dtypes)
    size_exprs = [
        f"coalesce(sum(octet_length(STRING(`{name}`))), 0)"
        for name, dtype in df.dtypes
        if re.search("string|binary|array|map|variant", dtype)
    ]
    if size_exprs and n_values <= limits.broadcast_values:
        n_values += collect_aggregates(df, n_bytes=" + ".join(size_exprs)).n_bytes // 8
    return n_values <= limits.broadcast_values


def _key_hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in columns)})"


def _find_hot_keys(
    df: DataFrame, on: Sequence[str], limits: Limits
) -> DataFrame | None:
    """Return the hash and salt count of each of the hottest keys, or None if no key is hot."""
    fraction = min(1.0, HOT_KEY_SAMPLES / limits.hot_rows)
    hot_threshold = fraction * limits.hot_rows
    samples_per_salt = hot_threshold / SALTS_AT_HOT_THRESHOLD
    sample_df = df.selectExpr(f"{_key_hash_sql(on)} AS _key").sample(fraction, seed=0)
    counts_df = aggregate(sample_df, ["_key"], n="count(*)").where(
        f"n > {0.75 * hot_threshold}"
    )
    hot_keys = counts_df.orderBy(F.desc("n")).limit(MAX_HOT_KEYS).collect()
    if not hot_keys:
        return None
    salt_counts = [
        (key, min(limits.widest_shuffle, math.ceil(n / samples_per_salt)))
        for key, n in hot_keys
    ]
    return create_local_df(df.sparkSession, salt_counts, "_key BIGINT, _salts BIGINT")
