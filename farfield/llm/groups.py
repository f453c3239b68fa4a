"""Skew-tolerant row numbering and joins in plain Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farfield.limits import Limits

# Each group is split into this many hash buckets, which are numbered in parallel.
N_BUCKETS = 1024

# Maximum number of hot keys to broadcast. Any other key has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

TEXT_DIGEST_SQL = "unhex(sha2(coalesce(STRING(text), ''), 256))"


def with_group_position(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    first: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each ``group_cols`` group.

    Rows are ordered by the ``first`` columns, which must have low cardinality, and then in a
    pseudorandom order determined only by ``key_cols``. ``group_cols`` and ``first`` must not contain
    nulls. The input is read twice, so materialize it if it is expensive to compute.
    """
    bucket_cols = [*group_cols, *first, "_slice"]
    bucketed = df.withColumn("_slice", F.pmod(F.xxhash64(*key_cols), F.lit(N_BUCKETS)))
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(*first, "_slice")
    )
    bucket_offsets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (running_count - F.col("count")).alias("_start"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(*key_cols)) - 1
    )
    numbered = bucketed.join(bucket_offsets.hint("merge"), bucket_cols).withColumn(
        output_col, F.col("_start") + index_in_bucket
    )
    return numbered.drop("_slice", "_start")


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    count: str,
    max_count: int | None,
) -> DataFrame:
    """Inner join ``df`` to a narrow lookup table with one row per join key.

    The lookup's ``count`` column holds the number of rows with each key, and ``max_count`` is its
    maximum. Up to ``MAX_HOT_KEYS`` hot keys use a broadcast join, so only the remaining rows are
    shuffled.
    """
    on = list(on)
    hot_key_threshold = Limits.of(df.sparkSession).hot_rows
    if (max_count or 0) <= hot_key_threshold:
        return df.join(lookup.hint("merge"), on)
    hot_lookup = (
        lookup.filter(F.col(count) > hot_key_threshold)
        .orderBy(F.desc(count), *on)
        .limit(MAX_HOT_KEYS)
    )
    non_skewed_df = df.join(F.broadcast(hot_lookup.select(*on)), on, "left_anti")
    return non_skewed_df.join(lookup.hint("merge"), on).unionByName(
        df.join(F.broadcast(hot_lookup), on)
    )


def int_array_literal(values: Sequence[int]) -> str:
    """Return SQL for a constant array, as a single string so that thousands of values parse quickly."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<BIGINT>)"


def range_bucket_index(value_expr: str, starts: Sequence[int]) -> str:
    """Return SQL that binary searches sorted ``starts`` for the index of the last entry <= ``value_expr``, or 0."""
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(starts).bit_length()))
    )
    condition = f"get({int_array_literal(starts)}, _place + _step) <= {value_expr}"
    return f"aggregate(array({steps}), 0, (_place, _step) -> IF({condition}, _place + _step, _place))"
