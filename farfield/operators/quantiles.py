"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate
from farfield.operators.shuffles import join_groups
from farfield.sources.scratch import materialize, materialize_with_metrics

BINS = 65_536


def exact_percentile(
    rows: DataFrame, by: Sequence[str], column: str, percent: int
) -> DataFrame:
    """Return each group's ``percentile``: the lowest value with at least ``percent`` % at or below it.

    Each pass builds a fixed-size histogram of the finite values in a range, then narrows the range
    to the bin containing the target rank, until one value remains. Only counts are shuffled.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent!r}")
    values = materialize(rows.selectExpr(*by, f"DOUBLE({column}) AS value"))
    rank_expr = f"(count(value) * {percent} + 99) DIV 100"
    ranges = aggregate(values, by, low="min(value)", high="max(value)", rank=rank_expr)
    while True:
        ranges, metrics = materialize_with_metrics(
            ranges, unsettled="count_if(low < high)"
        )
        if not metrics.unsettled:
            return ranges.selectExpr(*by, "low AS percentile")
        joined = join_groups(
            values, ranges.filter("low < high"), by, lookup_rows=metrics.unsettled
        )
        binned = add_columns(
            joined.filter("value BETWEEN low AND high"),
            bin=f"floor((value - low) / (high - low) * {BINS})",
        )
        histogram = aggregate(
            binned,
            [*by, "rank", "bin"],
            low="min(value)",
            high="max(value)",
            n="count(*)",
        )
        preceding_count = f"sum(n) OVER (PARTITION BY {', '.join(by)} ORDER BY bin) - n"
        narrowed = histogram.selectExpr(
            *by, "low", "high", "n", f"rank - ({preceding_count}) AS rank"
        )
        narrowed = narrowed.filter("rank BETWEEN 1 AND n").drop("n")
        ranges = narrowed.unionByName(ranges.filter("low <=> high"))
