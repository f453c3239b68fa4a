"""Exact farthest-first traversal of each group in a DataFrame, for groups of any size.

A group that fits in a task is shuffled once and traversed locally. A larger group is never loaded
into a single task. It is stored as small blocks and traversed by iterative propose-and-verify:

1. Traverse a small candidate pool from the group to get a proposed sequence of centers.
2. Each block replays the proposal and emits its farthest row at each step as a candidate.
3. If no candidate beats the proposed center at its step, the proposal is the traversal of the
   whole group. Otherwise, add the best candidates to the pool and repeat.

Each pass corrects at least the first wrong center and usually most of them. Two million points
take about five passes, whereas selecting centers sequentially would take one pass per center.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.frames import GROUP_KEY, add_columns, aggregate, with_group_key
from farfield.kernels.batches import (
    coords_from_list_array,
    extend,
    group_ids_from_offsets,
    group_offsets,
    to_list_array,
    column_to_numpy,
    sort_within_groups,
)
from farfield.kernels.traversal import (
    TraversalResult,
    farthest_point_per_prefix,
    farthest_first_traversal,
)
from farfield.limits import Limits
from farfield.operators.shuffles import join_groups, map_groups
from farfield.sources.scratch import materialize, materialize_with_metrics

# Maximum fraction of a task's memory that one pass adds to a group's candidate pool. A larger pool
# needs fewer passes. When k is not set, the pool is sized for TYPICAL_PICKS centers.
POOL_FRACTION = 1 / 64
TYPICAL_PICKS = 128

# With up to this many large groups, input partitions yield well-filled blocks without a shuffle.
UNSHUFFLED_GROUPS = 1_024

PICK_SCHEMA = "center_rank INT, gap DOUBLE, radius DOUBLE"
PROPOSAL_SCHEMA = (
    "_centers ARRAY<ARRAY<DOUBLE>>, _ids ARRAY<BIGINT>, _reaches ARRAY<DOUBLE>"
)
CANDIDATE_SCHEMA = "_lane BIGINT, _step BIGINT, _reach DOUBLE, _beats BOOLEAN"


def require_positive(name: str, value: int) -> None:
    if value is None or value < 1:
        raise ValueError(f"{name} must be at least 1, not {value!r}")


def farthest_first(
    points: DataFrame,
    k: int | None,
    by: Sequence[str] = (),
    seed: int | str | None = None,
    *,
    dim: int = 2,
    start_from: str | None = None,
    shrink: float | None = None,
    rows_per_group: int | None = None,
    number: str | None = None,
) -> DataFrame:
    """Select up to ``k`` centers per group, with a covering radius at most twice the optimum.

    The first center is the row with the lowest ``point_id``. Each subsequent center is the row
    farthest from its nearest center, with ties broken by lowest id. No location is selected twice.
    Returns the selected rows with ``center_rank`` (1-based), ``gap`` (distance to the nearest
    earlier center) and ``radius`` (maximum distance from any row in the group to the centers so far).

    ``seed`` is a number or SQL expression that replaces id order with a pseudo-random order.
    ``start_from`` names a column with each row's squared distance to pre-existing centers.
    ``shrink`` also stops a group once its radius drops to the first radius divided by this factor.
    ``rows_per_group`` is a guaranteed upper bound on group size, used to skip counting rows.
    ``number`` is a SQL expression for a dense group index, used to balance groups across tasks.
    """
    if k is not None or shrink is None:
        require_positive("k", k)
    order_col = "point_id"
    if seed is not None:
        order_col = "_order"
        points = add_columns(points, _order=f"xxhash64(point_id, {seed})")
    traversal = _Traversal(tuple(by), dim, k, shrink, order_col, start_from)
    limits = Limits.of(points.sparkSession)
    if limits.fits_task(rows_per_group, dim):
        centers_df = traversal.of_small_groups(points)
    elif by:
        centers_df = traversal.of_any_groups(points, limits, number)
    else:
        centers_df = replace(traversal, by=("_all",)).of_large_groups(
            add_columns(points, _all=0), limits
        )
    return centers_df.drop("_order", "_all")


@dataclass(frozen=True)
class _Traversal:
    by: tuple[str, ...]
    dim: int
    k: int | None
    shrink: float | None
    order: str
    start_from: str | None

    def of_any_groups(
        self, points: DataFrame, limits: Limits, number: str | None
    ) -> DataFrame:
        """Count the rows per group and dispatch each group to the small- or large-group strategy."""
        sizes_df, metrics = materialize_with_metrics(
            aggregate(points, self.by, _rows="count(*)"),
            total="coalesce(sum(_rows), 0)",
            smallest="coalesce(min(_rows), 0)",
            largest="coalesce(max(_rows), 0)",
        )
        max_group_rows = limits.group_rows(metrics.total, self.dim)
        tasks = limits.tasks(metrics.total, self.dim)
        if metrics.largest <= max_group_rows:
            return self.of_small_groups(
                points, min(tasks, max(1, metrics.n_rows)), number
            )
        if metrics.smallest > max_group_rows:
            return self.of_large_groups(points, limits, metrics.n_rows, tasks)

        max_large_groups = min(metrics.n_rows, metrics.total // max_group_rows)
        large_keys_df = sizes_df.filter(f"_rows > {max_group_rows}")
        small_groups_df, large_groups_df = (
            join_groups(
                points, large_keys_df, self.by, how, lookup_rows=max_large_groups
            )
            for how in ("left_anti", "left_semi")
        )
        return self.of_small_groups(small_groups_df, tasks, number).unionByName(
            self.of_large_groups(large_groups_df, limits, max_large_groups, tasks)
        )

    def of_small_groups(
        self, points: DataFrame, tasks: int | None = None, number: str | None = None
    ) -> DataFrame:
        schema = f"{points.schema.toDDL()}, {PICK_SCHEMA}"
        return map_groups(
            points,
            self.by,
            self._pick,
            schema,
            order=[self.order],
            tasks=tasks,
            number=number,
        )

    def of_large_groups(
        self, points: DataFrame, limits: Limits, n_groups: int = 1, tasks: int = 1
    ) -> DataFrame:
        row_schema = points.schema.toNullable().toDDL()
        if n_groups > UNSHUFFLED_GROUPS:
            points = points.repartitionByRange(tasks, *self.by, self.order)
        blocks_df = points.sortWithinPartitions(*self.by).mapInArrow(
            self._pack, f"{row_schema}, _block ARRAY<STRUCT<{row_schema}>>"
        )
        blocks_df = materialize(
            with_group_key(blocks_df, self.by).selectExpr(
                GROUP_KEY, "spark_partition_id() AS _part", "_block"
            )
        )

        # Blocks are hashed into buckets (lanes). Each adds its best candidate per step to the pool.
        lanes = math.ceil(
            POOL_FRACTION * limits.task_values / self.dim / (self.k or TYPICAL_PICKS)
        )
        find_candidates = partial(self._nominate, lanes)
        pool_df, pending_df = None, blocks_df
        while True:
            candidates_df = pending_df.mapInArrow(
                find_candidates, f"{row_schema}, {CANDIDATE_SCHEMA}"
            )
            row_expr = (
                f"struct({', '.join(f'`{name}`' for name in points.columns)}, _beats)"
            )
            best_expr = f"max_by({row_expr}, struct(_reach, ~{self.order}))"
            next_pool_df = aggregate(
                candidates_df, [*self.by, "_lane", "_step"], best=best_expr
            ).select("best.*")
            if pool_df is not None:
                next_pool_df = next_pool_df.unionByName(
                    add_columns(pool_df, _beats="false")
                )
            pool_df, metrics = materialize_with_metrics(
                next_pool_df, beaten="count_if(_beats)"
            )
            if not metrics.beaten:
                return self.of_small_groups(pool_df.drop("_beats"))

            schema = f"{row_schema}, _beats BOOLEAN, {PROPOSAL_SCHEMA}"
            proposals_df = map_groups(
                pool_df, self.by, self._propose, schema, order=[self.order]
            )
            proposals_df = with_group_key(proposals_df, self.by).select(
                GROUP_KEY, "_centers", "_ids", "_reaches"
            )
            max_centers = min(metrics.n_rows, n_groups * (self.k or metrics.n_rows))
            if max_centers * (self.dim + 2) <= limits.broadcast_values:
                pending_df = blocks_df.join(F.broadcast(proposals_df), GROUP_KEY)
            else:
                replicated_df = (
                    blocks_df.select(GROUP_KEY, "_part")
                    .distinct()
                    .join(proposals_df.hint("merge"), GROUP_KEY)
                )
                pending_df = blocks_df.join(
                    replicated_df.hint("merge"), [GROUP_KEY, "_part"]
                )

    def _coords_and_reach(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sq_dists = (
            column_to_numpy(rows, self.start_from)
            if self.start_from
            else np.full(len(rows), np.inf)
        )
        return coords_from_list_array(rows.column("coords"), self.dim), sq_dists

    def _traverse(self, rows: pa.RecordBatch, offsets: np.ndarray) -> TraversalResult:
        return farthest_first_traversal(
            *self._coords_and_reach(rows), offsets, self.k, self.shrink
        )

    def _pick(
        self, rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        centers = self._traverse(rows, offsets)
        yield extend(
            rows.take(centers.row),
            center_rank=centers.rank,
            gap=pa.array(
                np.sqrt(centers.squared_gap), mask=np.isinf(centers.squared_gap)
            ),
            radius=np.sqrt(centers.squared_radius),
        )

    def _pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each group's rows in each batch into a ``_block`` array on the group's first row."""
        for batch in filter(len, batches):
            offsets = group_offsets(batch, self.by)
            batch = sort_within_groups(batch, offsets, [self.order])
            rows = pa.StructArray.from_arrays(batch.columns, batch.schema.names)
            yield extend(batch.take(offsets[:-1]), _block=to_list_array(rows, offsets))

    def _propose(
        self, pool: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per unconverged group, with its centers and each step's squared distance."""
        centers = self._traverse(pool, offsets)
        center_rows = pool.take(centers.row)
        center_offsets = np.append(np.flatnonzero(centers.rank == 1), len(centers.rank))
        sq_dists = np.insert(
            centers.squared_radius,
            center_offsets[:-1],
            centers.squared_gap[center_offsets[:-1]],
        )
        proposals = extend(
            center_rows.take(center_offsets[:-1]),
            _centers=to_list_array(
                center_rows.column("coords").cast(pa.list_(pa.float64())),
                center_offsets,
            ),
            _ids=to_list_array(
                center_rows.column(self.order).cast(pa.int64()), center_offsets
            ),
            _reaches=to_list_array(
                sq_dists, center_offsets + np.arange(len(center_offsets))
            ),
        )
        is_unconverged = np.logical_or.reduceat(
            column_to_numpy(pool, "_beats"), offsets[:-1]
        )
        yield proposals.filter(
            is_unconverged[
                group_ids_from_offsets(offsets)[centers.row[center_offsets[:-1]]]
            ]
        )

    def _nominate(
        self, lanes: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's farthest row at each step of its group's proposal.

        If there is no proposal yet, use the block's own traversal.
        """
        for batch in batches:
            for i in range(len(batch)):
                block = pa.RecordBatch.from_struct_array(
                    batch.column("_block")[i].values
                )
                ids = column_to_numpy(block, self.order)
                if "_centers" in batch.schema.names:
                    centers = coords_from_list_array(
                        batch.column("_centers")[i].values, self.dim
                    )
                    indices, sq_dists = farthest_point_per_prefix(
                        *self._coords_and_reach(block), centers
                    )
                    proposed_sq_dists = batch.column("_reaches")[i].values.to_numpy()
                    has_lower_id = (
                        ids[indices[:-1]] < batch.column("_ids")[i].values.to_numpy()
                    )
                    is_better = (sq_dists > proposed_sq_dists) | (
                        (sq_dists == proposed_sq_dists) & np.append(has_lower_id, False)
                    )
                else:
                    indices, _, sq_dists, _ = self._traverse(
                        block, np.array([0, len(block)])
                    )
                    is_better = np.ones(len(indices), dtype=bool)
                yield extend(
                    block.take(indices),
                    _lane=np.full(
                        len(indices), hash((int(ids[0]), int(ids[-1]))) % lanes
                    ),
                    _step=np.arange(len(indices)),
                    _reach=sq_dists,
                    _beats=is_better,
                )
