"""A nearest-neighbor graph for cosine similarity, built with NN-descent (Dong, Charikar and Li, 2011).

The graph is initialized randomly. In each round, every node's forward and reverse neighbors are
joined with their vectors and compared pairwise, and each node keeps the nearest found so far.

Nodes are the distinct vectors, numbered from 0, and node ``i`` is assigned to block ``i % n_blocks``.
Vectors are normalized and quantized so that squared distances are exact integers, which makes the
graph deterministic across clusters and task retries.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farfield.functions.frames import add_columns, aggregate
from farfield.kernels.batches import to_list_array, column_to_numpy
from farfield.limits import Limits
from farfield.llm.groups import with_group_position
from farfield.llm.texts import (
    kernel_column,
    pack_matrix,
    counts_to_offsets,
    unpack_matrix,
)
from farfield.operators.shuffles import map_groups
from farfield.sources.scratch import (
    materialize,
    materialize_with_metrics,
    store,
    store_with_metrics,
)

# With vectors scaled to this norm, float32 represents every squared distance exactly.
QUANTIZATION_SCALE = 2000
DISTANCE_BITS = 24
MAX_DISTANCE = (1 << DISTANCE_BITS) - 1

# Minimum and maximum block size, measured in vector elements of the block's own nodes.
LEAST_BLOCK_VALUES = 1 << 16
MOST_BLOCK_VALUES = 600_000

# Only this many of the nearest candidates in each neighborhood are proposed to a node.
N_PROPOSALS = 4

# Number of neighborhoods compared in one batched matrix multiplication.
NODES_PER_CHUNK = 64

NEIGHBOR_LISTS_SCHEMA = "node BIGINT, neighbors ARRAY<BIGINT>, distances ARRAY<INT>"


@dataclass(frozen=True)
class NeighborGraph:
    """``nodes`` has ``node, key, code, neighbors``; ``rows`` has ``key, vec_id, vector, norm``."""

    nodes: DataFrame
    rows: DataFrame
    n_nodes: int
    n_blocks: int
    dim: int
    degree: int


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return ``vec_id, vector, norm, key`` for rows with a non-null ID and a finite, nonzero ``embedding``."""
    df = vectors_df.selectExpr(
        "BIGINT(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    norm_sql = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))"
    df = add_columns(df, norm=norm_sql, key="xxhash64(vector)")
    return df.where("vec_id IS NOT NULL AND norm > 0 AND norm < DOUBLE('inf')")


def quantize_vector() -> Column:
    """Normalize the ``vector`` column and quantize it to 16-bit integers. Vectors must be valid."""

    def kernel(vectors: pa.Array) -> dict:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        return {
            "code": pack_matrix(
                np.rint(normalized * QUANTIZATION_SCALE).astype(np.int16)
            )
        }

    return kernel_column(F.col("vector"), kernel, "code BINARY")["code"]


def cogroup_blocks(
    left_df: DataFrame,
    right_df: DataFrame,
    n_blocks: int,
    kernel: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup by ``block`` and run ``kernel(left_batch, right_batch)`` for each block in ``left_df``."""
    n_partitions = min(n_blocks, Limits.of(left_df.sparkSession).widest_shuffle)
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def apply_kernel(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if not len(left_table):
            return empty_table
        batches = (
            pa.record_batch(
                [column.combine_chunks() for column in table.columns],
                schema=table.schema,
            )
            for table in (left_table, right_table)
        )
        return pa.table(kernel(*batches)).cast(empty_table.schema)

    left_grouped, right_grouped = (
        add_columns(df, block="INT(block)")
        .repartitionById(n_partitions, "block")
        .groupBy("block")
        for df in (left_df, right_df)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(apply_kernel, schema)


def build_graph(
    vectors_df: DataFrame,
    degree: int = 32,
    max_rounds: int | None = None,
    tolerance: float = 0.001,
) -> NeighborGraph:
    """Index the valid ``vec_id, embedding`` rows, linking each vector to ``degree`` approximate nearest neighbors.

    Iterates until the relative improvement in neighbor distances falls below ``tolerance``, with no
    round limit unless ``max_rounds`` is given. A row is excluded if its ID is null, or if its vector
    is null, is zero, contains a null or non-finite value, or does not have the most common dimension.
    Identical vectors share a node. Other columns are ignored.
    """
    if not 1 <= degree < 64 or (max_rounds is not None and max_rounds < 1):
        raise ValueError("the degree must be 1 to 63, and there must be a round")
    valid_df = materialize(filter_valid_vectors(vectors_df))
    dim = valid_df.selectExpr("coalesce(mode(size(vector), true), 1)").first()[0]
    valid_df = valid_df.where(f"size(vector) = {dim}")
    codes_df = valid_df.select("key", quantize_vector().alias("code")).dropDuplicates(
        ["key"]
    )
    codes_df, metrics = materialize_with_metrics(codes_df)
    codes_df = store(with_group_position(codes_df, "node", [], ["key"]))
    n_nodes = metrics.n_rows
    n_blocks = _block_count(n_nodes * dim, Limits.of(vectors_df.sparkSession).cores)

    random_neighbors_sql = f"transform(sequence(1, {2 * degree}), i -> pmod(xxhash64(node, i), {max(n_nodes, 1)}))"
    graph_df = codes_df.selectExpr(
        "node",
        f"{random_neighbors_sql} AS neighbors",
        "CAST(array() AS ARRAY<INT>) AS distances",
    )
    total_distance_sql = (
        f"coalesce(sum(get(distances, least(size(distances), {degree}) - 1)), 0)"
    )
    prev_total_distance = math.inf
    for _ in itertools.islice(itertools.count(), max_rounds):
        graph_df, metrics = store_with_metrics(
            _run_nn_descent_round(graph_df, codes_df, degree, n_blocks),
            reach=total_distance_sql,
        )
        if metrics.reach >= (1 - tolerance) * prev_total_distance:
            break
        prev_total_distance = metrics.reach
    nodes_df = store(
        codes_df.join(graph_df.drop("distances").hint("merge"), "node", "left")
    )
    return NeighborGraph(nodes_df, valid_df, n_nodes, n_blocks, dim, degree)


def _block_count(n_values: int, n_cores: int) -> int:
    """Choose a block count so that each block fits in a task, preferring a multiple of the core count."""
    n_waves = math.ceil(n_values / MOST_BLOCK_VALUES / n_cores)
    return max(1, min(n_waves * n_cores, n_values // LEAST_BLOCK_VALUES))


def _run_nn_descent_round(
    graph_df: DataFrame, codes_df: DataFrame, degree: int, n_blocks: int
) -> DataFrame:
    """Run one NN-descent round. Each node's list holds its forward and reverse neighbors, nearest first."""
    block_sql = f"node % {n_blocks}"
    neighborhoods_df = graph_df.selectExpr(
        f"{block_sql} AS block", "array_prepend(neighbors, node) AS members"
    )
    # Deduplicate so that a vector is shuffled once per block, however many of its nodes reference it.
    block_nodes_df = neighborhoods_df.selectExpr(
        "block", "explode(members) AS node"
    ).distinct()
    bounds_df = graph_df.selectExpr(
        "node", f"coalesce(get(distances, {degree - 1}), {MAX_DISTANCE}) AS bound"
    )
    members_df = block_nodes_df.join(codes_df.hint("merge"), "node").join(
        bounds_df.hint("merge"), "node"
    )
    proposals_df = cogroup_blocks(
        neighborhoods_df,
        members_df,
        n_blocks,
        lambda *batches: _local_join(*batches, degree),
        NEIGHBOR_LISTS_SCHEMA,
    )

    def keep_nearest(batch: pa.RecordBatch, _):
        src, dst, distances = _flatten_edges(
            build_neighbor_lists(*_flatten_edges(batch), degree)
        )
        yield build_neighbor_lists(
            np.append(src, dst), np.append(dst, src), np.tile(distances, 2), 2 * degree
        )

    def merge_reverse_edges(batch: pa.RecordBatch, _):
        yield build_neighbor_lists(*_flatten_edges(batch), 2 * degree)

    top_k_exprs = (f"slice({name}, 1, {degree})" for name in ("neighbors", "distances"))
    merged_df = proposals_df.union(
        graph_df.where("size(distances) > 0").selectExpr("node", *top_k_exprs)
    )
    n_partitions = min(n_blocks, Limits.of(graph_df.sparkSession).widest_shuffle)
    for step in (keep_nearest, merge_reverse_edges):
        keyed_df = add_columns(merged_df, block=block_sql)
        merged_df = map_groups(
            keyed_df,
            ["block"],
            step,
            NEIGHBOR_LISTS_SCHEMA,
            tasks=n_partitions,
            number="block",
        )
    return merged_df


def _local_join(
    neighborhoods: pa.RecordBatch, members: pa.RecordBatch, degree: int
) -> pa.RecordBatch:
    """Compute pairwise distances in each neighborhood and propose candidates closer than a node's ``bound``."""
    node_ids = column_to_numpy(members, "node")
    bounds = column_to_numpy(members, "bound")
    codes = unpack_matrix(members.column("code"), np.int16)
    member_lists = neighborhoods.column("members")
    sizes = member_lists.value_lengths().to_numpy()
    positions = np.arange(sizes.max(), dtype=np.int32)
    valid_mask = positions < sizes[:, None]
    member_indices = np.zeros(valid_mask.shape, dtype=np.int32)
    member_indices[valid_mask] = pc.index_in(
        member_lists.flatten(), members.column("node")
    ).to_numpy()

    proposals = []
    for start in range(0, len(member_indices), NODES_PER_CHUNK):
        indices = member_indices[start : start + NODES_PER_CHUNK]
        is_valid = valid_mask[start : start + NODES_PER_CHUNK]
        vectors = codes[indices].astype(np.float32)
        dot_products = (vectors @ vectors.transpose(0, 2, 1).copy()).astype(np.int32)
        squared_norms = dot_products[:, positions, positions]
        distances = (
            squared_norms[:, :, None] + squared_norms[:, None, :] - 2 * dot_products
        )
        distances[
            (indices[:, :, None] == indices[:, None, :]) | ~is_valid[:, None, :]
        ] = MAX_DISTANCE
        # Pack the position into the low bits so that a plain sort also identifies the nearest members.
        nearest = np.sort(distances << 7 | positions, axis=2)[:, :, :N_PROPOSALS]
        row_idx, position, _ = improved = np.nonzero(
            nearest >> 7 < (bounds[indices] * is_valid)[:, :, None]
        )
        proposals.append(
            (
                indices[row_idx, position],
                indices[row_idx, nearest[improved] & 127],
                nearest[improved] >> 7,
            )
        )
    src_idx, dst_idx, distances = map(np.concatenate, zip(*proposals))
    return build_neighbor_lists(node_ids[src_idx], node_ids[dst_idx], distances, degree)


def _flatten_edges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    neighbors = batch.column("neighbors")
    src = np.repeat(
        column_to_numpy(batch, "node"), neighbors.value_lengths().to_numpy()
    )
    return (
        src,
        neighbors.flatten().to_numpy(),
        batch.column("distances").flatten().to_numpy(),
    )


def top_k_neighbor_indices(
    src: np.ndarray, dst: np.ndarray, distances: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edge indices of each source's ``count`` nearest distinct neighbors, in order, and per-source offsets."""
    group_ids = pa.array(src).dictionary_encode().indices.to_numpy().astype(np.int64)
    tie_bits = 63 - DISTANCE_BITS - int(group_ids.max(initial=1)).bit_length()
    sort_key = (group_ids << DISTANCE_BITS | distances) << tie_bits | dst & (
        (1 << tie_bits) - 1
    )
    order = np.argsort(sort_key)
    order = order[np.diff(sort_key[order], prepend=-1) != 0]
    sizes = np.bincount(group_ids[order])
    rank = np.arange(len(order)) - np.repeat(counts_to_offsets(sizes)[:-1], sizes)
    return order[rank < count], counts_to_offsets(np.minimum(sizes, count))


def build_neighbor_lists(
    src: np.ndarray, dst: np.ndarray, distances: np.ndarray, count: int
) -> pa.RecordBatch:
    top_k_idx, offsets = top_k_neighbor_indices(src, dst, distances, count)
    return pa.record_batch(
        {
            "node": src[top_k_idx[offsets[:-1]]],
            "neighbors": to_list_array(dst[top_k_idx], offsets),
            "distances": to_list_array(distances[top_k_idx], offsets),
        }
    )
