"""Exact brute-force cosine search, the fallback for queries that a neighbor graph cannot serve.

Queries and indexed rows are both partitioned into bounded blocks, and every query block is compared
with every row block. The cost is proportional to the number of queries times the number of rows.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate
from farfield.kernels.batches import column_to_numpy
from farfield.llm.neighbor_graph import MOST_BLOCK_VALUES, NeighborGraph, cogroup_blocks

# Maximum number of cosine scores held in memory at once.
MAX_SCORES_PER_CHUNK = 1 << 19

# Scores closer than this may swap ranks, because floating-point rounding depends on summation order.
ROUNDING_TOLERANCE = 1e-12


def nearest_nodes(
    graph: NeighborGraph, queries: DataFrame, n_queries: int, count: int
) -> DataFrame:
    """Return ``query, node`` for the top ``count`` nodes by cosine for each distinct ``key, vector, norm``.

    Ties are broken by the node's smallest ``vec_id``. ``n_queries`` is an upper bound on the query count.
    """
    n_query_blocks = max(1, math.ceil(n_queries * graph.dim / MOST_BLOCK_VALUES))
    n_node_blocks = graph.n_blocks
    nodes = aggregate(
        graph.rows,
        ["key"],
        vec_id="min(vec_id)",
        vector="first(vector)",
        norm="first(norm)",
    )
    nodes = nodes.join(graph.nodes.select("key", "node").hint("merge"), "key")
    nodes = add_columns(
        nodes,
        lane=f"explode(sequence(0, {n_query_blocks - 1}))",
        part=f"node % {n_node_blocks}",
    )
    replicated_queries = add_columns(
        queries,
        lane=f"pmod(key, {n_query_blocks})",
        part=f"explode(sequence(0, {n_node_blocks - 1}))",
    )
    candidates = cogroup_blocks(
        *(
            add_columns(side, block=f"lane * {n_node_blocks} + part")
            for side in (replicated_queries, nodes)
        ),
        n_query_blocks * n_node_blocks,
        functools.partial(_search_block, dim=graph.dim, count=count),
        "query BIGINT, node BIGINT, vec_id BIGINT, score DOUBLE",
    )
    rank_expr = "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id)"
    return (
        add_columns(candidates, place=rank_expr)
        .filter(f"place <= {count}")
        .select("query", "node")
    )


def _search_block(
    queries: pa.RecordBatch, nodes: pa.RecordBatch, dim: int, count: int
) -> pa.RecordBatch:
    query_vectors, node_vectors = (
        side.column("vector").flatten().to_numpy().reshape(-1, dim)
        for side in (queries, nodes)
    )
    query_norm = column_to_numpy(queries, "norm")
    node_norm = column_to_numpy(nodes, "norm")
    vec_id = column_to_numpy(nodes, "vec_id")
    results = []
    chunk_size = max(1, MAX_SCORES_PER_CHUNK // max(len(nodes), 1))
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        approx_scores = (
            query_vectors[chunk]
            @ node_vectors.T
            / (query_norm[chunk, None] * node_norm)
        )
        cutoff = (
            np.partition(approx_scores, -count, axis=1)[:, [-count]]
            if len(nodes) > count
            else -np.inf
        )
        query_idx, node_idx = np.nonzero(approx_scores >= cutoff - ROUNDING_TOLERANCE)
        query_idx = query_idx + start
        # Sum in dimension order, matching the SQL implementation, so that both produce the same ties.
        dot = sum(
            query_vectors[query_idx, axis] * node_vectors[node_idx, axis]
            for axis in range(dim)
        )
        score = dot / (query_norm[query_idx] * node_norm[node_idx])
        order = np.lexsort((vec_id[node_idx], -score, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
        ]
        results.append((query_idx[top_k], node_idx[top_k], score[top_k]))
    query_idx, node_idx, score = map(np.concatenate, zip(*results))
    return pa.record_batch(
        {
            "query": queries.column("key").take(query_idx),
            "node": nodes.column("node").take(node_idx),
            "vec_id": vec_id[node_idx],
            "score": score,
        }
    )
