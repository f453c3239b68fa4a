"""Recall of graph search against brute force, for tuning the graph degree and beam width.

Queries and indexed rows are both partitioned into bounded blocks, and every query block is compared
with every row block. The cost is proportional to the number of queries times the number of rows, so
use a small query sample on a large index.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate
from farfield.kernels.batches import column_to_numpy
from farfield.limits import Limits
from farfield.llm.neighbor_graph import (
    NeighborGraph,
    cogroup_blocks,
    filter_valid_vectors,
)
from farfield.sources.scratch import store_with_metrics

# Maximum number of cosine scores held in memory at once.
MAX_SCORES_PER_CHUNK = 1 << 22

# Scores closer than this count as tied, because floating-point rounding depends on summation order.
ROUNDING_TOLERANCE = 1e-12


def measure_recall(
    graph: NeighborGraph, queries: DataFrame, results: DataFrame, k: int
) -> DataFrame:
    """Compute recall@k for each query, as ``query_id, n_nearest, n_found, recall``.

    ``results`` is the output of :func:`farfield.llm.graph_search.search` for these queries. A result
    tied with the last true neighbor counts as a hit. Queries with an invalid vector or no candidates
    are omitted. Duplicate queries and rows count once, and other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC)"
    ground_truth = add_columns(
        _top_scores_per_block(graph, queries, k), place=rank_expr
    ).filter(f"place <= {k}")
    cutoffs = aggregate(
        ground_truth, ["query_id"], n_nearest="count(*)", bar="min(score)"
    )
    joined = cutoffs.join(
        results.filter(f"rank <= {k}").select("query_id", "score"), "query_id", "left"
    )
    hits = aggregate(
        joined,
        ["query_id", "n_nearest"],
        n_found=f"count_if(score >= bar - {ROUNDING_TOLERANCE})",
    )
    return add_columns(hits, recall="n_found / n_nearest")


def _top_scores_per_block(
    graph: NeighborGraph, queries: DataFrame, k: int
) -> DataFrame:
    """Return ``query_id, score`` for each query's top ``k`` cosine scores in each row block."""
    limits = Limits.of(queries.sparkSession)
    valid_queries, query_metrics = store_with_metrics(
        filter_valid_vectors(queries).filter(f"size(vector) = {graph.dim}").distinct()
    )
    rows, row_metrics = store_with_metrics(graph.rows.distinct())
    n_query_blocks = max(
        1, math.ceil(query_metrics.n_rows * graph.dim / limits.task_values)
    )
    n_row_blocks = limits.portions(row_metrics.n_rows, graph.dim)

    def assign_blocks(
        df: DataFrame, query_block_expr: str, row_block_expr: str
    ) -> DataFrame:
        assigned = add_columns(df, lane=query_block_expr, part=row_block_expr)
        return assigned.selectExpr(
            "vec_id", "vector", "norm", f"lane * {n_row_blocks} + part AS block"
        )

    hash_template = "pmod(xxhash64(vec_id, key), {})"
    replicate_template = "explode(sequence(0, {} - 1))"
    return cogroup_blocks(
        assign_blocks(
            valid_queries,
            hash_template.format(n_query_blocks),
            replicate_template.format(n_row_blocks),
        ),
        assign_blocks(
            rows,
            replicate_template.format(n_query_blocks),
            hash_template.format(n_row_blocks),
        ),
        n_query_blocks * n_row_blocks,
        functools.partial(_top_k_cosines, dim=graph.dim, k=k),
        "query_id BIGINT, score DOUBLE",
    )


def _top_k_cosines(
    queries: pa.RecordBatch, rows: pa.RecordBatch, dim: int, k: int
) -> pa.RecordBatch:
    normalized_queries, normalized_rows = (
        side.column("vector").flatten().to_numpy().reshape(len(side), dim)
        / column_to_numpy(side, "norm")[:, None]
        for side in (queries, rows)
    )
    query_id = column_to_numpy(queries, "vec_id")
    vec_id = column_to_numpy(rows, "vec_id")
    top_scores = np.full((len(queries), k), -np.inf)
    chunk_size = max(k, MAX_SCORES_PER_CHUNK // len(queries))
    for start in range(0, len(rows), chunk_size):
        scores = normalized_queries @ normalized_rows[start : start + chunk_size].T
        scores[query_id[:, None] == vec_id[start : start + chunk_size]] = -np.inf
        top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[:, -k:]
    is_valid = top_scores > -np.inf
    return pa.record_batch(
        {
            "query_id": np.repeat(query_id, is_valid.sum(axis=1)),
            "score": top_scores[is_valid],
        }
    )
