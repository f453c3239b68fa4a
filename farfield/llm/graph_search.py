"""Greedy beam search over a distributed neighbor graph.

Each query keeps a beam of the nearest nodes visited so far. In each hop, all queries request the
neighbors of their newly added beam nodes from the graph blocks, which return those near enough to
enter the beam. A query finishes when its beam stops changing. No task ever holds more than one
block of the graph.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.frames import add_columns, aggregate, collect_aggregates
from farfield.kernels.batches import to_list_array, column_to_numpy
from farfield.llm.exact_search import nearest_nodes
from farfield.llm.graph_recall import measure_recall
from farfield.llm.neighbor_graph import (
    MAX_DISTANCE,
    NeighborGraph,
    cogroup_blocks,
    top_k_neighbor_indices,
    filter_valid_vectors,
    quantize_vector,
)
from farfield.llm.texts import counts_to_offsets, unpack_matrix
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import store, store_with_metrics

# Number of (query, node) distances computed per task in one hop, and per vectorized operation.
TASK_PAIRS, CHUNK_PAIRS = 1 << 21, 1 << 12

# Number of distinct queries sampled to measure recall.
N_ENTRY_POINTS = 500

RESPONSES_SCHEMA = "query BIGINT, node BIGINT, distance INT, neighbors ARRAY<BIGINT>"
BEAMS_SCHEMA = "query BIGINT, code BINARY, beam ARRAY<BIGINT>, distances ARRAY<INT>, requests ARRAY<ARRAY<BIGINT>>"


def search(
    graph: NeighborGraph, queries: DataFrame, k: int, beam_width: int = 160
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by cosine, as ``query_id, rank, vec_id, score``.

    ``queries`` has columns ``vec_id, embedding``. Rows with the query's own id are excluded.
    Scores are exact, in double precision, and ties are broken by the smaller id. If the graph has
    too few rows, all are returned. Queries with an invalid vector are omitted, duplicate queries and
    rows count once, and other columns are ignored. A wider beam improves recall but takes longer.

    Every node found within the quantization error of the last result is reranked. A query with more
    such nodes than a beam or neighbor list can hold falls back to blockwise brute-force search.
    """
    if not 1 <= k < beam_width:
        raise ValueError(f"k must be at least 1 and below the beam width, not {k}")
    return _search_graph(graph, _filter_valid_queries(graph, queries), k, beam_width)


def search_to_recall(
    graph: NeighborGraph,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.9,
    beam_width: int = 160,
) -> DataFrame:
    """Like :func:`search`, but double the beam width until recall reaches ``min_recall``.

    Recall is measured against brute force on up to ``N_ENTRY_POINTS`` distinct queries, sampled by
    hash. The mean must exceed ``min_recall`` by at least two standard errors. If that does not happen
    before the beam is wide enough to reach every node, all queries fall back to brute force.
    """
    if not 1 <= k < beam_width or not 0 <= min_recall <= 1:
        raise ValueError(
            "k must be at least 1 and below the beam width, and the recall 0 to 1"
        )
    valid_queries = _filter_valid_queries(graph, queries)
    sample_queries = store(
        _deduplicate_queries(valid_queries)
        .orderBy(F.xxhash64("key"))
        .limit(N_ENTRY_POINTS)
    )

    def meets_min_recall(results: DataFrame) -> bool:
        recall_df = measure_recall(
            graph,
            sample_queries.selectExpr("vec_id", "vector AS embedding"),
            results,
            k,
        )
        lower_bound_expr = (
            "avg(recall) - 2 * sqrt(try_divide(var_pop(recall), count(*)))"
        )
        return (
            collect_aggregates(
                recall_df, least=f"coalesce({lower_bound_expr}, 1)"
            ).least
            >= min_recall
        )

    results = store(_search_graph(graph, valid_queries, k, beam_width))
    if meets_min_recall(results):
        return results
    while (beam_width := 2 * beam_width) * graph.degree < graph.n_nodes:
        if meets_min_recall(_search_graph(graph, sample_queries, k, beam_width)):
            return _search_graph(graph, valid_queries, k, beam_width)
    return _rerank_candidates(
        graph,
        valid_queries,
        store(
            nearest_nodes(
                graph, _deduplicate_queries(valid_queries), valid_queries.count(), k + 1
            )
        ),
        k,
    )


def _filter_valid_queries(graph: NeighborGraph, queries: DataFrame) -> DataFrame:
    return store(
        filter_valid_vectors(queries).filter(f"size(vector) = {graph.dim}").distinct()
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return aggregate(
        queries,
        ["key"],
        vec_id="min(vec_id)",
        vector="first(vector)",
        norm="first(norm)",
    )


def _search_graph(
    graph: NeighborGraph, queries: DataFrame, k: int, beam_width: int
) -> DataFrame:
    quantized_queries = queries.select(
        "key", quantize_vector().alias("code")
    ).dropDuplicates(["key"])
    beams = _beam_search(graph, _initial_requests(graph, quantized_queries), beam_width)

    # Quantization moves a vector by at most sqrt(dim) / 2, so this bounds the error in the
    # difference between two distances.
    max_error = f"{2 * math.sqrt(graph.dim)}D"
    # The cutoff is the distance at rank k + 1, because one node may contain only the query itself.
    within_cutoff_expr = f"filter(distances, d -> sqrt(d) <= sqrt(coalesce(get(distances, {k}), {MAX_DISTANCE})) + {max_error})"
    # If near-ties within the quantization error overflow a beam or neighbor list, nodes may be missed.
    near_ties_expr = f"transform(close, (d, i) -> sqrt(get(close, i + {graph.degree})) - sqrt(d) <= {max_error})"
    needs_fallback_expr = (
        f"size(close) = {beam_width} OR array_contains({near_ties_expr}, true) IS TRUE"
    )
    beams = add_columns(
        add_columns(beams, close=within_cutoff_expr), crowded=needs_fallback_expr
    )
    candidates = beams.filter("NOT crowded").selectExpr(
        "query", "explode(slice(beam, 1, size(close))) AS node"
    )
    fallback_queries = beams.filter("crowded").selectExpr("query AS key")
    if n_fallback := fallback_queries.count():
        fallback_queries = _deduplicate_queries(queries).join(
            fallback_queries, "key", "left_semi"
        )
        candidates = store(
            candidates.union(nearest_nodes(graph, fallback_queries, n_fallback, k + 1))
        )
    return _rerank_candidates(graph, queries, candidates, k)


def _rerank_candidates(
    graph: NeighborGraph, queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Compute exact scores for the rows of each ``query, node`` and return the top ``k`` per query id."""
    # Among duplicate vectors only the lowest ids can rank. Keep k + 1, as one may be the query's own.
    eligible_rows = add_columns(
        graph.rows, place="dense_rank() OVER (PARTITION BY key ORDER BY vec_id)"
    )
    eligible_rows = eligible_rows.filter(f"place <= {k + 1}").join(
        graph.nodes.select("key", "node"), "key"
    )
    candidate_rows = join_lookup(
        candidates, eligible_rows.select("node", "vec_id", "vector", "norm"), ["node"]
    )
    query_vectors = queries.selectExpr(
        "key AS query", "vector AS probe", "norm AS probe_norm"
    )
    pairs = candidate_rows.join(query_vectors.dropDuplicates(["query"]), "query")
    dot_expr = (
        "aggregate(zip_with(probe, vector, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
    )
    scored = pairs.selectExpr(
        "query", "vec_id", f"{dot_expr} / (probe_norm * norm) AS score"
    )

    query_ids = queries.selectExpr("key AS query", "vec_id AS query_id")
    results = join_lookup(
        query_ids, _best(scored, "query", k + 1).drop("rank"), ["query"]
    )
    return _best(results.filter("vec_id != query_id"), "query_id", k)


def _best(scored: DataFrame, query: str, count: int) -> DataFrame:
    rank_expr = (
        f"dense_rank() OVER (PARTITION BY {query} ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        scored.selectExpr(query, rank_expr, "vec_id", "score")
        .filter(f"rank <= {count}")
        .distinct()
    )


def _initial_requests(graph: NeighborGraph, queries: DataFrame) -> DataFrame:
    """Create empty beams that request each query's entry points: hash-selected nodes and its own, if any."""
    n_nodes = max(graph.n_nodes, 1)
    n_blocks = graph.n_blocks
    entry_point_expr = f"pmod(pmod(key, {n_nodes}) + i, {n_nodes})"
    entries_expr = (
        f"transform(sequence(1, {2 * graph.degree}), i -> {entry_point_expr})"
    )
    seeded = queries.join(graph.nodes.select("key", "node"), "key", "left")
    seeded = add_columns(
        seeded,
        entries=f"array_distinct(array_compact(array_append({entries_expr}, node)))",
    )
    blocks_expr = f"array_distinct(transform(entries, e -> e % {n_blocks}))"
    return seeded.selectExpr(
        "key AS query",
        "code",
        "CAST(array() AS ARRAY<BIGINT>) AS beam",
        "CAST(array() AS ARRAY<INT>) AS distances",
        f"transform({blocks_expr}, b -> filter(entries, e -> e % {n_blocks} = b)) AS requests",
    )


def _beam_search(graph: NeighborGraph, beams: DataFrame, width: int) -> DataFrame:
    """Expand the beams until they all converge. Each request is a list of nodes from a single block."""
    n_blocks = graph.n_blocks
    # Nodes are assigned to blocks at random, so one block rarely holds more of a beam's nodes than this.
    max_per_block = min(
        width, math.ceil(width / n_blocks + 5 * math.sqrt(width / n_blocks)) + 2
    )
    pending_expr = "coalesce(sum(size(flatten(requests))), 0)"
    beams, metrics = store_with_metrics(beams, pending=pending_expr)
    n_groups = max(
        1,
        min(n_blocks, metrics.n_rows),
        -(-metrics.n_rows * width * 2 * graph.degree // TASK_PAIRS),
    )
    while metrics.pending and graph.n_nodes:
        n_replicas = math.ceil(metrics.pending / n_blocks / TASK_PAIRS)
        replicated_nodes = add_columns(
            graph.nodes, lane=f"explode(sequence(0, {n_replicas - 1}))"
        ).selectExpr(
            f"node % {n_blocks} + lane * {n_blocks} AS block",
            "node",
            "code",
            "neighbors",
        )
        bound_expr = f"coalesce(get(distances, {width - 1}), {MAX_DISTANCE}) AS bound"
        requests = beams.selectExpr(
            "query", "code", bound_expr, "explode(requests) AS nodes"
        )
        requests = add_columns(
            requests,
            block=f"nodes[0] % {n_blocks} + pmod(query, {n_replicas}) * {n_blocks}",
        )
        process_fn = functools.partial(_process_requests, share=max_per_block)
        responses = cogroup_blocks(
            requests,
            replicated_nodes,
            n_blocks * n_replicas,
            process_fn,
            RESPONSES_SCHEMA,
        )

        group_expr = f"pmod(query, {n_groups})"
        sides = (
            add_columns(side, block=group_expr)
            for side in (beams.drop("requests"), responses)
        )
        update_fn = functools.partial(
            _update_beams, width=width, n_blocks=n_blocks, n_nodes=graph.n_nodes
        )
        beams, metrics = store_with_metrics(
            cogroup_blocks(*sides, n_groups, update_fn, BEAMS_SCHEMA),
            pending=pending_expr,
        )
    return beams


def _process_requests(
    requests: pa.RecordBatch, block_nodes: pa.RecordBatch, share: int
) -> pa.RecordBatch:
    """Return up to ``share`` nearest nodes per request that are below its distance bound, with their neighbors."""
    query_codes, node_codes = (
        unpack_matrix(side.column("code"), np.int16) for side in (requests, block_nodes)
    )
    request_idx = requests.column("nodes").value_parent_indices().to_numpy()
    node_ids = requests.column("nodes").flatten()
    node_idx = pc.index_in(node_ids, block_nodes.column("node")).to_numpy()
    distances = np.empty(len(node_idx), dtype=np.int32)
    for start in range(0, len(node_idx), CHUNK_PAIRS):
        chunk = slice(start, start + CHUNK_PAIRS)
        diff = (
            node_codes.take(node_idx[chunk], axis=0)
            - query_codes.take(request_idx[chunk], axis=0)
        ).astype(np.float32)
        distances[chunk] = np.einsum("ij,ij->i", diff, diff)
    selected = np.flatnonzero(
        distances < column_to_numpy(requests, "bound")[request_idx]
    )
    selected = selected[
        top_k_neighbor_indices(
            request_idx[selected],
            node_ids.to_numpy()[selected],
            distances[selected],
            share,
        )[0]
    ]
    return pa.record_batch(
        {
            "query": requests.column("query").take(request_idx[selected]),
            "node": node_ids.take(selected),
            "distance": distances[selected],
            "neighbors": block_nodes.column("neighbors").take(node_idx[selected]),
        }
    )


def _update_beams(
    beams: pa.RecordBatch,
    responses: pa.RecordBatch,
    width: int,
    n_blocks: int,
    n_nodes: int,
) -> pa.RecordBatch:
    """Merge the responses into the beams and request the neighbors of the newly added nodes."""
    beam_nodes = beams.column("beam")
    response_query_idx = pc.index_in(
        responses.column("query"), beams.column("query")
    ).to_numpy()
    query_idx = np.append(
        response_query_idx, beam_nodes.value_parent_indices().to_numpy()
    )
    node_ids = np.append(
        column_to_numpy(responses, "node"), beam_nodes.flatten().to_numpy()
    )
    distances = np.append(
        column_to_numpy(responses, "distance"),
        beams.column("distances").flatten().to_numpy(),
    )
    top_k = top_k_neighbor_indices(query_idx, node_ids, distances, width)[0]
    top_k = top_k[np.argsort(query_idx[top_k], kind="stable")]

    block_size = -(-n_nodes // n_blocks)

    def pack_key(query: np.ndarray, node: np.ndarray) -> np.ndarray:
        return (query * n_blocks + node % n_blocks) * block_size + node // n_blocks

    added = top_k[top_k < len(responses)]
    neighbors = responses.column("neighbors").take(added)
    frontier_keys = pack_key(
        query_idx[added][neighbors.value_parent_indices().to_numpy()],
        neighbors.flatten().to_numpy(),
    )
    # The low bit tags requests, so a beam node sorts just before any request for it, which is then
    # dropped as a duplicate.
    tagged_keys = np.sort(
        np.append(
            2 * frontier_keys + 1, 2 * pack_key(query_idx[top_k], node_ids[top_k])
        )
    )
    frontier_keys = (
        tagged_keys[
            (np.diff(tagged_keys >> 1, prepend=-1) != 0) & (tagged_keys & 1 == 1)
        ]
        >> 1
    )
    request_keys, index_in_block = np.divmod(frontier_keys, block_size)
    starts = np.flatnonzero(np.diff(request_keys, prepend=-1))
    requests = to_list_array(
        index_in_block * n_blocks + request_keys % n_blocks,
        np.append(starts, len(request_keys)),
    )
    request_offsets = np.searchsorted(
        request_keys[starts], np.arange(len(beams) + 1) * n_blocks
    )

    beam_offsets = counts_to_offsets(
        np.bincount(query_idx[top_k], minlength=len(beams))
    )
    return pa.record_batch(
        {
            "query": beams.column("query"),
            "code": beams.column("code"),
            "beam": to_list_array(node_ids[top_k], beam_offsets),
            "distances": to_list_array(distances[top_k], beam_offsets),
            "requests": to_list_array(requests, request_offsets),
        }
    )
