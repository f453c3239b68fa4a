from __future__ import annotations

import math

import numpy as np

from farfield.functions.frames import create_local_df
from farfield.llm.graph_recall import measure_recall
from farfield.llm.neighbor_graph import build_graph
from tests.llm.made_up import collect_sorted_by_id, with_conflicting_columns
from tests.llm.test_graph_search import VECTOR_SCHEMA, exact_nearest

RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"


def test_counts_missed_neighbors_across_blocks(spark, tight_limits):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(300, 16)).tolist()))
    query_vectors = {i: vectors[i] for i in range(120)}
    # Query i skips its i % 6 nearest neighbors and returns the next five.
    results = [
        (i, rank - i % 6, *rest)
        for i, rank, *rest in exact_nearest(vectors, query_vectors, 10)
        if rank > i % 6
    ]
    graph = build_graph(
        create_local_df(spark, vectors.items(), VECTOR_SCHEMA), max_rounds=1
    )
    recall_df = measure_recall(
        graph,
        create_local_df(spark, query_vectors.items(), VECTOR_SCHEMA),
        create_local_df(spark, results, RESULT_SCHEMA),
        5,
    )
    assert collect_sorted_by_id(recall_df) == [
        (i, 5, 5 - i % 6, (5 - i % 6) / 5) for i in query_vectors
    ]


def test_handles_ties_duplicates_invalid_rows_and_extra_columns(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [2.0, 0.0], 2: [3.0, 0.0], 3: [0.0, 1.0]}
    rows = [
        *valid_vectors.items(),
        *valid_vectors.items(),
        (None, [1.0, 0.0]),
        (7, None),
        (8, [math.nan, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, VECTOR_SCHEMA), "block", "score"
    )
    graph = build_graph(vectors_df, max_rounds=1)
    results_df = create_local_df(spark, [(0, 1, 2, 1.0), (1, 1, 3, 0.0)], RESULT_SCHEMA)
    assert [
        row.n_found
        for row in collect_sorted_by_id(
            measure_recall(graph, vectors_df, results_df, 1)
        )
    ] == [1, 0, 0, 0]
    oversized_k_rows = collect_sorted_by_id(
        measure_recall(graph, vectors_df, results_df, 5)
    )
    assert [(row.n_nearest, row.n_found) for row in oversized_k_rows] == 2 * [
        (3, 1)
    ] + 2 * [(3, 0)]
    assert (
        measure_recall(graph, vectors_df.limit(0), results_df.limit(0), 5).collect()
        == []
    )
