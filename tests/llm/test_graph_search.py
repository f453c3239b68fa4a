from __future__ import annotations

import functools
import math

import numpy as np
import pytest

from farfield.functions.frames import create_local_df
from farfield.llm import graph_search, queries
from farfield.llm.graph_search import search, search_to_recall
from farfield.llm.neighbor_graph import build_graph
from farfield.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.made_up import collect_sorted_by_id, with_conflicting_columns

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def exact_nearest(
    vectors: dict[int, list[float]], query_vectors: dict[int, list[float]], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id, query in query_vectors.items():
        scores = (matrix * query).sum(axis=1) / (
            np.linalg.norm(matrix, axis=1) * np.linalg.norm(query)
        )
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def recall(results: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in results} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_across_blocks_with_one_third_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(9000, 12)) @ rng.normal(size=(12, 48))
    matrix[::3] = matrix[0]
    matrix[1:900:3] = matrix[1] + 0.05 * matrix[2:900:3]
    vectors = dict(enumerate(matrix.tolist()))
    query_vectors = {i: vectors[i] for i in range(0, 9000, 100)} | {
        -i: (-matrix[i]).tolist() for i in range(1, 20)
    }
    graph = build_graph(
        create_local_df(spark, vectors.items(), VECTOR_SCHEMA), degree=12
    )
    results = search(
        graph,
        create_local_df(spark, query_vectors.items(), VECTOR_SCHEMA),
        5,
        beam_width=32,
    ).collect()
    assert graph.n_blocks > 1 and graph.n_nodes == 6001
    assert (
        len(results) == 5 * len(query_vectors)
        and recall(results, exact_nearest(vectors, query_vectors, 5)) >= 0.97
    )


def test_widens_beam_when_recall_is_low(spark, monkeypatch):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(3000, 40)).tolist()))
    query_vectors = {-i: [-x for x in vectors[i]] for i in range(1, 60)}
    graph = build_graph(
        create_local_df(spark, vectors.items(), VECTOR_SCHEMA), degree=16, max_rounds=3
    )
    queries_df = create_local_df(spark, query_vectors.items(), VECTOR_SCHEMA)
    expected = exact_nearest(vectors, query_vectors, 5)
    monkeypatch.delattr(graph_search, "nearest_nodes")
    narrow_results, widened_results = (
        search_fn(graph, queries_df, 5, beam_width=16).collect()
        for search_fn in (search, search_to_recall)
    )
    assert recall(narrow_results, expected) < 0.9 <= recall(widened_results, expected)


def test_nearest_embeddings_maintains_recall_on_disconnected_graph(
    spark, tmp_path, monkeypatch
):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(300, 32)).tolist()))
    create_local_df(spark, vectors.items(), VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    monkeypatch.setattr(
        queries, "build_graph", functools.partial(build_graph, degree=1, max_rounds=1)
    )
    expected = exact_nearest(vectors, {i: vectors[i] for i in range(0, 300, 50)}, 5)
    assert_same_rows(queries.nearest_embeddings(spark, str(tmp_path)), expected)


def test_vectors_within_rounding_error_are_ranked_exactly(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1000, 16))
    matrix[:400] = matrix[0] + 1e-4 * rng.normal(size=(400, 16))
    matrix[400:500] = matrix[400] + 1e-4 * rng.normal(size=(100, 16))
    # Scaling by a power of two is exact in floating point, so these all tie on cosine similarity.
    matrix[500:700] = matrix[500] * 2.0 ** np.arange(-100, 100)[:, None]
    vectors = dict(enumerate(matrix.tolist()))
    query_vectors = {i: vectors[i] for i in range(0, 700, 25)}
    graph = build_graph(create_local_df(spark, vectors.items(), VECTOR_SCHEMA))
    results_df = search(
        graph, create_local_df(spark, query_vectors.items(), VECTOR_SCHEMA), 5
    )
    assert_same_rows(results_df, exact_nearest(vectors, query_vectors, 5))


def test_handles_invalid_rows_ties_duplicates_and_extra_columns(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        4: [2.0, 0.0],
        3: [1.0, 0.0],
        -7: [-1.0, 0.0],
        9: [0.0, 1e-30],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_vectors.items(),
        *valid_vectors.items(),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 20),
    ]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, VECTOR_SCHEMA), "node", "score"
    )
    assert_same_rows(
        search(build_graph(vectors_df), vectors_df, 5),
        exact_nearest(valid_vectors, valid_vectors, 5),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates_returns_no_rows(spark, rows):
    vectors_df = create_local_df(spark, rows, VECTOR_SCHEMA)
    assert search(build_graph(vectors_df), vectors_df, 5).collect() == []


def test_sample_embeddings_match_exact_search(spark, sample_dir):
    vectors = {
        row.vec_id: row.embedding
        for row in collect_sorted_by_id(read_table(spark, sample_dir, "embeddings"))
    }
    expected = exact_nearest(
        vectors, {i: vector for i, vector in vectors.items() if i % 50 == 0}, 5
    )
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
