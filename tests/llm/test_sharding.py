from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from farfield.functions.frames import create_local_df
from farfield.llm import queries
from farfield.llm.sharding import (
    assign_shards,
    duplicate_text_links,
    compute_move_quotas,
)
from farfield.sources.tables import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


@given(
    st.dictionaries(st.tuples(st.integers(0, 3), st.integers(0, 3)), st.integers(1, 9)),
    st.lists(st.integers(0, 5), min_size=4, max_size=4),
)
def test_quotas_never_exceed_shard_capacity(demand, spare_capacity):
    quotas = compute_move_quotas(demand, spare_capacity)
    assert all(0 <= n <= demand[move] for move, n in quotas.items())
    for shard, free_slots in enumerate(spare_capacity):
        assert (
            sum(
                n * ((dst == shard) - (src == shard))
                for (src, dst), n in quotas.items()
            )
            <= free_slots
        )


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(0)
    pairs = itertools.combinations(range(400), 2)
    links = [
        (a, b)
        for a, b in pairs
        if rng.random() < (0.6 if a // 10 == b // 10 else 0.0005)
    ]
    links_df = create_local_df(
        spark, [*links, links[0], (1, 1), (1, None), (1, 999)], "a BIGINT, b BIGINT"
    )
    rows = collect_sorted_by_id(
        assign_shards(make_documents_df(spark, [""] * 400), links_df, 4)
    )
    assert_balanced_and_contiguous(rows, 4)
    assert sum(rows[a].shard != rows[b].shard for a, b in links) < 0.3 * len(links)


def test_skewed_group_fills_a_shard_without_splitting_other_groups(spark, tight_limits):
    texts = (
        ["hot"] * 300
        + [f"pair {i // 2}" for i in range(200)]
        + [f"single {i}" for i in range(400)]
    )
    docs = make_documents_df(spark, texts)
    rows = collect_sorted_by_id(assign_shards(docs, duplicate_text_links(docs), 6))
    assert_balanced_and_contiguous(rows, 6)
    assert max(Counter(row.shard for row in rows[:300]).values()) > 110
    assert all(a.shard == b.shard for a, b in itertools.batched(rows[300:500], 2))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*enumerate(2 * EDGE_CASE_TEXTS), (3, "one"), (None, "one"), (None, None)]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id BIGINT, text STRING"),
        "shard",
        "node",
        "position",
    )
    sharded = assign_shards(docs, duplicate_text_links(docs), 24).collect()
    assert_balanced_and_contiguous(sharded, 24)
    assert Counter(row[:2] for row in sharded) == Counter(rows) and {
        row.node for row in sharded
    } == {"extra"}
    assert (
        assign_shards(docs.limit(0), duplicate_text_links(docs.limit(0)), 24).collect()
        == []
    )


def test_document_shards_on_sample_corpus(spark, sample_dir):
    docs = collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
    rows = collect_sorted_by_id(queries.document_shards(spark, sample_dir))
    assert_balanced_and_contiguous(rows, 24)
    texts = {doc.doc_id: doc.text.encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert len({(doc.text, row.shard) for doc, row in zip(docs, rows)}) == len(
        {doc.text for doc in docs}
    )
