from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from farfield.functions.frames import create_local_df
from farfield.llm import hyperminhash, linking, queries
from farfield.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from farfield.llm.rare_shingles import rare_shingle_groups
from farfield.sources.tables import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    apply_random_edits,
    with_conflicting_columns,
    words,
)


def shingle_sets(texts: list[str | None], width: int) -> list[set]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    return [
        {
            tuple(tokens[i : i + width])
            for i in range(max(1, len(tokens) - width + 1))
            if tokens
        }
        for tokens in tokenized
    ]


def similar_pairs(shingles: list[set]) -> list[tuple[int, int]]:
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in itertools.combinations(range(len(shingles)), 2)
    )
    return [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n)
    ]


def all_pairs_components(texts: list[str | None], width: int) -> list[tuple]:
    shingles, labels = shingle_sets(texts, width), list(range(len(texts)))
    for a, b in similar_pairs(shingles):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), labels[i], labels[i] == i) for i in range(len(texts))]


def make_borderline_texts() -> list[str | None]:
    """Generate texts that stress the similarity threshold.

    Includes a cluster near the threshold, a transitive chain of edits, pairs exactly at and
    just below the threshold, and many exact duplicates.
    """
    rng = random.Random(3)
    original = words(rng, 150)
    passage = words(rng, 100)
    texts = [apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(150)]
    texts += itertools.accumulate(
        range(20),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=words(rng, 120),
    )
    texts += [passage + words(rng, 20) for _ in range(40)]
    for n_shared in range(4, 200, 12):
        for n_extra in (0, 1):
            text = words(rng, 3 + n_shared + n_shared // 4 + n_extra)
            texts += [text, text[: 3 + n_shared]]
    texts = [" ".join(text) for text in texts] + ["Same  text", "same\tTEXT"] * 110
    texts += 2 * EDGE_CASE_TEXTS + ["É", "é"]
    rng.shuffle(texts)
    return texts


def test_components_match_all_pairs(spark):
    texts = make_borderline_texts()
    assert collect_sorted_by_id(
        near_duplicate_components(make_documents_df(spark, texts))
    ) == all_pairs_components(texts, 5)


def test_slicing_groups_preserves_components(spark, tight_limits):
    texts = make_borderline_texts()
    components_df = near_duplicate_components(
        make_documents_df(spark, texts),
        SimilarityConfig(shingle_words=4, slice_rows=16),
    )
    assert collect_sorted_by_id(components_df) == all_pairs_components(texts, 4)


def test_every_similar_pair_shares_a_rare_shingle_group(spark):
    texts = make_borderline_texts()
    nodes = [(node, node % 50, text or "") for node, text in enumerate(texts)]
    nodes = create_local_df(spark, 2 * nodes, "node BIGINT, label BIGINT, text STRING")
    groups_by_node = [set() for _ in texts]
    for member in rare_shingle_groups(nodes, 4, 80).collect():
        groups_by_node[member.node].add(member.grp)
    pairs = [
        (a, b) for a, b in similar_pairs(shingle_sets(texts, 4)) if a % 50 != b % 50
    ]
    assert len(pairs) > 1000 and all(
        groups_by_node[a] & groups_by_node[b] for a, b in pairs
    )
    assert rare_shingle_groups(nodes.limit(0), 4, 80).collect() == []


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    boilerplate = words(rng, 200)
    texts = [boilerplate + words(rng, rng.randint(32, 90)) for _ in range(600)]
    texts += [
        apply_random_edits(rng, text, rng.randint(1, 9)) for text in 3 * texts[:20]
    ]
    texts = [" ".join(text) for text in texts]
    replication_counts = [0]
    original_spanning_links = linking._spanning_links

    def spy_spanning_links(tiles_df, *args):
        replication_counts.extend(
            n
            for *_, n in tiles_df.filter("NOT probe")
            .groupBy("grp", "node")
            .count()
            .collect()
        )
        return original_spanning_links(tiles_df, *args)

    monkeypatch.setattr(linking, "_spanning_links", spy_spanning_links)
    components_df = near_duplicate_components(
        make_documents_df(spark, texts),
        SimilarityConfig(shingle_words=4, slice_rows=24),
    )
    expected = all_pairs_components(texts, 4)
    assert (
        collect_sorted_by_id(components_df) == expected
        and 20 < sum(not is_kept for *_, is_kept in expected) < 60
    )
    assert max(replication_counts) <= linking.MAX_LANES


def test_sample_corpus_report_matches_all_pairs(spark, sample_dir):
    texts = [
        doc.text
        for doc in collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
    ]
    assert collect_sorted_by_id(
        queries.near_duplicates(spark, sample_dir)
    ) == all_pairs_components(texts, 4)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (None, "alone"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id BIGINT, text STRING"),
        "digest",
        "kept",
        "node",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_by_id(deduped_df)] == [
        (1, "a b"),
        (3, None),
        (4, ""),
        (None, "alone"),
    ]


def test_repeated_rows_are_deduplicated_before_tile_comparison(spark, monkeypatch):
    payload_counts = []
    original_spanning_links = linking._spanning_links

    def spy_spanning_links(tiles_df, payloads_df, compare):
        payload_counts.append(payloads_df.count())
        return original_spanning_links(tiles_df, payloads_df, compare)

    monkeypatch.setattr(linking, "_spanning_links", spy_spanning_links)
    docs_df = create_local_df(
        spark, [(1, "a b"), *5000 * [(2, "A B")]], "doc_id BIGINT, text STRING"
    )
    assert collect_sorted_by_id(near_duplicate_components(docs_df)) == [
        (1, 1, 1, True),
        *5000 * [(2, 1, 1, False)],
    ]
    assert set(payload_counts) == {2}


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert collect_sorted_by_id(
        near_duplicate_components(make_documents_df(spark, texts))
    ) == all_pairs_components(texts, 5)


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_pairs_at_threshold_share_lsh_band_and_have_accurate_jaccard_estimates(size):
    rng = random.Random(size)
    texts = [[f"{rng.random()}" for _ in range(size)] for _ in range(200)]
    paired_texts = [" ".join(text[:n]) for text in texts for n in (size, size * 4 // 5)]
    sizes, registers = hyperminhash.sketch_texts(pa.array(paired_texts), 1)
    keys = hyperminhash.band_keys(registers, hyperminhash.band_width(0.8))
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    estimates = [
        hyperminhash.estimate_jaccard(
            registers[i], registers[[i + 1]], sizes[i], sizes[[i + 1]]
        )
        for i in range(0, len(paired_texts), 2)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.min(estimates) >= hyperminhash.min_jaccard_estimate(0.8)


def test_expected_collisions_match_observed_for_disjoint_sets():
    texts = [" ".join(f"{doc}-{i}" for i in range(1500)) for doc in range(300)]
    sizes, registers = hyperminhash.sketch_texts(pa.array(texts), 1)
    collisions = [
        ((a == b) & (a != 0)).sum() for a, b in itertools.combinations(registers, 2)
    ]
    assert np.mean(collisions) == pytest.approx(
        hyperminhash.expected_collisions(*sizes[:2]), rel=0.1
    )
