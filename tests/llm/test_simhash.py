from __future__ import annotations

import random

import pytest
import xxhash

from farfield.functions.frames import create_local_df
from farfield.llm import queries, simhash
from farfield.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    terms = set((text or "").lower().encode().split())
    weighted_hashes = [
        (xxhash.xxh64_intdigest(t, 42), min(len(t.decode()), simhash.MAX_TERM_WEIGHT))
        for t in terms
    ]
    sums = [
        sum(weight if bits >> bit & 1 else -weight for bits, weight in weighted_hashes)
        for bit in range(64)
    ]
    return sum(1 << bit for bit, total in enumerate(sums) if total > 0)


def test_fingerprints_match_reference_implementation(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "tie bit"),
        (None, "One ONE one"),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id BIGINT, text STRING"),
        "term",
        "fingerprint",
    )
    result_df = simhash.compute_fingerprints(docs)
    assert_same_rows(
        result_df,
        [
            (doc_id, to_signed_int64(reference_fingerprint(text)))
            for doc_id, text in rows
        ],
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        simhash.find_near_fingerprints(
            simhash.compute_fingerprints(docs.limit(0))
        ).collect()
        == []
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7)])
def test_finds_exactly_the_fingerprints_within_hamming_radius(
    spark, tight_limits, radius, blocks
):
    rng = random.Random(radius)
    centers = [0, (1 << 64) - 1, *[rng.getrandbits(64)] * 5]
    bit_flips = (rng.sample(range(64), rng.randint(0, 5)) for _ in range(900))
    values = [rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    df = create_local_df(
        spark,
        [(None,), *((to_signed_int64(value),) for value in values)],
        "fingerprint BIGINT",
    )
    expected = [
        (
            to_signed_int64(a),
            sorted(
                {
                    to_signed_int64(b)
                    for b in values
                    if 0 < (a ^ b).bit_count() <= radius
                }
            ),
        )
        for a in set(values)
    ]
    assert_same_rows(
        simhash.find_near_fingerprints(df, radius, blocks, slice_rows=32), expected
    )


def test_near_counts_handle_duplicates_nulls_and_conflicting_columns(
    spark, tight_limits
):
    expected = {0: 2, 0b111: 2, 0b1111: 1, 1 << 40: 1, -1: 0, None: None}
    fingerprints = [*expected, *300 * [0]]
    df = create_local_df(
        spark, 2 * list(enumerate(fingerprints)), "doc_id BIGINT, fingerprint BIGINT"
    )
    df = with_conflicting_columns(df, "n_near", "copies")
    actual = [
        (row.n_near, row.copies)
        for row in collect_sorted_by_id(simhash.with_near_counts(df))
    ]
    assert (
        actual[::2]
        == actual[1::2]
        == [(expected[fingerprint], "extra") for fingerprint in fingerprints]
    )
    assert simhash.with_near_counts(df.limit(0)).collect() == []


def test_document_fingerprints_on_sample_corpus(spark, sample_dir):
    docs = collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
    rows = collect_sorted_by_id(queries.document_fingerprints(spark, sample_dir))
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) % 2**64 for doc in docs}
    distinct = set(fingerprints.values())
    assert [(row.doc_id, row.fingerprint % 2**64, row.n_near) for row in rows] == [
        (
            doc_id,
            fingerprint,
            sum(0 < (fingerprint ^ other).bit_count() <= 3 for other in distinct),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
