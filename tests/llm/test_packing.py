from __future__ import annotations

import bisect
import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farfield.functions.frames import create_local_df
from farfield.llm import queries
from farfield.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from farfield.llm.packing_plan import plan_sequences
from farfield.llm.tokenizing import resolve_vocabulary_path
from farfield.sources.tables import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(queries.PACKING_VOCABULARY))


def reference_chunks(
    tokenizer: Tokenizer, texts: list[str | None], capacity: int
) -> list[tuple]:
    chunks = []
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, chunk in enumerate(itertools.batched(ids, capacity)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    chunk_index * capacity,
                    len(chunk),
                    np.array(chunk, "<u4").tobytes(),
                )
            )
    return chunks


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_contiguous_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=30))
@settings(deadline=None)
def test_plan_covers_length_histogram_exactly(counts):
    demand = np.array([0, *counts])
    planned_counts = np.zeros(len(counts) + 1, dtype=np.int64)
    for pattern, n_sequences in plan_sequences(demand).items():
        assert sum(length * count for length, count in pattern) <= len(counts)
        for length, count in pattern:
            planned_counts[length] += count * n_sequences
    assert planned_counts.tolist() == demand.tolist()


def test_plan_beats_best_fit_decreasing_on_hard_input():
    lengths = np.random.default_rng(0).integers(100, 225, 3000)
    n_sequences = sum(plan_sequences(np.bincount(lengths, minlength=513)).values())
    assert n_sequences < 0.97 * best_fit_decreasing(lengths.tolist(), 512)


@pytest.mark.parametrize("scale", [1, 10**6])
def test_plan_is_near_optimal_when_fullest_first_is_suboptimal(scale):
    demand = np.zeros(2049, dtype=np.int64)
    demand[[1100, 700, 474]] = 1000 * scale, 1000 * scale, 2000 * scale
    # LP lower bound: at dual prices 0.6, 0.4 and 0.2, no sequence exceeds 1 and the chunks total 1400 * scale.
    assert 1400 * scale <= sum(plan_sequences(demand).values()) <= 1401 * scale


def test_edge_case_texts_are_chunked_packed_and_assembled_losslessly(spark, tokenizer):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS), "ids"),
            tokenizer,
            64,
        ),
        64,
    )
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == reference_chunks(
        tokenizer, EDGE_CASE_TEXTS, 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_contiguous_sequences(rows, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_handles_duplicate_rows_invalid_lengths_and_extra_columns(spark):
    rows = [(1, 0, 3)] * 5 + [(None, None, 1), (2, 0, None), (3, 0, 0), (4, 0, 8)]
    chunks_df = create_local_df(spark, rows, "doc_id BIGINT, piece INT, length BIGINT")
    packed_rows = pack_pieces(
        with_conflicting_columns(chunks_df, "offset", "position", "slot"), 7
    ).collect()
    assert sorted(row.doc_id for row in packed_rows if row.sequence_id is None) == [
        2,
        3,
        4,
    ]
    assert (
        count_contiguous_sequences(
            [row for row in packed_rows if row.sequence_id is not None], 7
        )
        == 3
    )
    assert len(packed_rows) == len(rows) and {row.position for row in packed_rows} == {
        "extra"
    }


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_layout(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_layout_matches_reference(spark, sample_dir, tokenizer):
    texts = [
        doc.text
        for doc in collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(tokenizer, texts, 2048)
    ]
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert count_contiguous_sequences(rows, 2048) <= best_fit_decreasing(
        [row.length for row in rows], 2048
    )


def test_unassigned_chunks_are_excluded_from_sequences(spark):
    rows = [
        (doc_id, 0, length, bytes(4 * (length or 0)))
        for doc_id, length in enumerate([3, 9, 9, None])
    ]
    chunks_df = create_local_df(
        spark, rows, "doc_id BIGINT, piece INT, length BIGINT, ids BINARY"
    )
    assert assemble_sequences(pack_pieces(chunks_df, capacity=4)).collect() == [
        (0, bytes(12), [0], [0])
    ]
