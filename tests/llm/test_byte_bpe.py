from __future__ import annotations

import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from farfield.functions.frames import create_local_df
from farfield.llm import byte_bpe, queries
from farfield.llm.tokenizing import WordCache, resolve_vocabulary_path
from farfield.sources.tables import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
TEXT_FRAGMENTS = [*WHITESPACE_CHARS, *"   \n\naaes'.,é漢🙂7\u180e\u200b", "'ll"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.load_tiktoken_tokenizer(
        resolve_vocabulary_path(queries.BYTE_VOCABULARY)
    )


@pytest.fixture(scope="module")
def plain_ids():
    lines = (
        Path(resolve_vocabulary_path(queries.BYTE_VOCABULARY)).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@given(
    batches=st.lists(
        st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4), max_size=4
    )
)
@settings(deadline=None, max_examples=300)
def test_word_cache_with_eviction_matches_full_text_encoding(
    tokenizer, plain_ids, batches
):
    cache = WordCache(tokenizer, max_bytes=100)
    for texts in batches:
        ids, offsets = cache.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(plain_ids, texts))


def test_edge_case_texts_round_trip_and_match_tokenizer_offsets(
    spark, tokenizer, plain_ids
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "ids", "decoded_text"
    )
    rows = byte_bpe.decode(
        byte_bpe.encode(docs_df.union(docs_df), tokenizer), tokenizer
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        text = row.text or ""
        assert (row.ids, row.decoded_bytes, row.decoded_text) == (
            plain_ids(text),
            text.encode(),
            text,
        )
        assert (
            list(zip(row.starts, row.ends)) == tokenizer.encode(text).offsets
            and row.key == "extra"
        )
    assert (
        byte_bpe.decode(
            byte_bpe.encode(docs_df.limit(0), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_decode_replaces_truncated_characters_and_unknown_ids(
    spark, tokenizer, plain_ids
):
    ids = plain_ids("a漢")
    cases = [ids, ids[:-1], None, [None, -1, 10**9, ids[0]]]
    rows = collect_sorted_by_id(
        byte_bpe.decode(
            create_local_df(spark, enumerate(cases), "id INT, ids ARRAY<INT>"),
            tokenizer,
        )
    )
    assert [row.decoded_text for row in rows] == [
        "a漢",
        "a\ufffd",
        "",
        "\ufffd" * 3 + "a",
    ]
    assert rows[1].decoded_bytes == "a漢".encode()[:-1]


def test_sample_corpus_digests_match_reference(spark, sample_dir, plain_ids):
    docs = collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
    for doc, row in zip(
        docs,
        collect_sorted_by_id(queries.token_round_trip(spark, sample_dir)),
        strict=True,
    ):
        ids = plain_ids(doc.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc.text)
        )
        assert row == (doc.doc_id, len(ids), *digests)
