"""Byte-level BPE encoding with character offsets, and lossless decoding to bytes."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from farfield.kernels.batches import to_list_array
from farfield.llm.texts import (
    Kernel,
    to_binary_array,
    to_byte_buffer,
    counts_to_offsets,
    text_or_empty,
    with_kernel_columns,
)
from farfield.llm.tokenizing import make_shared_encoder

# Printable bytes map to themselves in the vocabulary. The rest map to U+0100 and up, in order.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(PRINTABLE_BYTES))
BYTE_TO_CHARACTER = {
    byte: 0x100 + index for index, byte in enumerate(NON_PRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

UNKNOWN_TOKEN_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

DECODE_BATCH_SIZE = 1 << 20

ENCODED_SCHEMA = "ids ARRAY<INT>, starts ARRAY<INT>, ends ARRAY<INT>"
DECODED_SCHEMA = "decoded_bytes BINARY"


def load_tiktoken_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a tiktoken rank file, with one base64 token and its rank per line.

    Adjacent tokens are merged in rank order of the merged token. Text is pre-tokenized with the
    standard byte-level regex into contractions, letters, digits, other symbols and whitespace.
    """
    vocabulary = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(BYTE_TO_CHARACTER): int(rank)
        for token, rank in map(str.split, Path(path).read_text().splitlines())
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split_at in range(1, len(token))
        if token[:split_at] in vocabulary and token[split_at:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer


def build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes, with an extra last entry for unknown ids."""
    vocabulary = tokenizer.get_vocab()
    table = [UNKNOWN_TOKEN_BYTES] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        table[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
    return pa.array(table, pa.large_binary())


def _make_encode_kernel(spark: SparkSession, tokenizer: Tokenizer) -> Kernel:
    encode_texts = make_shared_encoder(spark, tokenizer)
    data, byte_offsets = to_byte_buffer(build_token_bytes_table(tokenizer))
    is_continuation = (data & 0xC0) == 0x80
    lead_byte_counts = np.diff(
        counts_to_offsets(~is_continuation)[byte_offsets]
    ).astype(np.int32)
    span_lengths = lead_byte_counts + is_continuation[byte_offsets[:-1]]

    def kernel(texts: pa.Array) -> dict:
        ids, offsets = encode_texts(texts)
        char_offsets = np.cumulative_sum(
            lead_byte_counts[ids], dtype=np.int32, include_initial=True
        )
        ends = char_offsets[1:] - np.repeat(
            char_offsets[offsets[:-1]], np.diff(offsets)
        )
        columns = {"ids": ids, "starts": ends - span_lengths[ids], "ends": ends}
        return {
            name: to_list_array(values, offsets) for name, values in columns.items()
        }

    return kernel


def _make_decode_kernel(tokenizer: Tokenizer) -> Kernel:
    table = build_token_bytes_table(tokenizer)
    unknown_id = len(table) - 1

    def kernel(id_lists: pa.Array) -> dict:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, byte_offsets = to_byte_buffer(
            table.take(np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id)))
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return {
            "decoded_bytes": to_binary_array(data, byte_offsets[offsets]).cast(
                pa.binary()
            )
        }

    return kernel


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add token ``ids`` and their code point offsets, ``starts`` (inclusive) and ``ends`` (exclusive).

    If a character is split across tokens, each of them spans the whole character. Special token
    strings are encoded as ordinary text. Null and empty texts produce empty arrays, and long texts
    are not truncated. All rows, including duplicates, and all other columns are preserved, except
    that an existing column with the same name as an output column is replaced.
    """
    return with_kernel_columns(
        docs,
        text_or_empty(text_col),
        _make_encode_kernel(docs.sparkSession, tokenizer),
        ENCODED_SCHEMA,
    )


def decode(df: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids") -> DataFrame:
    """Decode an array of token ids, adding the exact ``decoded_bytes`` and their ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored.
    If the ids start or end mid-character, the text contains U+FFFD and the bytes keep the partial
    sequence. A null or unknown id decodes to U+FFFD, and a null array is treated as empty. Rows and
    other columns are preserved as in :func:`encode`.
    """
    decoded = with_kernel_columns(
        df,
        F.col(ids_col),
        _make_decode_kernel(tokenizer),
        DECODED_SCHEMA,
        DECODE_BATCH_SIZE,
    )
    return decoded.withColumn("decoded_text", text_or_empty("decoded_bytes"))


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Like :func:`encode`, but also add ``decoded_bytes``, using one Python worker per task instead of two."""
    encoder = _make_encode_kernel(docs.sparkSession, tokenizer)
    decoder = _make_decode_kernel(tokenizer)

    def kernel(texts: pa.Array) -> dict:
        encoded = encoder(texts)
        return encoded | decoder(encoded["ids"])

    return with_kernel_columns(
        docs, text_or_empty(text_col), kernel, f"{ENCODED_SCHEMA}, {DECODED_SCHEMA}"
    )
