"""Tokenize Arrow batches with a ``tokenizers`` model, caching the token IDs of each distinct word."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from farfield.llm.texts import to_binary_array, to_byte_buffer

# A worker evicts its least frequently used words once the cached words and token IDs exceed this size.
CACHE_BYTES = 32 << 20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    A boundary occurs at the start and end of each text, where whitespace follows a word, and where
    a period or comma follows a lowercase ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_space = (next_bytes == 0x20) | ((next_bytes >= 0x09) & (next_bytes <= 0x0D))
    is_punct = (next_bytes == ord(".")) | (next_bytes == ord(","))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = (is_space & (prev_bytes > 0x20)) | (
        is_punct & (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        multibyte_ends[np.isin(data[multibyte_ends - 2], UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Caches the token IDs of each word, including its leading whitespace, to avoid re-tokenizing it.

    The result matches tokenizing the full text, provided the tokenizer adds no prefix to a text,
    ends words at whitespace, and ends runs of letters at a period or comma.
    """

    def __init__(self, tokenizer: Tokenizer, max_bytes: int = CACHE_BYTES):
        self.tokenizer = tokenizer
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], TOKEN_IDS_TYPE)
        self.uses = np.zeros(0, dtype=np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and the text offsets into them."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        while len(self.words) and self.words.nbytes + self.ids.nbytes > self.max_bytes:
            self._forget_rarer_half()
        # Use the cache as the probe side, so the hash table only has to hold this batch's words.
        batch_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))

        new_words = (
            words.take(misses).cast(pa.large_string()).to_numpy(zero_copy_only=False)
        )
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.ids = pa.concat_arrays(
            [self.ids, *map(self._tokenize, itertools.batched(new_words, 256))]
        )
        self.uses = np.pad(self.uses, (0, len(misses)))
        self.uses[cache_indices] += 1
        return self.ids.take(cache_indices)

    def _forget_rarer_half(self) -> None:
        retained = np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2]
        self.words, self.ids, self.uses = (
            self.words.take(retained),
            self.ids.take(retained),
            self.uses[retained] // 2 + 1,
        )

    def _tokenize(self, words: tuple[str, ...]) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(
            list(words), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)


def make_shared_encoder(spark: SparkSession, tokenizer: Tokenizer) -> Encoder:
    """Wrap :meth:`WordCache.encode` for use in Spark tasks.

    The tokenizer is broadcast, so executors do not need the vocabulary file.
    """
    broadcast_state = spark.sparkContext.broadcast({"model": tokenizer.to_str()})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Workers reuse the broadcast value across tasks, so a cache stored in it persists too.
        state = broadcast_state.value
        if "cache" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["cache"] = WordCache(Tokenizer.from_str(state["model"]))
        return state["cache"].encode(texts)

    return encode
