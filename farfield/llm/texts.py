"""Utilities for applying NumPy kernels to a text column in size-bounded chunks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farfield.kernels.batches import run_offsets

# Approximate number of bytes or list elements per kernel call. A chunk can exceed it by at most one row.
TEXT_CHUNK_SIZE = 4 << 20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], dict[str, np.ndarray | pa.Array]]


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def portions(values: pa.Array, chunk_size: int = TEXT_CHUNK_SIZE) -> Iterator[pa.Array]:
    """Split a string, binary or list array at row boundaries into chunks of about ``chunk_size``."""
    if not len(values):
        return
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_size
    for start, end in itertools.pairwise(run_offsets(chunk_ids[1:] != chunk_ids[:-1])):
        yield values[start:end]


def kernel_column(
    source: Column, kernel: Kernel, schema: str, chunk_size: int = TEXT_CHUNK_SIZE
) -> Column:
    """Apply ``kernel`` to each chunk of a column and return a struct column with the given ``schema``."""

    @F.arrow_udf(StructType.fromDDL(schema))
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in portions(batch, chunk_size):
                yield pa.record_batch(kernel(chunk)).to_struct_array()

    return apply_kernel(source)


def with_kernel_columns(
    df: DataFrame,
    source: Column,
    kernel: Kernel,
    schema: str,
    chunk_size: int = TEXT_CHUNK_SIZE,
) -> DataFrame:
    """Add the fields of :func:`kernel_column` as columns, replacing existing columns of the same name.

    If the session has no Arrow batch size configured, this lowers it to ``TEXT_CHUNK_SIZE``, because
    every Python operator in a task holds several copies of a batch off-heap.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, TEXT_CHUNK_SIZE)
    field_names = StructType.fromDDL(schema).names
    struct_df = df.withColumn(
        field_names[0], kernel_column(source, kernel, schema, chunk_size)
    )
    return struct_df.withColumns(
        {name: F.col(field_names[0])[name] for name in field_names}
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return each word's row index, its dictionary index, and the dictionary."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    non_empty = word_ids != encoded.dictionary.index("").as_py()
    return (
        word_lists.value_parent_indices().to_numpy()[non_empty],
        word_ids[non_empty],
        encoded.dictionary,
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the row offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array into binary values at ``offsets`` along its first axis (zero-copy if contiguous)."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as a binary value."""
    return to_binary_array(matrix, np.arange(len(matrix) + 1)).cast(pa.binary())


def unpack_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of :func:`pack_matrix`. Requires at least one row."""
    return to_byte_buffer(rows)[0].view(dtype).reshape(len(rows), -1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``counts``, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
