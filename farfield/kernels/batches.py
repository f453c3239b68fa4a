"""Conversions between a task's Arrow batches and NumPy arrays.

Coordinates are stored as a matrix with one row per axis and one column per point.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small groups are combined into chunks of about this many rows or bytes.
CHUNK_ROWS = 65_536
CHUNK_BYTES = 16 << 20

# Beyond this magnitude a squared distance can overflow.
MAX_COORDINATE = 1e150


def column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def coords_from_columns(batch: pa.RecordBatch, axes: Sequence[str]) -> np.ndarray:
    """Build a coordinate matrix from one column per axis."""
    return np.stack([column_to_numpy(batch, axis) for axis in axes])


def coords_from_list_array(coords: pa.ListArray, dim: int) -> np.ndarray:
    """Build a coordinate matrix from an array column, raising on ragged, null or non-finite values."""
    if (
        coords.null_count
        or pc.any(pc.not_equal(pc.list_value_length(coords), dim)).as_py()
    ):
        raise ValueError(f"every point must have {dim} coordinates")
    values = (
        coords.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    if not (np.abs(values) < MAX_COORDINATE).all():
        raise ValueError(
            "a coordinate is missing, not finite or too large to measure distances"
        )
    return np.ascontiguousarray(values.reshape(-1, dim).T)


def extend(batch: pa.RecordBatch, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Return the batch with the given columns appended."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists at the given offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def run_offsets(changed: np.ndarray) -> np.ndarray:
    """Return run start offsets plus the end offset. ``changed[i]`` marks a new run at row ``i + 1``."""
    return np.flatnonzero(np.concatenate([[True], changed, [True]]))


def group_offsets(batch: pa.RecordBatch, by: Sequence[str]) -> np.ndarray:
    """Return the group offsets of a batch sorted by the ``by`` columns, using null-safe equality."""
    changed = np.zeros(len(batch) - 1, dtype=bool)
    for name in by:
        previous = batch.column(name)[:-1]
        current = batch.column(name)[1:]
        differs = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        changed |= differs.to_numpy(zero_copy_only=False)
    return run_offsets(changed)


def group_ids_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sort_within_groups(
    batch: pa.RecordBatch, offsets: np.ndarray, order: Sequence[str]
) -> pa.RecordBatch:
    """Sort each group by numeric columns, which is cheaper than adding sort keys in Spark."""
    keys = [column_to_numpy(batch, name) for name in reversed(order)]
    return batch.take(np.lexsort([*keys, group_ids_from_offsets(offsets)]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans two batches."""
    buffer, n_buffered = [], 0
    for batch in filter(len, batches):
        if (
            n_buffered >= CHUNK_ROWS
            or sum(part.nbytes for part in buffer) >= CHUNK_BYTES
        ):
            split_idx = (
                group_offsets(pa.concat_batches([buffer[-1][-1:], batch]), by)[-2] - 1
            )
            if split_idx >= 0:
                buffer.append(batch[:split_idx])
                yield _concat_and_clear(buffer)
                n_buffered, batch = 0, batch[split_idx:]
        buffer.append(batch)
        n_buffered += len(batch)
    if buffer:
        yield _concat_and_clear(buffer)


def _concat_and_clear(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list, so the rows are not kept in memory twice."""
    combined = pa.concat_batches(parts)
    parts.clear()
    return combined
