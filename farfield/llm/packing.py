"""Bin packing of tokenized documents into training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farfield.functions.frames import aggregate
from farfield.kernels.batches import group_ids_from_offsets, to_list_array
from farfield.llm.groups import with_group_position
from farfield.llm.packing_plan import Pattern, plan_sequences
from farfield.llm.texts import (
    to_binary_array,
    kernel_column,
    counts_to_offsets,
    text_or_empty,
)
from farfield.llm.tokenizing import make_shared_encoder
from farfield.sources.scratch import materialize

SEQUENCE_LENGTH = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian uint32 token IDs.
    A null or empty text produces one piece containing only ``eos_token_id``. Every row is treated as
    a document, even if its ID is null or duplicated. Other columns are ignored. The tokenizer must be
    compatible with :class:`farfield.llm.tokenizing.WordCache`.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be at least 1, not {capacity}")
    encode = make_shared_encoder(docs.sparkSession, tokenizer)

    def kernel(texts: pa.Array) -> dict:
        token_ids, offsets = encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        piece_offsets = counts_to_offsets(-(-np.diff(offsets) // capacity))
        doc_idx = group_ids_from_offsets(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        boundaries = np.append(offsets[doc_idx] + piece_idx * capacity, len(token_ids))
        return {
            "pieces": to_list_array(
                to_binary_array(token_ids, boundaries).cast(pa.binary()), piece_offsets
            )
        }

    pieces_col = kernel_column(text_or_empty("text"), kernel, "pieces ARRAY<BINARY>")[
        "pieces"
    ]
    return docs.select(
        "doc_id", F.posexplode_outer(pieces_col).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        "length(ids) DIV 4 AS length",
        "ids",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows of ``doc_id, piece, length``.

    Sequence IDs and offsets both start at 0 and have no gaps. The packing plan is computed from the
    length histogram alone; each piece then looks up its slot by its position among pieces of the same
    length. That order is determined by ``doc_id`` and ``piece``, and duplicate rows each get a slot.
    Rows whose length is null or outside 1 to ``capacity`` get nulls. Empty input produces empty
    output. Existing columns are kept unless an output column has the same name.
    """
    keyed_df = pieces_df.drop("sequence_id", "offset").selectExpr(
        f"IF(length BETWEEN 1 AND {capacity}, INT(length), 0) AS length",
        "xxhash64(doc_id, piece) AS key",
        "struct(*) AS carried",
    )
    keyed_df = materialize(keyed_df)
    length_counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in (
        keyed_df.filter("length > 0").groupBy("length").count().collect()
    ):
        length_counts[length] = count
    slot_col = _slot_column(
        pieces_df.sparkSession, length_counts, plan_sequences(length_counts)
    )
    assigned_df = with_group_position(
        keyed_df, "position", ["length"], ["key"]
    ).withColumn("slot", slot_col)
    return assigned_df.select("carried.*", "slot.*")


def _slot_column(
    spark: SparkSession, length_counts: np.ndarray, plan: dict[Pattern, int]
) -> Column:
    """Build a column that maps a piece's ``length`` and ``position`` to its ``sequence_id, offset`` slot."""
    # A run is all slots of one length across a pattern's sequences. An empty sentinel run handles length 0.
    runs, sequence_id = [(0, 0, 0, 1, 0)], 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, count in pattern:
            runs.append((length, sequence_id, offset, count, n_sequences * count))
            offset += length * count
        sequence_id += n_sequences
    *runs, run_sizes = np.array(sorted(runs), dtype=np.int64).T[1:]
    broadcast_lookup = spark.sparkContext.broadcast(
        (*runs, counts_to_offsets(run_sizes)[:-1], counts_to_offsets(length_counts))
    )

    @F.arrow_udf("sequence_id BIGINT, offset BIGINT")
    def find_slot(lengths: pa.Array, positions: pa.Array) -> pa.Array:
        first_sequence, first_offset, slots_per_sequence, run_start, length_start = (
            broadcast_lookup.value
        )
        length = lengths.to_numpy()
        global_idx = length_start[length] + positions.to_numpy()
        run_idx = np.searchsorted(run_start, global_idx, side="right") - 1
        sequence_idx, slot_idx = np.divmod(
            global_idx - run_start[run_idx], slots_per_sequence[run_idx]
        )
        columns = [
            pa.array(first_sequence[run_idx] + sequence_idx),
            pa.array(first_offset[run_idx] + slot_idx * length),
        ]
        return pa.StructArray.from_arrays(
            columns, ["sequence_id", "offset"], mask=pa.array(length == 0)
        )

    return find_slot("length", "position")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences with columns ``sequence_id, ids, offsets, doc_ids``.

    Pieces that :func:`pack_pieces` left unassigned are dropped. Empty input produces empty output,
    and other columns are ignored.
    """
    assigned_df = packed_df.filter("sequence_id IS NOT NULL")
    grouped_df = aggregate(
        assigned_df,
        ["sequence_id"],
        parts="array_sort(collect_list(struct(offset, doc_id, ids)))",
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
        "parts.offset AS offsets",
        "parts.doc_id AS doc_ids",
    )
