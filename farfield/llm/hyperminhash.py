"""HyperMinHash sketches of word shingles (Yu and Weber, 2017), with LSH banding and Jaccard estimation.

Each shingle is hashed to one of 256 buckets. A 16-bit register stores a bucket's minimum hash as its
number of leading zeros and the ten bits after the first set bit. Zero marks an empty bucket.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farfield.llm.texts import splitmix64, split_words

BUCKET_BITS, MANTISSA_BITS = 8, 10
N_BUCKETS = 1 << BUCKET_BITS

# Use the widest LSH bands that miss at most this fraction of pairs at the similarity threshold.
FALSE_NEGATIVE_RATE = 1e-7

# Pairs estimated up to this many standard errors below the threshold are still verified.
ESTIMATE_MARGIN = 6

# Bytes of text per batch, which bounds the number of shingles held in memory.
HASH_BATCH_SIZE = 1 << 20


def extract_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, list[np.ndarray], pa.Array]:
    """Return each shingle's row index, its word ids by position, and the vocabulary those ids index.

    A text with fewer than ``width`` words yields one shingle, padded with the id ``len(vocabulary)``.
    """
    row_idx, word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    n = len(row_idx)
    row_idx, word_ids = np.pad(row_idx, (0, width), constant_values=-1), np.pad(
        word_ids, (0, width)
    )
    is_first_word = row_idx[:n] != np.roll(row_idx, 1)[:n]
    is_shingle_start = is_first_word | (
        row_idx[:n] == row_idx[width - 1 : width - 1 + n]
    )
    columns = [
        np.where(
            row_idx[:n] == row_idx[offset : offset + n],
            word_ids[offset : offset + n],
            len(vocabulary),
        )[is_shingle_start]
        for offset in range(width)
    ]
    return row_idx[:n][is_shingle_start], columns, vocabulary


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, deduplicated (row index, 64-bit shingle hash) pairs as two arrays."""
    row_idx, columns, vocabulary = extract_shingles(texts, width)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*word_bytes, b""]), np.uint64
    )
    hashes = np.zeros(len(row_idx), np.uint64)
    for column in columns:
        hashes = splitmix64(hashes ^ word_hashes[column])
    for start, end in itertools.pairwise(
        np.searchsorted(row_idx, np.arange(len(texts) + 1))
    ):
        hashes[start:end].sort()
    is_distinct = (np.diff(row_idx, prepend=-1) != 0) | (hashes != np.roll(hashes, 1))
    return row_idx[is_distinct], hashes[is_distinct]


def sketch_texts(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and sketch registers."""
    row_idx, hashes = shingle_hashes(texts, width)
    register_idx = row_idx * N_BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(
        np.int64
    )
    is_bucket_min = np.diff(register_idx, prepend=-1) != 0
    sizes = np.bincount(row_idx, minlength=len(texts))
    # Convert the remaining hash bits to a double, whose exponent gives the number of leading zeros.
    remaining_bits = (hashes[is_bucket_min] << np.uint64(BUCKET_BITS)) >> np.uint64(
        11
    ) | np.uint64(1)
    fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
    mantissa = np.ldexp(2 * fraction - 1, MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(texts) * N_BUCKETS, np.uint16)
    registers[register_idx[is_bucket_min]] = (54 - exponent) << MANTISSA_BITS | mantissa
    return sizes, registers.reshape(-1, N_BUCKETS)


def band_width(threshold: float) -> int:
    """Return the number of registers per LSH band for a similarity threshold."""
    widths = range(1, 33)
    return max(
        (
            r
            for r in widths
            if (1 - threshold**r) ** (N_BUCKETS // r) <= FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers. Sketches must not be empty.

    Sketches are densified first (Shrivastava, 2017): each empty bucket copies a non-empty one, using
    a per-bucket probe order shared by all sketches, so that registers of short texts still match
    with probability equal to their Jaccard similarity.
    """
    densified = registers | np.arange(N_BUCKETS, dtype=np.uint64) << np.uint64(16)
    probe_order = (
        splitmix64(np.arange(N_BUCKETS**2, dtype=np.uint64))
        .reshape(N_BUCKETS, -1)
        .argsort(axis=0)
    )
    row_idx, bucket_idx = np.nonzero(registers == 0)
    for source_by_bucket in probe_order:
        source_idx = source_by_bucket[bucket_idx]
        source_values = registers[row_idx, source_idx]
        found = source_values != 0
        densified[row_idx[found], bucket_idx[found]] = (
            source_values[found] | source_idx[found] << 16
        )
        row_idx = row_idx[~found]
        bucket_idx = bucket_idx[~found]

    n_bands = N_BUCKETS // width
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for offset in range(width):
        keys = splitmix64(keys ^ densified[:, offset : n_bands * width : width])
    return keys.view(np.int64)


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed, and near ``x`` a register has
    a resolution of ``x / (2 ln 2)`` mantissa steps. This integrates both densities over that width.
    """
    a, b = size_a / N_BUCKETS, size_b / N_BUCKETS
    overlap = a * b / (a + b) ** 2 * (1 - np.exp(-a - b) * (1 + a + b))
    return N_BUCKETS * overlap / (2 * math.log(2) * 2**MANTISSA_BITS)


def estimate_jaccard(
    sketch: np.ndarray, other_sketches: np.ndarray, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the collision-corrected Jaccard similarity of ``sketch`` to each of ``other_sketches``."""
    n_matches = ((other_sketches == sketch) & (sketch != 0)).sum(axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / (
        (other_sketches | sketch) != 0
    ).sum(axis=1)


def min_jaccard_estimate(threshold: float) -> float:
    """Return the minimum Jaccard estimate for a pair to remain a candidate at ``threshold``."""
    standard_error = math.sqrt(threshold * (1 - threshold) / N_BUCKETS)
    return threshold - ESTIMATE_MARGIN * standard_error - 1 / N_BUCKETS
