"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted block tables, in Spark SQL."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate
from farfield.llm.groups import int_array_literal, skew_aware_join
from farfield.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64

# Terms are weighted by length, up to this cap. Longer words are rarer, so no corpus statistics are needed.
MAX_TERM_WEIGHT = 16

# Target number of fingerprints per bucket slice. Each slice is collected and compared as one array.
SLICE_ROWS = 1024


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Return the ``keys`` columns and a 64-bit SimHash ``fingerprint`` for each row.

    The terms of a text are its distinct lowercased words. Each term adds its weight at the bit
    positions set in its hash and subtracts it at the others; an output bit is 1 if its sum is positive,
    and 0 otherwise, including ties. Long texts are not truncated. Null texts and texts with no words
    get 0. Duplicate rows and rows with null or duplicate keys each get the fingerprint of their own
    text. Other columns are ignored.
    """
    key_aliases = {f"key_{i}": f"`{key}`" for i, key in enumerate(keys)}
    words_sql = f"array_distinct(split(lower(coalesce(STRING(`{text}`), '')), r'\\s+'))"
    terms = docs.selectExpr(
        *(f"{key} AS {alias}" for alias, key in key_aliases.items()),
        f"xxhash64(`{text}`) AS body",
        f"{words_sql} AS words",
    ).selectExpr(*key_aliases, "body", "posexplode_outer(words) AS (place, term)")
    weighted_terms = add_columns(
        terms, bits="xxhash64(term)", weight=f"least(length(term), {MAX_TERM_WEIGHT})"
    )

    # Pack the counters for two bit positions into each 64-bit sum. A text's total weight stays below 2**31.
    half = FINGERPRINT_BITS // 2
    lanes = {
        f"lane_{i}": f"sum(weight * (shiftright(bits, {i}) & {1 << half | 1}))"
        for i in range(half)
    }
    bit_sums = aggregate(
        weighted_terms,
        [*key_aliases, "body"],
        total="sum(weight)",
        copies="count_if(place = 0)",
        **lanes,
    )
    bit_weight_sql = (
        f"shiftright(lanes[bit % {half}], bit - bit % {half}) & {(1 << half) - 1}"
    )
    set_bit_sql = f"(bits, bit) -> IF(2 * ({bit_weight_sql}) > total, bits | shiftleft(1L, bit), bits)"
    bit_sums = bit_sums.selectExpr(
        *key_aliases, "copies", "total", f"array({', '.join(lanes)}) AS lanes"
    )
    return add_columns(bit_sums, copy="explode(sequence(1, copies))").selectExpr(
        *(f"{alias} AS {key}" for alias, key in key_aliases.items()),
        f"aggregate(sequence(0, {FINGERPRINT_BITS - 1}), 0L, {set_bit_sql}) AS fingerprint",
    )


def hamming_similarity(a: str, b: str) -> str:
    """Return SQL for the fraction of matching bits in two fingerprints. Unrelated texts score about 0.5."""
    return f"1D - bit_count({a} ^ {b}) / {FINGERPRINT_BITS}D"


def as_hex(fingerprint: str) -> str:
    return f"lower(lpad(hex({fingerprint}), {FINGERPRINT_BITS // 4}, '0'))"


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return the bitmask of each permuted table's prefix blocks, as a signed 64-bit integer."""
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"need 0 <= radius < blocks <= {FINGERPRINT_BITS}, not {radius} and {blocks}"
        )
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [
        (1 << end) - (1 << start) for start, end in itertools.pairwise(boundaries)
    ]
    masks = map(sum, itertools.combinations(block_masks, blocks - radius))
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def find_near_fingerprints(
    df: DataFrame, radius: int = 3, blocks: int = 6, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return each distinct ``fingerprint`` with a sorted array ``near`` of all others within the Hamming radius.

    Fingerprints that differ in at most ``radius`` bits match on at least ``blocks - radius`` blocks, so
    they share a bucket in the table keyed by those blocks (Manku, Jain and Das Sarma, 2007).
    The search is exact. Large buckets are salted into slices, and every member probes every slice.
    Fingerprints are deduplicated, nulls are dropped, and other columns are ignored.
    """
    masks = int_array_literal(table_masks(radius, blocks))
    fingerprints = materialize(df.select("fingerprint").dropna().distinct())
    entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode({masks}) AS (tab, mask)"
    )
    entries = entries.selectExpr("fingerprint", "tab", "fingerprint & mask AS prefix")
    bucket_keys = ["tab", "prefix"]
    bucket_sizes, metrics = materialize_with_metrics(
        aggregate(entries, bucket_keys, n="count(*)").filter("n > 1"), most="max(n)"
    )
    candidates = skew_aware_join(entries, bucket_sizes, bucket_keys, "n", metrics.most)
    candidates = materialize(
        candidates.selectExpr(
            "fingerprint", *bucket_keys, f"ceil(n / {slice_rows}) AS slices"
        )
    )

    bucket_slices = add_columns(candidates, part="pmod(xxhash64(fingerprint), slices)")
    bucket_slices = aggregate(
        bucket_slices, [*bucket_keys, "part"], others="collect_list(fingerprint)"
    )
    probes = add_columns(candidates, part="explode(sequence(0, slices - 1))")
    # A pair collides in every table whose prefix blocks match, so deduplicate by keeping only the first.
    first_table_sql = f"array_position(transform({masks}, mask -> (other ^ fingerprint) & mask), 0L) - 1"
    match_condition = f"bit_count(other ^ fingerprint) BETWEEN 1 AND {radius} AND tab = {first_table_sql}"
    matches = probes.join(bucket_slices.hint("merge"), [*bucket_keys, "part"])
    matches = matches.selectExpr(
        "fingerprint", f"filter(others, other -> {match_condition}) AS near"
    )
    empty_matches = fingerprints.selectExpr(
        "fingerprint", "CAST(array() AS ARRAY<BIGINT>) AS near"
    )
    return aggregate(
        matches.union(empty_matches),
        ["fingerprint"],
        near="sort_array(flatten(collect_list(nullif(near, array()))))",
    )


def with_near_counts(df: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Add ``n_near``, the number of other distinct fingerprints within the Hamming radius of each row's.

    ``n_near`` is null if ``fingerprint`` is null. Empty input produces empty output. All rows, including
    duplicates, are preserved, and an existing ``n_near`` column is replaced. All other columns are
    preserved and shuffled, so drop text columns first.
    """
    keyed = materialize(
        df.drop("n_near").selectExpr("fingerprint", "struct(*) AS carried")
    )
    near_counts = find_near_fingerprints(keyed, radius, blocks).selectExpr(
        "fingerprint", "BIGINT(size(near)) AS n_near"
    )
    near_counts = near_counts.join(
        aggregate(keyed, ["fingerprint"], copies="count(*)"), "fingerprint"
    )
    near_counts, metrics = materialize_with_metrics(near_counts, most="max(copies)")
    joined = skew_aware_join(
        keyed, near_counts, ["fingerprint"], "copies", metrics.most
    )
    joined = joined.unionByName(
        keyed.filter("fingerprint IS NULL"), allowMissingColumns=True
    )
    return joined.select("carried.*", "n_near")
