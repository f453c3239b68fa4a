"""Near-duplicate detection on word shingles, using HyperMinHash with exact verification.

Exact duplicates are merged first. Texts that share an LSH band are compared by their sketches and
clustered into candidate components. Only then are the full texts shuffled, each to its own candidate
component, where links are verified on the full shingle sets. A bucket or component that is skewed by
many different texts sharing boilerplate is split by rare shingles, which loses no links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.frames import add_columns, aggregate
from farfield.kernels.batches import to_list_array, column_to_numpy
from farfield.llm import hyperminhash
from farfield.llm.groups import TEXT_DIGEST_SQL, skew_aware_join
from farfield.llm.hyperminhash import HASH_BATCH_SIZE
from farfield.llm.linking import RegroupFn, label_group_components
from farfield.llm.rare_shingles import rare_shingle_groups
from farfield.llm.texts import (
    kernel_column,
    pack_matrix,
    text_or_empty,
    unpack_matrix,
    with_kernel_columns,
)
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import materialize, materialize_with_metrics

# When sizing slices, a text counts as one extra row per this many shingles.
MAX_SHINGLES_PER_ROW = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent. ``slice_rows`` sets how many texts from one group a task compares
    and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    slice_rows: int = 1024

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.slice_rows < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive and the percentage at most 100: {self}"
            )


def near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row; a component's ID is its lowest ``doc_id``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size
    forms a single shingle. A text that is null or has no words is never linked. Long texts are not
    truncated. The threshold is inclusive. There are no false positives, and the false negative rate
    is about ``hyperminhash.FALSE_NEGATIVE_RATE`` at the threshold and much lower above it.

    Duplicate rows get the same result. Different texts with the same lowest ID are linked. A row with
    a null ID only joins the component of an identical text, and is otherwise kept with a null
    component. Empty input produces empty output, and other columns are ignored.
    """
    return _compute_components(docs, config).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_components` unchanged, deduplicated by ID and text."""
    kept_keys_df = (
        _compute_components(docs, config)
        .filter("kept")
        .selectExpr("struct(doc_id, digest) AS key")
    )
    keyed_df = docs.selectExpr(
        f"struct(doc_id, {TEXT_DIGEST_SQL} AS digest) AS key", "struct(*) AS carried"
    )
    return (
        keyed_df.dropDuplicates(["key"])
        .join(kept_keys_df.distinct(), "key", "left_semi")
        .select("carried.*")
    )


def _compute_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts_df = docs.select(
        "doc_id",
        F.expr(f"{TEXT_DIGEST_SQL} AS digest"),
        text_or_empty("text").alias("text"),
    )
    distinct_df, metrics = materialize_with_metrics(
        _sketch_distinct_texts(texts_df, config), most_copies="max(copies)"
    )
    sketches_df = distinct_df.filter("n_shingles > 0 AND node IS NOT NULL").select(
        "node", "n_shingles", "sketch"
    )
    node_texts_df = texts_df.selectExpr("BIGINT(doc_id) AS node", "text")

    def regroup(nodes_df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            node_texts_df,
            nodes_df,
            ["node"],
            lookup_rows=nodes_df.count(),
            rows_per_key=1,
        )
        return rare_shingle_groups(joined_df, config.shingle_words, config.min_percent)

    candidates_df = _find_candidate_components(sketches_df, config, regroup)
    labels_df = _verify_candidates(
        candidates_df.join(sketches_df.drop("sketch"), "node"),
        node_texts_df,
        config,
        regroup,
    )

    digest_labels_df = distinct_df.drop("sketch").join(labels_df, "node", "left")
    result_df = skew_aware_join(
        texts_df.drop("text"),
        digest_labels_df,
        ["digest"],
        "copies",
        metrics.most_copies,
    )
    result_df = add_columns(
        result_df, component_id="IF(n_shingles = 0, doc_id, coalesce(label, node))"
    )
    kept_sql = "doc_id <=> component_id AS kept"
    return result_df.selectExpr(
        "doc_id", "n_shingles", "component_id", kept_sql, "digest"
    )


def _sketch_distinct_texts(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def kernel(texts: pa.Array) -> dict:
        shingle_counts, registers = hyperminhash.sketch_texts(
            texts, config.shingle_words
        )
        return {"n_shingles": shingle_counts, "sketch": pack_matrix(registers)}

    sketches_df = with_kernel_columns(
        texts_df,
        F.col("text"),
        kernel,
        "n_shingles BIGINT, sketch BINARY",
        HASH_BATCH_SIZE,
    )
    return aggregate(
        sketches_df,
        ["digest"],
        node="BIGINT(min(doc_id))",
        copies="count(*)",
        n_shingles="first(n_shingles)",
        sketch="first(sketch)",
    )


def _find_candidate_components(
    sketches_df: DataFrame, config: SimilarityConfig, regroup: RegroupFn
) -> DataFrame:
    """Cluster texts that share an LSH band and have an estimated similarity near or above the threshold."""
    threshold = config.min_percent / 100
    width = hyperminhash.band_width(threshold)
    min_estimate = hyperminhash.min_jaccard_estimate(threshold)

    def compute_band_keys(sketches: pa.Array) -> dict:
        keys = hyperminhash.band_keys(unpack_matrix(sketches, np.uint16), width)
        return {
            "keys": to_list_array(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )
        }

    def compare(tile: pa.RecordBatch):
        registers = unpack_matrix(tile.column("sketch"), np.uint16)
        sizes = column_to_numpy(tile, "n_shingles")
        return (
            lambda probe_idx, candidates: min_estimate
            <= hyperminhash.estimate_jaccard(
                registers[probe_idx],
                registers[candidates],
                sizes[probe_idx],
                sizes[candidates],
            )
        )

    keys = kernel_column(
        F.col("sketch"), compute_band_keys, "keys ARRAY<BIGINT>", HASH_BATCH_SIZE
    )["keys"]
    bands_df = sketches_df.select("node", F.explode_outer(keys).alias("grp"))
    buckets_df = aggregate(
        bands_df,
        ["grp"],
        grp_weight="count(*)",
        grp_leader="min(node)",
        last="max(node)",
    )
    # A near-duplicate pair collides in many bands, so deduplicate buckets that hold the same two nodes.
    buckets_df = add_columns(
        buckets_df.filter("grp_weight > 1"), alike="IF(grp_weight = 2, last, grp)"
    )
    buckets_df = aggregate(
        buckets_df, ["grp_weight", "grp_leader", "alike"], grp="min(grp)"
    ).drop("alike")
    buckets_df, metrics = materialize_with_metrics(
        buckets_df, largest="max(grp_weight)"
    )
    members_df = join_lookup(
        bands_df,
        buckets_df,
        ["grp"],
        lookup_rows=metrics.n_rows,
        rows_per_key=metrics.largest,
    )
    return label_group_components(
        add_columns(members_df, weight=1),
        sketches_df,
        compare,
        config.slice_rows,
        regroup,
    )


def _verify_candidates(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    config: SimilarityConfig,
    regroup: RegroupFn,
) -> DataFrame:
    """Split the candidate components into final components using exact Jaccard similarity."""

    def compare(tile: pa.RecordBatch):
        row_idx, shingle_ids = _shingle_sets(tile.column("text"), config.shingle_words)
        offsets = np.searchsorted(row_idx, np.arange(len(tile) + 1))
        shingle_sets = to_list_array(shingle_ids, offsets)
        sizes = np.diff(offsets)

        def is_similar(probe_idx: int, candidates: np.ndarray) -> np.ndarray:
            in_probe = np.zeros(len(shingle_ids) + 1, dtype=bool)
            in_probe[shingle_ids[offsets[probe_idx] : offsets[probe_idx + 1]]] = True
            candidate_sets = shingle_sets.take(candidates)
            matches = np.flatnonzero(in_probe[candidate_sets.values.to_numpy()])
            intersection = np.diff(
                np.searchsorted(matches, candidate_sets.offsets.to_numpy())
            )
            union = sizes[probe_idx] + sizes[candidates] - intersection
            return (intersection > 0) & (
                100 * intersection >= config.min_percent * union
            )

        return is_similar

    weight_sql = f"1 + n_shingles DIV {MAX_SHINGLES_PER_ROW}"
    members_df = materialize(
        candidates_df.selectExpr("label AS grp", "node", f"{weight_sql} AS weight")
    )
    totals_df = aggregate(
        members_df, ["grp"], grp_weight="sum(weight)", grp_leader="min(node)"
    )
    totals_df, metrics = materialize_with_metrics(totals_df, largest="max(grp_weight)")
    members_df = join_lookup(
        members_df,
        totals_df,
        ["grp"],
        lookup_rows=metrics.n_rows,
        rows_per_key=metrics.largest,
    )
    return label_group_components(
        members_df, texts_df, compare, config.slice_rows, regroup
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, shingle ID) pairs. IDs are dictionary-encoded to avoid hash collisions."""
    row_idx, word_columns, words = hyperminhash.extract_shingles(texts, width)
    shingle_ids = np.zeros(len(row_idx), dtype=np.int64)
    for word_ids in word_columns:
        prefix_keys = pa.array(shingle_ids * (len(words) + 1) + word_ids)
        shingle_ids = (
            prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    pairs = np.sort(row_idx << 32 | shingle_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.int32)
