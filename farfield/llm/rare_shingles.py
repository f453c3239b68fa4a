"""Exact prefix filtering (Xiao, Wang, Lin and Yu, 2008) for texts that collide on shared boilerplate.

Shingles are ordered by ascending document frequency. Two similar texts overlap enough that their
rarest shared shingle falls in the prefix of both. Boilerplate shingles sort last, so they only group
texts that are mostly boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.frames import add_columns, aggregate
from farfield.kernels.batches import to_list_array
from farfield.llm.groups import skew_aware_join
from farfield.llm.hyperminhash import HASH_BATCH_SIZE, shingle_hashes
from farfield.llm.texts import with_kernel_columns
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import store, store_with_metrics


def rare_shingle_groups(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return ``grp, node, rank`` rows such that any two similar texts with different labels share a group.

    ``texts`` must have non-null ``node, label, text`` columns. Each group is keyed by a shingle, and
    ``rank`` is that shingle's zero-based position among the member's sorted shingles. Input rows are
    deduplicated, and texts with no words are not assigned to any group.
    """

    def kernel(batch: pa.Array) -> dict:
        row_indices, hashes = shingle_hashes(batch, width)
        return {
            "hashes": to_list_array(
                hashes.view(np.int64),
                np.searchsorted(row_indices, np.arange(len(batch) + 1)),
            )
        }

    hashed = with_kernel_columns(
        texts.distinct(), F.col("text"), kernel, "hashes ARRAY<BIGINT>", HASH_BATCH_SIZE
    )
    doc_cols = ["node", "label", "body", "size"]
    hashed = add_columns(hashed, body="xxhash64(text)", size="BIGINT(size(hashes))")
    postings = store(hashed.select(*doc_cols, "hashes")).selectExpr(
        *doc_cols, "explode(hashes) AS grp"
    )

    # A shingle that occurs under only one label cannot be in a cross-label overlap, so treat it as rarest.
    doc_freqs = aggregate(
        postings, ["grp"], holders="count(*)", mixed="min(label) < max(label)"
    )
    doc_freqs, metrics = store_with_metrics(
        doc_freqs.filter("mixed").drop("mixed"), most="max(holders)"
    )
    ranked = add_columns(
        skew_aware_join(
            postings.drop("label"), doc_freqs, ["grp"], "holders", metrics.most
        ),
        rest="BIGINT(row_number() OVER (PARTITION BY node, body ORDER BY holders DESC, grp))",
    )
    prefixes = store(
        ranked.filter(f"100 * rest >= {min_percent} * size").select(
            "grp", "node", "size", "rest"
        )
    )

    # The smaller text of a pair needs a larger fraction of its shingles in the overlap, so its prefix is shorter.
    candidate_groups = (
        prefixes.filter(f"{100 + min_percent} * rest >= {2 * min_percent} * size")
        .select("grp")
        .distinct()
    )
    members = join_lookup(
        prefixes, candidate_groups, ["grp"], "left_semi", rows_per_key=metrics.most
    )
    return aggregate(members, ["grp", "node"], rank="min(size - rest)")
