"""Connected components of a similarity graph whose edges all lie within given candidate groups.

Candidate pairs are never materialized. Each task compares the members of a bounded-size tile, skips
pairs that are already connected, and returns a spanning forest. A group too large for one tile
takes two passes:

1. The group is split into slices, and a few pivots are replicated to every slice. If the members
   are similar, as in a large group of near-duplicates, this connects most of them in linear time.
2. Stragglers, the members outside the group's largest component, are compared with every slice.
   Any pair that is never compared is therefore already in that component, so the result is the same.

The second pass is linear only when there are few stragglers. Groups with many are instead
repartitioned into subgroups, by a rule that keeps every similar pair together.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate
from farfield.kernels.batches import column_to_numpy
from farfield.operators.components import merge_connected_labels
from farfield.operators.shuffles import join_lookup, map_groups
from farfield.sources.scratch import (
    materialize,
    materialize_with_metrics,
    store,
    store_with_metrics,
)

# Takes a tile's payloads and returns a similarity predicate that tests one row against several others.
Comparison = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

# Maps ``node, label`` rows to ``grp, node, rank`` rows such that similar nodes with different labels
# share a group. The member with the lowest rank is the most likely to be linked to the others.
RegroupFn = Callable[[DataFrame], DataFrame]

# A group is regrouped if its stragglers fill more than this many slices. Does not affect the result.
MAX_LANES = 4

# Near-duplicates share most of their subgroups, so a few subgroups per node are processed first.
N_INITIAL_GROUPS = 4


def label_group_components(
    members_df: DataFrame,
    payloads_df: DataFrame,
    compare: Comparison,
    slice_weight: int,
    regroup: RegroupFn | None = None,
) -> DataFrame:
    """Return ``node, label`` for each member, where the label is the lowest node ID in its component.

    ``members_df`` has ``grp, node, weight``, plus the group's total weight ``grp_weight`` and first
    pivot ``grp_leader``. A node may belong to several groups. ``payloads_df`` has ``node`` and the
    columns that ``compare`` reads. ``slice_weight`` is the target total weight per slice.
    """
    sliced_df, metrics = materialize_with_metrics(
        add_columns(members_df, slices=f"ceil(grp_weight / {slice_weight})"),
        widest="max(slices)",
    )
    nodes_df, node_metrics = materialize_with_metrics(
        sliced_df.selectExpr("node", "node AS label").distinct()
    )
    payloads_df = join_lookup(
        payloads_df,
        nodes_df,
        ["node"],
        "left_semi",
        lookup_rows=node_metrics.n_rows,
        rows_per_key=1,
    )
    payloads_df, payload_metrics = materialize_with_metrics(payloads_df)
    if payload_metrics.n_rows > node_metrics.n_rows:
        # Deduplicate to avoid skew: all duplicates of a row would land in the same tile.
        payloads_df = materialize(payloads_df.distinct())

    is_pivot = "node = grp_leader OR pmod(xxhash64(node, 'pivot'), 8 * slices) = 0"
    tiles_sql = (
        f"IF({is_pivot}, sequence(0, slices - 1), array(pmod(xxhash64(node), slices)))"
    )
    first_pass_df = sliced_df.selectExpr(
        "grp", "node", "node AS label", "true AS probe", f"explode({tiles_sql}) AS tile"
    )
    labels_df = materialize(
        merge_connected_labels(
            nodes_df, _spanning_links(first_pass_df, payloads_df, compare)
        )
    )
    if (metrics.widest or 0) <= 1:
        return labels_df
    unresolved_df, max_lanes = _find_unresolved_members(
        sliced_df.filter("slices > 1").join(labels_df, "node"), slice_weight
    )
    if not max_lanes:
        return labels_df
    if regroup and max_lanes > MAX_LANES:
        regroup_nodes_df = unresolved_df.filter(f"lanes > {MAX_LANES}")
        regroup_nodes_df = store(
            aggregate(regroup_nodes_df, ["node", "label"], weight="max(weight)")
        )
        subgroups_df = regroup(regroup_nodes_df.drop("weight")).join(
            regroup_nodes_df.drop("label"), "node"
        )
        labels_df = _link_subgroups(
            labels_df, subgroups_df, payloads_df, compare, slice_weight
        )
        # All pairs of regrouped nodes are now resolved, so skip groups that contain only those nodes.
        remaining_groups_df = (
            unresolved_df.join(regroup_nodes_df, "node", "left_anti")
            .select("grp")
            .distinct()
        )
        remaining_groups_df, metrics = store_with_metrics(remaining_groups_df)
        if not metrics.n_rows:
            return labels_df
        unresolved_df = join_lookup(
            unresolved_df, remaining_groups_df, ["grp"], lookup_rows=metrics.n_rows
        )
        unresolved_df = unresolved_df.drop("label").join(labels_df, "node")
    return materialize(
        merge_connected_labels(
            labels_df,
            _spanning_links(_straggler_tiles(unresolved_df), payloads_df, compare),
        )
    )


def _link_subgroups(
    labels_df: DataFrame,
    subgroups_df: DataFrame,
    payloads_df: DataFrame,
    compare: Comparison,
    slice_weight: int,
) -> DataFrame:
    """Merge labels connected by edges within the subgroups, given as ``grp, node, rank, weight`` rows."""
    subgroups_df = store(
        add_columns(
            subgroups_df, turn="row_number() OVER (PARTITION BY node ORDER BY grp)"
        )
    )
    for condition in (f"turn <= {N_INITIAL_GROUPS}", "true"):
        members_df = store(subgroups_df.filter(condition).join(labels_df, "node"))
        groups_df = aggregate(
            members_df,
            ["grp"],
            grp_weight="sum(weight)",
            grp_leader="min_by(node, struct(rank, node))",
            roster="bit_xor(xxhash64(node))",
            mixed="min(label) < max(label)",
        )
        groups_df = aggregate(
            groups_df.filter("mixed"),
            ["grp_weight", "grp_leader", "roster"],
            grp="min(grp)",
        )
        groups_df, metrics = store_with_metrics(
            groups_df.drop("roster"), largest="max(grp_weight)"
        )
        if not metrics.n_rows:
            continue
        members_df = members_df.select("grp", "node", "weight")
        members_df = join_lookup(
            members_df,
            groups_df,
            ["grp"],
            lookup_rows=metrics.n_rows,
            rows_per_key=metrics.largest,
        )
        components_df = label_group_components(
            members_df, payloads_df, compare, slice_weight
        ).selectExpr("node", "label AS a")
        labels_df = store(
            merge_connected_labels(
                labels_df,
                components_df.join(labels_df, "node").selectExpr("a", "label AS b"),
            )
        )
    return labels_df


def _find_unresolved_members(
    members_df: DataFrame, slice_weight: int
) -> tuple[DataFrame, int | None]:
    """Return the members of groups that have stragglers, and the maximum ``lanes`` of any group.

    ``lanes`` is the number of slices needed to hold a group's stragglers.
    """
    members_df = materialize(members_df)
    components_df = aggregate(members_df, ["grp", "label"], weight="sum(weight)")
    groups_df = aggregate(
        components_df,
        ["grp"],
        main="max_by(label, struct(weight, label))",
        lanes=f"ceil((sum(weight) - max(weight)) / {slice_weight})",
    )
    groups_df, metrics = materialize_with_metrics(
        groups_df.filter("lanes > 0"), most="max(lanes)"
    )
    unresolved_df = join_lookup(
        members_df, groups_df, ["grp"], lookup_rows=metrics.n_rows
    )
    return add_columns(unresolved_df, straggler="label != main"), metrics.most


def _straggler_tiles(unresolved_df: DataFrame) -> DataFrame:
    target_tiles_sql = "transform(sequence(0, lanes - 1), i -> (false, i * slices + pmod(xxhash64(node), slices)))"
    probe_tiles_sql = "transform(sequence(0, slices - 1), i -> (true, pmod(xxhash64(node), lanes) * slices + i))"
    tiles_sql = f"IF(straggler, concat({target_tiles_sql}, {probe_tiles_sql}), {target_tiles_sql})"
    return unresolved_df.selectExpr(
        "grp", "node", "label", f"inline({tiles_sql}) AS (probe, tile)"
    )


def _spanning_links(
    tiles_df: DataFrame, payloads_df: DataFrame, compare: Comparison
) -> DataFrame:
    """Return spanning forest edges between labels.

    Probe rows are compared with the non-probe rows in their tile, or with each other if there are none.
    """

    def link_tiles(batch: pa.RecordBatch, offsets: np.ndarray):
        labels = column_to_numpy(batch, "label")
        is_probe = column_to_numpy(batch, "probe")
        roots = labels.copy()
        for start, end in itertools.pairwise(offsets):
            if is_probe[start:end].any():
                _merge_similar(
                    roots[start:end], is_probe[start:end], compare(batch[start:end])
                )
        yield pa.record_batch({"a": roots, "b": labels}).filter(roots != labels)

    joined_df = tiles_df.join(payloads_df.hint("merge"), "node")
    return map_groups(
        joined_df, ["grp", "tile"], link_tiles, "a BIGINT, b BIGINT", order=["node"]
    )


def _merge_similar(
    root: np.ndarray, is_probe: np.ndarray, is_similar: Callable
) -> None:
    is_target = is_probe.copy() if is_probe.all() else ~is_probe
    for probe_idx in np.flatnonzero(is_probe):
        is_target[probe_idx] = False
        candidates = np.flatnonzero(is_target & (root != root[probe_idx]))
        if len(candidates):
            matched_roots = root[
                np.append(candidates[is_similar(probe_idx, candidates)], probe_idx)
            ]
            if len(matched_roots) > 1:
                root[np.isin(root, matched_roots)] = matched_roots.min()
