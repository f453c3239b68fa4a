"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), in Spark SQL.

Linked documents are assigned round-robin, then iteratively moved to the shard containing most of
their neighbors, subject to quotas. Unlinked documents fill the remaining capacity.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

from pyspark.sql import DataFrame

from farfield.functions.frames import add_columns, aggregate
from farfield.llm.groups import (
    TEXT_DIGEST_SQL,
    int_array_literal,
    skew_aware_join,
    range_bucket_index,
    with_group_position,
)
from farfield.sources.scratch import (
    materialize,
    materialize_with_metrics,
    store,
    store_with_metrics,
)

# Limits the size of the quota matrix, which is inlined as an n_shards x n_shards array literal.
MAX_SHARDS = 1024

# Log2 priority bucket, largest first. Orders moves by gain and the initial assignment by degree.
LEVEL_SQL_TEMPLATE = "-INT(log2({}))"


def duplicate_text_links(docs: DataFrame) -> DataFrame:
    """Return links ``a, b`` from each duplicate to the lowest ID with the same text, treating null as empty."""
    digests = materialize(
        docs.selectExpr("doc_id AS a", f"{TEXT_DIGEST_SQL} AS digest")
    )
    groups = aggregate(digests, ["digest"], b="min(a)", n="count(*)").filter("n > 1")
    groups, metrics = store_with_metrics(groups, most="max(n)")
    return (
        skew_aware_join(digests, groups, ["digest"], "n", metrics.most)
        .filter("a != b")
        .select("a", "b")
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, max_rounds: int = 10
) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot`` within it, aiming to minimize the edge cut.

    Shard row counts differ by at most one, so a linked group larger than a shard is split.
    ``links`` contains ``a, b`` pairs of ``doc_id`` values; links are deduplicated, and those with an
    unknown or null endpoint are ignored. Rows with a null or duplicate ID are treated as unlinked.
    Ties are broken by a hash of the ID, so the result does not depend on partitioning. Empty input
    produces empty output. Existing ``shard`` and ``slot`` columns are replaced. All other columns are
    preserved and shuffled, so drop wide columns first.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be 1 to {MAX_SHARDS}, not {n_shards}"
        )
    rows = docs.drop("shard", "slot").selectExpr(
        "doc_id AS node", "struct(*) AS carried"
    )
    rows, metrics = materialize_with_metrics(rows)
    capacities = [
        (metrics.n_rows + n_shards - 1 - shard) // n_shards for shard in range(n_shards)
    ]

    edges = store(
        links.filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .distinct()
    )
    unique_nodes = aggregate(rows, ["node"], n="count(*)").filter("n = 1")
    linked_nodes = aggregate(edges, ["node"], degree="count(*)").join(
        unique_nodes, "node", "left_semi"
    )
    assignments, loads = _propagate_labels(edges, linked_nodes, capacities, max_rounds)

    # Number the unlinked rows under sentinel shard -1, then range-partition them into the free capacity.
    non_null_rows = rows.filter("node IS NOT NULL").join(
        assignments.hint("merge"), "node", "left"
    )
    all_rows = non_null_rows.unionByName(
        rows.filter("node IS NULL"), allowMissingColumns=True
    )
    numbered = with_group_position(
        store(all_rows.fillna({"shard": -1})), "position", ["shard"], ["node"]
    )
    range_starts = [
        0,
        *itertools.accumulate(
            capacity - load for capacity, load in zip(capacities, loads)
        ),
    ][:-1]
    slot_offsets = int_array_literal(
        [load - start for load, start in zip(loads, range_starts)]
    )
    sharded = add_columns(
        numbered,
        home=f"IF(shard < 0, {range_bucket_index('position', range_starts)}, shard)",
    )
    return sharded.selectExpr(
        "carried.*",
        "home AS shard",
        f"position + IF(shard < 0, {slot_offsets}[home], 0) AS slot",
    )


def _propagate_labels(
    edges: DataFrame, linked_nodes: DataFrame, capacities: list[int], max_rounds: int
) -> tuple[DataFrame, list[int]]:
    """Return the ``node, shard`` assignments and shard loads from the round with the smallest edge cut."""
    n_shards = len(capacities)
    linked_nodes, degree_metrics = store_with_metrics(
        add_columns(linked_nodes, level=LEVEL_SQL_TEMPLATE.format("degree")),
        most="max(degree)",
    )
    ranked = with_group_position(linked_nodes, "rank", [], ["node"], first=["level"])
    assignments = ranked.selectExpr(
        "node", "degree", "rank", f"INT(rank % {n_shards}) AS shard"
    )

    history = []
    for round_no in range(max_rounds + 1):
        proposals, cut_metrics = store_with_metrics(
            _propose_moves(edges, store(assignments), degree_metrics.most),
            cut="coalesce(sum(cut), 0)",
        )
        loads, demand = [0] * n_shards, defaultdict(dict)
        for upward, shard, target, n in (
            proposals.groupBy("upward", "shard", "target").count().collect()
        ):
            loads[shard] += n
            demand[upward][shard, target] = n
        history.append(
            (cut_metrics.cut, round_no, proposals.select("node", "shard"), loads)
        )
        _, best_round, *best_result = min(history, key=lambda state: state[:2])

        # Alternate the move direction, since two neighbors moving in the same round would just swap shards.
        free_capacity = [capacity - load for capacity, load in zip(capacities, loads)]
        directions = (True, False) if round_no % 2 == 0 else (False, True)
        options = [
            (upward, quotas)
            for upward in directions
            if (quotas := compute_move_quotas(demand[upward], free_capacity))
        ]
        if not options or round_no - best_round >= 2:
            break
        assignments = _apply_moves(proposals, *options[0], n_shards)
    return tuple(best_result)


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, max_degree: int | None
) -> DataFrame:
    """Add each node's number of ``cut`` edges, and the ``target`` shard and ``gain`` of its best move.

    ``upward`` is true if a neighbor in the target shard has a smaller ``rank`` than the node, and
    null if no move has a positive gain.
    """
    neighbors = assignments.selectExpr(
        "node AS other", "degree", "rank AS senior", "shard AS target"
    )
    votes = skew_aware_join(edges, neighbors, ["other"], "degree", max_degree)
    votes = aggregate(votes, ["node", "target"], votes="count(*)", senior="min(senior)")
    node_stats = aggregate(
        assignments.join(votes.hint("merge"), "node", "left"),
        assignments.columns,
        at_home="coalesce(sum(votes) FILTER (WHERE target = shard), 0)",
        cut="sum(votes) FILTER (WHERE target != shard)",
        best="min(struct(-votes AS lack, senior, target)) FILTER (WHERE target != shard)",
    )
    return add_columns(node_stats, gain="-best.lack - at_home").selectExpr(
        *assignments.columns,
        "cut",
        "gain",
        "best.target",
        "IF(gain > 0, best.senior < rank, NULL) AS upward",
    )


def compute_move_quotas(
    demand: dict[tuple[int, int], int], free_capacity: list[int]
) -> Counter:
    """Return the number of moves allowed for each (source, target) pair, given each shard's free capacity.

    Opposite moves are paired first, which leaves loads unchanged. The rest are admitted in two passes,
    so the second can use capacity freed by the first. The smallest requests go first, so that one very
    large group does not split many others.
    """
    requested = Counter({move: n for move, n in demand.items() if move[0] != move[1]})
    quotas = Counter(
        {move: min(n, requested[move[::-1]]) for move, n in requested.items()}
    )
    free_capacity = list(free_capacity)
    for move in 2 * sorted(requested, key=lambda move: (requested[move], move)):
        admitted = min(requested[move] - quotas[move], free_capacity[move[1]])
        quotas[move] += admitted
        free_capacity[move[0]] += admitted
        free_capacity[move[1]] -= admitted
    return +quotas


def _apply_moves(
    proposals: DataFrame, upward: bool, quotas: Counter, n_shards: int
) -> DataFrame:
    quota_matrix = int_array_literal(
        [quotas[move] for move in itertools.product(range(n_shards), repeat=2)]
    )
    direction_filter = f"upward <=> {upward}"
    queue = add_columns(
        proposals.filter(direction_filter), level=LEVEL_SQL_TEMPLATE.format("gain")
    )
    queue = with_group_position(
        queue, "turn", ["shard", "target"], ["node"], first=["level"]
    )
    moved = add_columns(
        queue,
        shard=f"IF(turn < {quota_matrix}[shard * {n_shards} + target], target, shard)",
    )
    columns = ["node", "degree", "rank", "shard"]
    return moved.select(columns).union(
        proposals.filter(f"NOT {direction_filter}").select(columns)
    )
