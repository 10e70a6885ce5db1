"""Balanced graph partitioning with a small edge cut.

Nodes are ordered so that communities are contiguous, then split into equal-sized ranges (Aydin,
Bateni and Mirrokni, "Distributed balanced partitioning via linear embedding", 2016). Pairwise node
swaps then reduce the edge cut without changing partition sizes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.errors import NotConvergedError
from citeweave.operators.adjacency import Adjacency, adjacency, with_loops
from citeweave.operators.modularity import build_modularity_hierarchy
from citeweave.operators.ranking import number_rows
from citeweave.storage.scratch import write_snapshot

# Percentage of nodes eligible to swap in each round. At 100, neighbours would oscillate forever.
SWAP_PERCENT = 70
MAX_SWAP_ROUNDS = 1000


def _count_partition_links(messages: DataFrame) -> DataFrame:
    """Count each node's links to its own partition (`here`) and the best alternative (`there`)."""
    link_counts = messages.groupBy("dst", "piece").agg(
        expr("count_if(NOT is_loop) AS n_links"),
        expr("max(lot) FILTER (WHERE is_loop) AS lot"),
    )
    return link_counts.groupBy("dst").agg(
        expr("max(struct(n_links, piece, lot)) FILTER (WHERE lot IS NOT NULL) AS here"),
        expr("max(struct(n_links, piece, lot)) FILTER (WHERE lot IS NULL) AS there"),
    )


def _swap_nodes(edges: Adjacency, assignments: DataFrame) -> DataFrame:
    """Run one round of swaps on the (node, piece, lot) partition assignments.

    Each node targets the other partition with most of its neighbours. For each pair of partitions,
    candidates are ranked by gain, paired by rank, and swapped if their combined gain is positive.
    Returns (node, piece, lot), the previous partition (`was`) and the link count in it (`inside`).
    """
    messages = edges.follow(assignments).selectExpr(
        "dst", "piece", "src = dst AS is_loop"
    )
    link_counts = edges.gather(
        messages, assignments.selectExpr("node AS dst", "lot"), _count_partition_links
    )
    is_eligible = f"there IS NOT NULL AND pmod(here.lot, 100) < {SWAP_PERCENT}"
    proposals = link_counts.selectExpr(
        "dst AS node",
        "here.piece",
        "here.lot",
        "here.n_links AS inside",
        "there.n_links - here.n_links AS gain",
        f"if({is_eligible}, there.piece, here.piece) AS wanted",
    )
    # Each window covers at most the nodes of two graph partitions.
    proposals_by_pair = proposals.selectExpr(
        "*", "least(piece, wanted) AS low", "greatest(piece, wanted) AS high"
    ).repartition("low", "high")
    ranked = proposals_by_pair.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY low, high, piece ORDER BY gain DESC, node) AS turn",
    )
    swap_window = "OVER (PARTITION BY low, high, turn)"
    return ranked.selectExpr(
        "node",
        f"if(count(1) {swap_window} = 2 AND sum(gain) {swap_window} > 0, wanted, piece) AS piece",
        "xxhash64(lot) AS lot",
        "piece AS was",
        "inside",
    )


def _swap_until_converged(
    edges: Adjacency, assignments: DataFrame, min_gain: float
) -> DataFrame:
    """Swap nodes until a round adds at most `min_gain` intra-partition link endpoints."""

    def run_swap_round(rows: DataFrame):
        return write_snapshot(
            _swap_nodes(edges, rows), inside="coalesce(sum(inside), 0)"
        )

    previous = run_swap_round(assignments)
    for _ in range(MAX_SWAP_ROUNDS):
        state = run_swap_round(previous.rows)
        gain = state.figures["inside"] - previous.figures["inside"]
        if gain <= min_gain:
            return (state if gain > 0 else previous).rows.selectExpr(
                "node", "was AS piece"
            )
        previous.discard()
        previous = state
    raise NotConvergedError(
        f"the cut was still shrinking after {MAX_SWAP_ROUNDS} trades"
    )


def partition_graph(
    links: DataFrame, nodes: DataFrame, max_size: int, tolerance: float = 0.003
) -> DataFrame:
    """Split nodes into the fewest partitions of at most `max_size`, balanced to within one node.

    `links` are the distinct, symmetric (src, dst) rows among `nodes`. Swapping stops once a round
    removes at most the fraction `tolerance` of them from the edge cut. Returns (node, piece).
    """
    links_snapshot = write_snapshot(links)
    hierarchy = build_modularity_hierarchy(links_snapshot.rows)
    node_communities = nodes.join(hierarchy.members, "node", "left")
    ordered_nodes = number_rows(
        node_communities, [*reversed(hierarchy.levels), "node"], "position"
    )

    n_partitions = math.ceil(ordered_nodes.count / max_size)
    partition_expr = f"CAST(position AS decimal(19)) * {n_partitions} DIV {max(ordered_nodes.count, 1)}"
    assignments = ordered_nodes.rows.selectExpr(
        "node", f"{partition_expr} AS piece", "xxhash64(node) AS lot"
    )
    with adjacency(
        with_loops(links_snapshot.rows, nodes),
        links_snapshot.count + ordered_nodes.count,
    ) as edges:
        return _swap_until_converged(
            edges, assignments, tolerance * links_snapshot.count
        )
