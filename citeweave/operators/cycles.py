"""Strongly connected components (SCCs): sets of nodes mutually reachable along directed edges.

Each pass ranks the nodes, high-degree nodes first, and finds the minimum rank upstream and
downstream of each node. All members of an SCC share both values. If the two are equal, the node
belongs to the SCC of the node with that rank. The remaining nodes are grouped into regions by their
pair of ranks. No cycle spans regions, so the next pass keeps only the edges within a region and
splits all regions in parallel.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.errors import NotConvergedError
from citeweave.operators.adjacency import (
    STEPS_PER_SNAPSHOT,
    Adjacency,
    adjacency,
    with_loops,
)
from citeweave.operators.graph import degrees
from citeweave.operators.joins import skew_join, with_both_ends
from citeweave.operators.ranking import number_rows
from citeweave.storage.scratch import Snapshot, materialize, write_snapshot


def _propagate_min_labels(links: Adjacency, labels: DataFrame) -> Snapshot:
    """Propagate minimum labels for `STEPS_PER_SNAPSHOT` steps, sending only those that dropped."""
    for _ in range(STEPS_PER_SNAPSHOT):
        labels = (
            links.follow(labels)
            .filter("src = dst OR lowest < before")
            .groupBy(expr("dst AS node"))
            .agg(
                expr("min(lowest) AS lowest"),
                expr("min(lowest) FILTER (WHERE src = dst) AS before"),
            )
        )
    return write_snapshot(labels, n_changed="count(nullif(lowest, before))")


def _pointer_jump(labels: DataFrame) -> DataFrame:
    """Shorten long chains by giving each node its label's label, which also reaches the node."""
    jumps = labels.filter("lowest != node").selectExpr(
        "node AS lowest", "lowest AS further"
    )
    joined = skew_join(labels, jumps, "lowest", "left")
    return joined.selectExpr("node", "coalesce(further, lowest) AS lowest", "before")


def _min_reachable_ranks(ranks: DataFrame, n_ranks: int, edges: Snapshot) -> DataFrame:
    """For each rank, find the minimum rank that reaches it and the minimum rank that it reaches.

    Both directions run together: rank r is node 2r in the forward graph and 2r + 1 in the reversed
    graph. Returns (rank, upstream, downstream).
    """
    nodes = ranks.selectExpr("explode(array(2 * rank, 2 * rank + 1)) AS node")
    both_directions = edges.rows.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
    )
    with adjacency(
        with_loops(both_directions, nodes), 2 * (edges.count + n_ranks)
    ) as links:
        state = _propagate_min_labels(
            links, nodes.selectExpr("node", "node AS lowest", "node + 1 AS before")
        )
        while state.figures["n_changed"]:
            state, previous_state = (
                _propagate_min_labels(links, _pointer_jump(state.rows)),
                state,
            )
            previous_state.discard()
    return state.rows.groupBy(expr("node DIV 2 AS rank")).agg(
        expr("min(lowest DIV 2) FILTER (WHERE node % 2 = 0) AS upstream"),
        expr("min(lowest DIV 2) FILTER (WHERE node % 2 = 1) AS downstream"),
    )


def _assign_regions(edges: DataFrame, seed: int) -> DataFrame:
    """Assign a region to each node with both incoming and outgoing edges.

    No other node can be on a cycle. Returns (node, upstream, downstream).
    """
    candidates = (
        degrees(edges)
        .filter("in_degree > 0 AND out_degree > 0")
        .selectExpr(
            "vid AS node",
            "-floor(log2(in_degree) + log2(out_degree)) AS tier",
            f"xxhash64(vid, {seed}) AS lot",
        )
    )
    ranked = number_rows(candidates, ["tier", "lot", "node"], "rank")
    ranks = ranked.rows.select("node", "rank")
    ranked_edges = write_snapshot(
        with_both_ends(edges, ranks).selectExpr("src_rank AS src", "dst_rank AS dst")
    )
    return materialize(
        ranks.join(
            _min_reachable_ranks(ranks, ranked.count, ranked_edges), "rank"
        ).drop("rank")
    )


def _edges_within_regions(edges: DataFrame, regions: DataFrame) -> Snapshot:
    unresolved = regions.filter("upstream != downstream")
    node_regions = unresolved.selectExpr(
        "node", "struct(upstream, downstream) AS region"
    )
    internal_edges = with_both_ends(edges, node_regions).filter(
        "src_region = dst_region"
    )
    return write_snapshot(internal_edges.select("src", "dst"))


def _combine_components(pass_results: list[DataFrame]) -> DataFrame:
    """Combine (node, leader) DataFrames, whose leaders are unique only within each DataFrame."""
    tagged = [
        df.selectExpr("node", f"({pass_index}, leader) AS grp")
        for pass_index, df in enumerate(pass_results)
    ]
    members = materialize(reduce(lambda acc, df: acc.union(df), tagged))
    components = members.groupBy("grp").agg(
        expr("min(node) AS first_node"), expr("count(1) AS size")
    )
    return skew_join(members, components.filter("size > 1"), "grp").select(
        "node", "first_node", "size"
    )


def find_strongly_connected_components(
    edges: DataFrame, max_passes: int = 200
) -> DataFrame:
    """Find the nodes in SCCs of size two or more, given (src, dst) edges between integer nodes.

    Returns (node, first_node, size).
    """
    pass_results = []
    for pass_index in range(max_passes):
        regions = _assign_regions(edges, seed=pass_index)
        resolved = regions.filter("upstream = downstream")
        pass_results.append(resolved.selectExpr("node", "upstream AS leader"))
        internal_edges = _edges_within_regions(edges, regions)
        if not internal_edges.count:
            return _combine_components(pass_results)
        edges = internal_edges.rows
    raise NotConvergedError(f"regions were still splitting after {max_passes} passes")
