"""Multi-source breadth-first search and shortest paths between pairs of origins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.operators.adjacency import STEPS_PER_SNAPSHOT, Adjacency
from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import (
    Snapshot,
    materialize,
    read_snapshots,
    write_snapshot,
)

# In a deep search, visited levels are compacted into one table once they exceed this count.
MAX_VISITED_TABLES = 12

_PAIR_COLUMNS = ["origin_a", "origin_b"]


def _init_frontier(start_nodes: DataFrame) -> Snapshot:
    return write_snapshot(
        start_nodes.selectExpr("origin", "node", "0L AS hops", "node AS parent")
    )


def _expand_frontier(
    edges: Adjacency, frontier: DataFrame, visited: DataFrame
) -> Snapshot:
    """Snapshot (origin, node, hops, parent) one hop beyond the frontier, excluding `visited`.

    A node's parent is the smallest frontier node with an edge to it.
    """
    reached = edges.follow(frontier).selectExpr(
        "origin", "dst AS node", "hops + 1 AS hops", "src AS parent"
    )
    return write_snapshot(
        reached.union(visited.selectExpr("origin", "node", "-1L", "NULL"))
        .groupBy("origin", "node")
        .agg(expr("min(hops) AS hops"), expr("min(parent) AS parent"))
        .filter("hops > 0")
    )


def breadth_first_search(
    edges: Adjacency,
    start_nodes: DataFrame,
    is_symmetric: bool,
    max_hops: int | None = None,
) -> DataFrame:
    """Return (origin, node, hops) for every node reachable from distinct (origin, node) rows.

    With symmetric edges a hop can only revisit the last two levels, so only those are read.
    """
    levels = [_init_frontier(start_nodes)]
    visited = levels[:]
    while levels[-1].count and (max_hops is None or len(levels) <= max_hops):
        levels.append(_expand_frontier(edges, levels[-1].rows, read_snapshots(visited)))
        visited = levels[-2:] if is_symmetric else [*visited, levels[-1]]
        if len(visited) > MAX_VISITED_TABLES:
            visited = [write_snapshot(read_snapshots(visited))]
    return read_snapshots(levels).drop("parent")


def _find_meeting_nodes(
    pairs: DataFrame, recent_levels: DataFrame, depth: int
) -> Snapshot:
    """Snapshot each pair's best `meeting`: a node in the recent levels of both its origins.

    A pair with no meeting node `is_open` as long as both of its searches still find new nodes.
    """
    pair_origins = pairs.selectExpr(
        *_PAIR_COLUMNS, "stack(2, true, origin_a, false, origin_b) AS (is_a, origin)"
    )
    node_distances = (
        skew_join(recent_levels, pair_origins, "origin")
        .groupBy(*_PAIR_COLUMNS, "node")
        .agg(
            expr("min(hops) FILTER (WHERE is_a) AS hops_a"),
            expr("min(hops) FILTER (WHERE NOT is_a) AS hops_b"),
        )
        .withColumn("hops", expr("hops_a + hops_b"))
    )
    results = node_distances.groupBy(*_PAIR_COLUMNS).agg(
        expr(
            "min(struct(hops, node, hops_a)) FILTER (WHERE hops IS NOT NULL) AS meeting"
        ),
        expr(f"max(hops_a) = {depth} AND max(hops_b) = {depth} AS is_growing"),
    )
    return write_snapshot(
        results.selectExpr(
            *_PAIR_COLUMNS, "meeting", "meeting IS NULL AND is_growing AS is_open"
        ),
        n_open="count(nullif(is_open, false))",
        deepest="max(greatest(meeting.hops_a, meeting.hops - meeting.hops_a))",
    )


def _reconstruct_paths(meeting_nodes: DataFrame, levels: list[Snapshot]) -> DataFrame:
    """Backtrack from each meeting node to both origins. Returns the pair, `hops` and `path`."""
    half_paths = meeting_nodes.selectExpr(
        *_PAIR_COLUMNS,
        "stack(2, true, origin_a, false, origin_b) AS (is_a, origin)",
        "meeting.node",
        "array(meeting.node) AS half",
    )
    for step, level in enumerate(reversed(levels[1:]), 1):
        half_paths = skew_join(
            half_paths, level.rows, ["origin", "node"], "left"
        ).selectExpr(
            *_PAIR_COLUMNS,
            "is_a",
            "origin",
            "coalesce(parent, node) AS node",
            "array_compact(array_prepend(half, parent)) AS half",
        )
        if step % STEPS_PER_SNAPSHOT == 0:
            half_paths = materialize(half_paths)
    paired_paths = half_paths.groupBy(*_PAIR_COLUMNS).agg(
        expr("min(half) FILTER (WHERE is_a) AS a"),
        expr("min(half) FILTER (WHERE NOT is_a) AS b"),
    )
    return paired_paths.selectExpr(
        *_PAIR_COLUMNS,
        "size(a) + size(b) - 2L AS hops",
        "a || slice(reverse(b), 2, size(b)) AS path",
    )


def find_shortest_paths(
    edges: Adjacency, start_nodes: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return (origin_a, origin_b, hops, path) for the distinct pairs connected by symmetric edges.

    `start_nodes` lists the nodes of each origin. The search is bidirectional, halving its depth.
    Each origin is searched once for all its pairs, and only while one of them is unresolved.
    Nodes store only a parent pointer; paths are reconstructed only for the best meeting nodes.
    """
    levels = [_init_frontier(start_nodes)]
    results = [_find_meeting_nodes(pairs, levels[0].rows, depth=0)]
    while results[-1].figures["n_open"]:
        pairs = results[-1].rows.filter("is_open")
        active_origins = pairs.selectExpr(
            "explode(array(origin_a, origin_b)) AS origin"
        )
        frontier = skew_join(levels[-1].rows, active_origins, "origin", "left_semi")
        levels.append(_expand_frontier(edges, frontier, read_snapshots(levels[-2:])))
        results.append(
            _find_meeting_nodes(
                pairs, read_snapshots(levels[-2:]), depth=len(levels) - 1
            )
        )
    max_depth = max(result.figures["deepest"] or 0 for result in results)
    return _reconstruct_paths(
        read_snapshots(results).filter("meeting IS NOT NULL"), levels[: max_depth + 1]
    )
