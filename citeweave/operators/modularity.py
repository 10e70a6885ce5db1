"""Hierarchical community detection by modularity optimization.

This is a parallel variant of the Louvain method (Blondel et al., "Fast unfolding of communities in
large networks", 2008). In each sweep, every node in a random sample moves to the neighbouring
community with the highest modularity gain. The other nodes stay fixed, which prevents pairs from
oscillating. Sweeps repeat until convergence, and the communities are then contracted into the nodes
of the next level. A final refinement pass moves individual papers to correct premature merges.

A node's `volume` is its weighted degree, and a community's `mass` is the total volume of its nodes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from citeweave.errors import NotConvergedError
from citeweave.operators.adjacency import Adjacency, adjacency
from citeweave.operators.joins import skew_join, with_both_ends
from citeweave.storage.scratch import Snapshot, materialize, write_snapshot

# A level has converged once the total modularity gain of its nodes' best moves falls below this.
TOLERANCE = 0.01
MAX_SWEEPS = 1000

# Maximum percentage of nodes that may move in a sweep. The percentage in use is halved whenever a
# sweep fails to improve modularity.
MOVING_PERCENT = 85


@dataclass(frozen=True)
class Hierarchy:
    """Nested communities: `members` has each linked `node` and one column per level, finest first.

    A community at a given level is identified by that level's column and all coarser ones.
    """

    members: DataFrame
    levels: list[str]

    def assignment(self, nodes: DataFrame) -> DataFrame:
        """Return (level, node, community, size), labelling each community with its smallest node.

        Each isolated node in `nodes` forms a singleton community at every level.
        """
        paths = ", ".join(
            f"array({', '.join(self.levels[start:])})"
            for start in range(len(self.levels))
        )
        node_paths = materialize(
            self.members.selectExpr(
                "node", f"posexplode(array({paths})) AS (depth, path)"
            )
        )
        communities = node_paths.groupBy("path").agg(
            expr("min(node) AS community"), expr("count(1) AS size")
        )
        linked_nodes = skew_join(node_paths, communities, "path").selectExpr(
            "depth + 1L AS level", "node", "community", "size"
        )
        isolated_nodes = nodes.join(node_paths.filter("depth = 0"), "node", "left_anti")
        return linked_nodes.union(
            isolated_nodes.selectExpr(
                f"explode(sequence(1L, {len(self.levels)}))", "node", "node", "1L"
            )
        )


def _materialize_level(edges: DataFrame) -> Snapshot:
    """Sum and store symmetric (src, dst, weight) rows, with each node's `volume` on a self-loop."""
    with_self_loop = (
        "stack(2, dst, weight, NULL, src, 0L, weight) AS (dst, weight, volume)"
    )
    aggregated_edges = (
        edges.selectExpr("src", with_self_loop)
        .groupBy("src", "dst")
        .agg(expr("sum(weight) AS weight"), expr("sum(volume) AS volume"))
    )
    return _snapshot_with_metrics(aggregated_edges)


def _materialize_base_level(links: DataFrame) -> Snapshot:
    """Like `_materialize_level`, but for distinct unit-weight links, which need no merging."""
    self_loops = links.groupBy("src").agg(
        expr("count_if(src = dst) AS weight"), expr("count(1) AS volume")
    )
    non_loop_edges = links.filter("src != dst").selectExpr(
        "src", "dst", "1L AS weight", "NULL AS volume"
    )
    return _snapshot_with_metrics(
        non_loop_edges.union(self_loops.select("src", "src", "weight", "volume"))
    )


def _snapshot_with_metrics(edges: DataFrame) -> Snapshot:
    internal_fraction = "sum(if(src = dst, weight, 0)) / sum(weight)"
    expected_fraction = "sum(pow(volume, 2)) / pow(sum(weight), 2)"
    return write_snapshot(
        edges,
        total="coalesce(sum(weight), 1)",
        modularity=f"coalesce({internal_fraction} - {expected_fraction}, 0)",
    )


def _contract_level(level: Snapshot, communities: DataFrame) -> Snapshot:
    labelled_edges = with_both_ends(
        level.rows.drop("volume"), communities.select("node", "community")
    )
    return _materialize_level(
        labelled_edges.selectExpr(
            "src_community AS src", "dst_community AS dst", "weight"
        )
    )


def _get_node_volumes(level: Snapshot) -> DataFrame:
    return level.rows.filter("src = dst").selectExpr("src AS node", "volume")


def _score_candidate_communities(messages: DataFrame, total_weight: int) -> DataFrame:
    """Score each node's neighbouring communities, returning its current one and best candidates.

    Ties are broken by hash. Ranking by numbers instead of structs avoids a sort-based aggregation.
    """
    is_smaller = "mass < dst_volume OR mass = dst_volume AND is_earlier_loner"
    candidates = messages.groupBy("dst", "dst_volume", "turn", "community", "mass").agg(
        expr("sum(weight) AS weight"),
        expr("sum(weight) FILTER (WHERE is_loop) AS loop"),
        expr(
            f"any(is_earlier_loner IS NOT NULL AND ({is_smaller})) AS is_lesser_loner"
        ),
    )
    mass_without_node = "(mass - if(loop IS NULL, 0, dst_volume))"
    score = f"weight - coalesce(loop, 0) - dst_volume * ({mass_without_node} / {total_weight})"
    candidates = candidates.selectExpr("*", f"{score} AS score")

    def select_best(condition: str) -> Column:
        filter_clause = f"FILTER (WHERE {condition})"
        best_community = (
            f"max_by(community, score * (1 + hash(community) * 1e-16)) {filter_clause}"
        )
        return expr(
            f"struct({best_community} AS community, max(score) {filter_clause} AS score)"
        )

    current_aggs = (
        expr(f"max({column}) FILTER (WHERE loop IS NOT NULL) AS own_{column}")
        for column in ("community", "score", "weight", "mass")
    )
    return candidates.groupBy("dst", "dst_volume", "turn").agg(
        *current_aggs,
        select_best("true").alias("best"),
        select_best("NOT is_lesser_loner").alias("best_for_loner"),
    )


def _run_sweep(
    edges: Adjacency, nodes: DataFrame, total_weight: int, move_percent: int
) -> Snapshot:
    """Run one sweep in which `move_percent` of the (node, community, volume, turn) rows may move.

    The `was` column holds each node's previous community. The snapshot's metrics are the
    `modularity` before the sweep and `offer`, the total potential gain at that point.
    """
    community_masses = nodes.groupBy("community").agg(expr("sum(volume) AS mass"))
    messages = edges.follow(skew_join(nodes, community_masses, "community")).selectExpr(
        "weight",
        "src = dst AS is_loop",
        "if(mass = volume, src < dst, NULL) AS is_earlier_loner",
        "mass",
        "community",
        "dst",
    )
    receivers = nodes.selectExpr("node AS dst", "volume AS dst_volume", "turn")
    candidates = edges.gather(
        messages, receivers, lambda df: _score_candidate_communities(df, total_weight)
    )
    # Between two singletons, only the smaller by (volume, id) may move, which prevents a swap.
    target = "if(own_mass = dst_volume, best_for_loner, best)"
    should_move = f"{target}.score > own_score AND pmod(xxhash64(dst, turn), 100) < {move_percent}"
    updated_nodes = candidates.selectExpr(
        "dst AS node",
        f"if({should_move}, {target}.community, own_community) AS community",
        "dst_volume AS volume",
        "turn + 1 AS turn",
        "own_community AS was",
        f"own_weight - dst_volume * (own_mass / {total_weight}) AS surplus",
        f"2 * ({target}.score - own_score) AS offer",
    )
    return write_snapshot(
        updated_nodes,
        modularity=f"coalesce(sum(surplus), 0) / {total_weight}",
        offer=f"coalesce(sum(offer), 0) / {total_weight}",
    )


def _move_nodes(
    level: Snapshot, start: DataFrame, tolerance: float
) -> tuple[DataFrame, float]:
    """Run sweeps on a level from a materialized (node, community, volume) assignment to convergence.

    Returns the final (node, community) assignment and its modularity.
    """
    total_weight = level.figures["total"]
    move_percent = MOVING_PERCENT
    with adjacency(level.rows.drop("volume"), level.count) as edges:
        state = _run_sweep(
            edges, start.withColumn("turn", lit(0)), total_weight, move_percent
        )
        for _ in range(MAX_SWEEPS):
            if state.figures["offer"] < tolerance:
                return (
                    state.rows.selectExpr("node", "was community"),
                    state.figures["modularity"],
                )
            state, previous_state = (
                _run_sweep(edges, state.rows, total_weight, move_percent),
                state,
            )
            has_improved = (
                state.figures["modularity"] > previous_state.figures["modularity"]
            )
            move_percent = (
                min(move_percent + 10, MOVING_PERCENT)
                if has_improved
                else -(-move_percent // 2)
            )
            previous_state.discard()
    raise NotConvergedError(
        f"communities were still improving after {MAX_SWEEPS} sweeps"
    )


def build_modularity_hierarchy(
    links: DataFrame, tolerance: float = TOLERANCE
) -> Hierarchy:
    """Build a community hierarchy from distinct, symmetric (src, dst) rows."""
    base_level = level = _materialize_base_level(links)
    members = _get_node_volumes(base_level).selectExpr("*", "node AS community")
    level_names = []
    while True:
        singletons = _get_node_volumes(level).selectExpr("*", "node AS community")
        assignment, modularity = _move_nodes(level, singletons, tolerance)
        if level_names and modularity - level.figures["modularity"] <= tolerance / 10:
            break
        level_names.append(f"level_{len(level_names) + 1}")
        members = skew_join(
            members, assignment.toDF("community", level_names[-1]), "community"
        )
        members = members.withColumn("community", col(level_names[-1]))
        level = _contract_level(level, assignment)

    members = materialize(members)
    refined = _move_nodes(base_level, members, tolerance)[0].toDF(
        "node", level_names[-1]
    )
    return Hierarchy(
        members.select("node", *level_names[:-1]).join(refined, "node"), level_names
    )


def compute_modularity_by_level(links: DataFrame, assignment: DataFrame) -> DataFrame:
    """Compute the modularity of each level in materialized (level, node, community) rows.

    `links` holds symmetric (src, dst) rows. Returns (level, modularity).
    """
    paths = assignment.groupBy("node").agg(
        expr("map_from_entries(collect_list(struct(level, community))) AS path")
    )
    # Join each link once, then expand it to all levels and both directions.
    both_directions = "stack(2, near, other, true, other, near, src < dst)"
    endpoints = (
        with_both_ends(links.filter("src <= dst"), paths)
        .selectExpr("*", "explode(src_path) AS (level, near)")
        .withColumn("other", expr("try_element_at(dst_path, level)"))
        .filter("other IS NOT NULL")
        .selectExpr("level", f"{both_directions} AS (community, far, counts)")
        .filter("counts")
    )
    community_totals = endpoints.groupBy("level", "community").agg(
        expr("count(1) AS mass"), expr("count_if(far = community) AS inside")
    )
    return community_totals.groupBy("level").agg(
        expr(
            "sum(inside) / sum(mass) - sum(pow(mass, 2)) / pow(sum(mass), 2) AS modularity"
        )
    )
