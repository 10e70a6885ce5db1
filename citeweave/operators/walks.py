"""PageRank and random walk scores on the citation graph."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from citeweave.errors import NotConvergedError
from citeweave.operators.adjacency import (
    STEPS_PER_SNAPSHOT,
    Adjacency,
    adjacency,
    advance,
    neighbourhoods,
    with_loops,
)
from citeweave.operators.citations import CitationNetwork, out_degrees
from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import write_snapshot

DAMPING = 0.85


def _propagate_residuals(
    edges: Adjacency, state: DataFrame, min_residual: float
) -> DataFrame:
    """Advance (node, total, gain) by a few steps, accumulating residuals below `min_residual`.

    Inactive nodes are unioned back only in the last step, so late steps touch little of the graph.
    """
    is_active = f"gain >= {min_residual}D"
    rows = state.filter(is_active)
    for steps_left in reversed(range(STEPS_PER_SNAPSHOT)):
        messages = (
            edges.follow(rows)
            .filter(f"src = dst OR {is_active}")
            .selectExpr(
                "dst AS node",
                "if(src = dst, total, gain * share) AS total",
                f"if(src = dst, if({is_active}, 0, gain), gain * share) AS gain",
            )
        )
        if not steps_left:
            messages = messages.union(state.filter(f"NOT {is_active}"))
        rows = messages.groupBy("node").agg(
            expr("sum(total) AS total"), expr("sum(gain) AS gain")
        )
    return rows


def pagerank(
    network: CitationNetwork, tolerance: float = 0.009, max_steps: int = 500
) -> DataFrame:
    """Compute PageRank scores that sum to 1, each with a relative error within `tolerance`.

    Dangling nodes (papers that cite nothing) distribute their score uniformly, which only scales
    the solution. It is thus proportional to the sum over k of (damping x citations)^k applied to a
    vector of ones, and each step propagates a node's residual (`gain`). Once no residual exceeds
    the tolerance, later terms add less than that fraction to any total. Returns (node, score).
    """
    citations = network.links.directed()
    weights = citations.groupBy("src").agg(expr(f"{DAMPING}D / count(1) AS share"))
    weighted_edges = with_loops(skew_join(citations, weights, "src"), network.nodes)
    metrics = {"largest_gain": "coalesce(max(gain), 0)", "mass": "sum(total)"}
    state = write_snapshot(
        network.nodes.selectExpr("node", "1D AS total", "1D AS gain"), **metrics
    )

    with adjacency(weighted_edges, network.links.count + network.n_papers) as edges:
        for _ in range(0, max_steps, STEPS_PER_SNAPSHOT):
            previous = state
            state = write_snapshot(
                _propagate_residuals(edges, previous.rows, tolerance / 4), **metrics
            )
            previous.discard()
            if state.figures["largest_gain"] <= tolerance:
                score = col("total") / lit(state.figures["mass"])
                return state.rows.select("node", score.alias("score"))
    raise NotConvergedError(f"PageRank was still changing after {max_steps} steps")


def _walk_one_step(edges: Adjacency, state: DataFrame) -> DataFrame:
    """Distribute each node's `gain` to its neighbours and add the incoming sum to `score`."""
    self_loop_aggs = [
        expr(f"max({column}) FILTER (WHERE src = dst) AS {column}")
        for column in ("score", "degree", "is_start")
    ]
    return (
        edges.follow(
            state.selectExpr("*", f"{DAMPING}D * gain / greatest(degree, 1) AS share")
        )
        .groupBy(expr("dst AS node"))
        .agg(
            expr("sum(share) FILTER (WHERE src != dst OR degree = 0) AS gain"),
            *self_loop_aggs,
        )
        .withColumn("score", expr("coalesce(score + gain, score, gain)"))
    )


def compute_random_walk_scores(
    network: CitationNetwork, start_nodes: DataFrame, n_steps: int = 10
) -> DataFrame:
    """Score the nodes within `n_steps` hops of the distinct nodes in `start_nodes`.

    A walk begins at a random start node and moves to a random neighbour, or stays if there is none.
    The score sums (1 - damping) x damping^k times the probability of being at the node after k
    steps. Returns (node, score, is_start).
    """
    neighbours = network.links.symmetric()
    start_flags = start_nodes.selectExpr("node", "true AS is_start")
    flagged_nodes = out_degrees(network.nodes, neighbours).join(
        start_flags, "node", "left"
    )
    nodes = write_snapshot(flagged_nodes, n_starts="greatest(count(is_start), 1)")
    # Nodes that are not yet reachable have null scores, which sums ignore.
    initial_score = when(col("is_start"), (1 - DAMPING) / nodes.figures["n_starts"])
    state = write_snapshot(
        nodes.rows.withColumns({"score": initial_score, "gain": initial_score})
    )

    with neighbourhoods(network) as edges:
        state = advance(state, partial(_walk_one_step, edges), n_steps)
    reached = state.rows.filter("score IS NOT NULL")
    return reached.selectExpr("node", "score", "is_start IS NOT NULL AS is_start")
