"""Cohesion measures for the citation network: triangle counts and k-cores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.errors import NotConvergedError
from citeweave.operators.adjacency import adjacency, advance
from citeweave.operators.citations import CitationNetwork, out_degrees
from citeweave.operators.joins import with_both_ends, join_on_endpoint
from citeweave.storage.scratch import materialize, write_snapshot


def count_triangles(network: CitationNetwork) -> DataFrame:
    """Return (node, degree, n_triangles) for every node.

    Each edge is oriented towards its higher-degree endpoint. This bounds out-degrees by the square
    root of twice the edge count, so adjacency lists stay short even for hubs, and each triangle is
    found exactly once.
    """
    degrees = materialize(out_degrees(network.nodes, network.links.symmetric()))
    edges = with_both_ends(
        network.links.pairs.selectExpr("low AS src", "high AS dst"), degrees
    )
    oriented_edges = edges.selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS node",
        "if(src_degree <= dst_degree, dst, src) AS above",
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("node").agg(expr("collect_list(above) AS above"))
    )

    candidate_edges = adjacency_lists.filter("size(above) > 1").selectExpr(
        "node AS src", "above AS src_above", "explode(above) AS dst"
    )
    triangles = join_on_endpoint(candidate_edges, adjacency_lists, "dst").selectExpr(
        "src", "dst", "explode(array_intersect(src_above, dst_above)) AS apex"
    )
    triangle_counts = (
        triangles.selectExpr("explode(array(src, dst, apex)) AS node")
        .groupBy("node")
        .count()
    )
    return degrees.join(triangle_counts, "node", "left").selectExpr(
        "node", "degree", "coalesce(count, 0) AS n_triangles"
    )


def find_k_core(
    network: CitationNetwork, k: int, max_passes: int = 10_000
) -> DataFrame:
    """Find the k-core: the largest subgraph in which every node has at least `k` neighbours.

    Nodes with degree below `k` are removed iteratively until no such node remains. Each pass
    traverses only the edges of the nodes it removes. Returns (node, degree, core_degree).
    """
    neighbours = network.links.symmetric()
    metrics = {"n_weak": f"count(if(core_degree < {k}, 1, NULL))"}
    degrees = neighbours.groupBy("src").count()
    state = write_snapshot(
        degrees.selectExpr("src AS node", "count AS degree", "count AS core_degree"),
        **metrics,
    )

    with adjacency(neighbours, 2 * network.links.count) as edges:

        def prune_nodes(nodes: DataFrame) -> DataFrame:
            decrements = edges.follow(nodes.filter(f"core_degree < {k}")).selectExpr(
                "dst", "NULL", "-1"
            )
            updated = (
                nodes.filter(f"core_degree >= {k}")
                .union(decrements)
                .groupBy("node")
                .agg(
                    expr("max(degree) AS degree"),
                    expr("sum(core_degree) AS core_degree"),
                )
            )
            return updated.filter("degree IS NOT NULL")

        for _ in range(max_passes):
            state = advance(state, prune_nodes, 1, **metrics)
            if not state.figures["n_weak"]:
                return state.rows
    raise NotConvergedError(f"the core was still shrinking after {max_passes} passes")
