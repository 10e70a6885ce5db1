"""Jobs for community detection and for partitioning the giant component for visualization."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators.citations import build_citation_network
from citeweave.operators.components import giant_component
from citeweave.operators.joins import with_both_ends, join_on_endpoint
from citeweave.operators.modularity import (
    compute_modularity_by_level,
    build_modularity_hierarchy,
)
from citeweave.operators.partitioning import partition_graph
from citeweave.operators.propagation import propagate_labels
from citeweave.sinks.documents import Layout
from citeweave.sinks.member_lists import write_member_lists
from citeweave.sinks.reports import write_report
from citeweave.sinks.viewers import write_json_pair
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import materialize, output_folder


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the citation graph with five iterations of label propagation.

    Returns (paper_id, community_id, size) for every paper.
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    return network.with_ids(
        propagate_labels(network), paper_id="node", community_id="label"
    )


def export_community_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_size: int = 50,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Export a summary graph with one node per community of at least `min_size` papers.

    Unlike connected components, communities cite each other, so this graph has edges. Writes
    `communities_vertices.json`, `communities_edges.json` and `communities_members.json`. Returns
    (source, target, n_citations, source_size, target_size), including intra-community citations.
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    filtered_labels = propagate_labels(network).filter(f"size >= {min_size}")
    members = materialize(
        network.with_ids(filtered_labels, community="label").join(
            network.papers, "node"
        )
    )
    member_edges = with_both_ends(
        network.links.directed(), members.select("node", "community", "size")
    )
    community_edges = materialize(
        member_edges.groupBy("src_community", "dst_community", "src_size", "dst_size")
        .count()
        .selectExpr(
            "src_community AS source",
            "dst_community AS target",
            "count AS n_citations",
            "src_size AS source_size",
            "dst_size AS target_size",
        )
    )
    prefix = f"{output_folder(spark, output, 'communities')}/communities"
    nodes = members.selectExpr("community AS id", "size").distinct()
    edges = community_edges.filter("source != target").select(
        "source", "target", "n_citations"
    )
    write_json_pair(prefix, nodes, edges, layout)
    write_member_lists(
        f"{prefix}_members.json",
        members.select("community", "paper_id"),
        "communityId",
        layout,
    )
    return community_edges


def modularity_communities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect hierarchical communities by modularity, from finest (level 1) to coarsest.

    Each community is identified by its minimum paper id and is nested in one community at the next
    level. Writes each level's modularity to `report.json`. Returns (paper_id, level, community_id,
    size).
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    assignment = materialize(
        build_modularity_hierarchy(network.links.symmetric()).assignment(network.nodes)
    )
    scores = compute_modularity_by_level(
        network.links.symmetric(), assignment
    ).collect()
    write_report(
        spark,
        f"{output_folder(spark, output, 'modularity')}/report.json",
        levels=[row.asDict() for row in sorted(scores)],
    )
    return network.with_ids(
        assignment, paper_id="node", community_id="community"
    ).select("paper_id", "level", "community_id", "size")


def split_giant_component(
    spark: SparkSession, data_dir: str, output: str | None = None, max_size: int = 1000
) -> DataFrame:
    """Split the giant component into balanced partitions small enough for a viewer to render.

    Writes the number of cross-partition citations (the edge cut) to `report.json`. Returns
    (paper_id, piece).
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    component_nodes = materialize(giant_component(network))
    assignment = partition_graph(
        join_on_endpoint(
            network.links.symmetric(), component_nodes, "src", "left_semi"
        ),
        component_nodes,
        max_size,
    )
    edge_cut_stats = with_both_ends(network.links.directed(), assignment).selectExpr(
        "count(1) AS n_citations", "count_if(src_piece != dst_piece) AS n_cut_citations"
    )
    write_report(
        spark,
        f"{output_folder(spark, output, 'pieces')}/report.json",
        **edge_cut_stats.first().asDict(),
    )
    return network.with_ids(assignment, paper_id="node")
