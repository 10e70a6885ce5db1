"""Jobs that compute and analyze the connected components of the stored collection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit, posexplode

from citeweave.functions.ids import IdFunction, vertex_id
from citeweave.operators.citations import paper_years, references
from citeweave.operators.components import (
    Components,
    graph_components,
    non_isolated_members,
)
from citeweave.operators.graph import (
    Graph,
    build_closed_graph,
    degrees,
    filter_by_degree,
)
from citeweave.operators.growth import LABELS, update_component_labels
from citeweave.operators.joins import with_both_ends, join_on_endpoint
from citeweave.operators.ranking import (
    number_rows,
    top_k_rows,
    add_reverse_cumulative_sums,
)
from citeweave.plans.exports import MIN_COMPONENT_SIZE, N_REPORTED
from citeweave.sources.deliveries import read_delivery
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import materialize, output_folder, write_snapshot
from citeweave.storage.tables import TableSet

CUTOFF_YEARS = (1980, 1990, 2000, 2010, 2020)


def _components(spark: SparkSession, data_dir: str, vid: IdFunction) -> Components:
    return graph_components(
        build_closed_graph(read_table(spark, data_dir, "papers"), vid)
    )


def connected_components(
    spark: SparkSession, data_dir: str, vid: IdFunction = vertex_id
) -> DataFrame:
    """Label every vertex with its connected component, ignoring edge direction.

    Returns (vid, component_id, size), where `component_id` is the component's minimum vid.
    """
    return _components(spark, data_dir, vid).labels()


def largest_components(
    spark: SparkSession,
    data_dir: str,
    min_size: int = MIN_COMPONENT_SIZE,
    vid: IdFunction = vertex_id,
) -> DataFrame:
    """Rank the ten largest components and report each one's share of all vertices.

    Returns (place, component_id, size, share, n_large), where `n_large` counts all components with
    at least `min_size` vertices.
    """
    components = _components(spark, data_dir, vid)
    sizes = write_snapshot(
        components.sizes(), n_large=f"count(if(size >= {min_size}, 1, NULL))"
    )
    return top_k_rows(
        sizes.rows, [desc("size"), "component_id"], N_REPORTED
    ).selectExpr(
        "place",
        "component_id",
        "size",
        f"size / {components.n_vertices} AS share",
        f"{sizes.figures['n_large']}L AS n_large",
    )


def large_component_subgraph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_size: int = MIN_COMPONENT_SIZE,
    vid: IdFunction = vertex_id,
) -> DataFrame:
    """Drop isolated papers and small components, and write the remaining `vertices` and `edges`.

    Returns (vid, component_id, degree, paper_id) for the remaining vertices.
    """
    graph = build_closed_graph(
        read_table(spark, data_dir, "papers"), vid
    ).with_stored_edges()
    members = non_isolated_members(graph, graph_components(graph), min_size)
    tables = TableSet(spark, output_folder(spark, output, "subgraph"))
    with tables.transaction():
        vertices = tables.replace("vertices", members.join(graph.vertices, "vid"))
        # Both endpoints of an edge are in the same component, so a semi join on `src` is enough.
        tables.replace(
            "edges",
            join_on_endpoint(graph.edges, vertices.select("vid"), "src", "left_semi"),
        )
    return vertices.select("vid", "component_id", "degree", "paper_id")


def component_size_distribution(
    spark: SparkSession, data_dir: str, vid: IdFunction = vertex_id
) -> DataFrame:
    """Compute a histogram of component sizes, with the counts retained at each minimum size.

    Returns (size, n_components, n_components_kept, n_vertices_kept).
    """
    sizes = _components(spark, data_dir, vid).sizes()
    histogram = sizes.groupBy("size").agg(expr("count(1) AS n_components"))
    return add_reverse_cumulative_sums(
        histogram,
        "size",
        n_components_kept="n_components",
        n_vertices_kept="size * n_components",
    )


def component_profiles(
    spark: SparkSession, data_dir: str, vid: IdFunction = vertex_id
) -> DataFrame:
    """Compute summary statistics for each component with at least two vertices.

    Returns each component's vertex and edge counts, its first and last publication year, and the
    id, title and degree of its highest-degree paper.
    """
    graph = build_closed_graph(
        read_table(spark, data_dir, "papers"), vid
    ).with_stored_edges()
    members = graph.vertices.join(degrees(graph.edges), "vid").join(
        graph_components(graph).members, "vid"
    )
    hub_expr = "struct(paper_id AS hub_id, title AS hub_title, degree AS hub_degree)"
    profiles = members.groupBy("cluster").agg(
        expr("min(vid) AS component_id"),
        expr("count(1) AS n_vertices"),
        expr("sum(out_degree) AS n_edges"),
        expr("min(year) AS first_year"),
        expr("max(year) AS last_year"),
        expr(f"min_by({hub_expr}, struct(-degree, vid)) AS hub"),
    )
    return profiles.filter("n_vertices > 1").select("*", "hub.*").drop("cluster", "hub")


def filtered_graph_components(
    spark: SparkSession, data_dir: str, min_degree: int = 5, vid: IdFunction = vertex_id
) -> DataFrame:
    """Compute the connected components of the degree-filtered graph that a viewer would display.

    Returns (vid, component_id, size) for every remaining vertex, including any left isolated.
    """
    graph = filter_by_degree(
        build_closed_graph(read_table(spark, data_dir, "papers"), vid), min_degree
    )
    return graph_components(graph).labels()


def _build_layered_graph(papers: DataFrame, cutoffs: Sequence[int]) -> Graph:
    """Build the disjoint union of the graphs up to each cutoff year, with one layer per cutoff.

    A vertex's `layer` is the index of its cutoff, and equals its vid modulo the number of cutoffs.
    """
    papers_in_range = paper_years(papers).filter(f"year <= {max(cutoffs)}")
    nodes = number_rows(papers_in_range, [], "node").rows
    citations = with_both_ends(references(papers), nodes).selectExpr(
        "src_node", "dst_node", "greatest(src_year, dst_year) AS year"
    )

    def explode_into_layers(df: DataFrame, **id_cols: str) -> DataFrame:
        layered = df.select("*", _explode_cutoffs(cutoffs)).filter(
            "year <= cutoff_year"
        )
        vid_exprs = [
            f"{node_col} * {len(cutoffs)} + layer AS {alias}"
            for alias, node_col in id_cols.items()
        ]
        return layered.selectExpr(*vid_exprs, "layer")

    edges = explode_into_layers(
        materialize(citations.distinct()), src="src_node", dst="dst_node"
    )
    return Graph(explode_into_layers(nodes, vid="node"), edges)


def _explode_cutoffs(cutoffs: Sequence[int]) -> Column:
    return posexplode(lit(list(cutoffs)).cast("array<bigint>")).alias(
        "layer", "cutoff_year"
    )


def component_growth(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = CUTOFF_YEARS
) -> DataFrame:
    """Track the growth of the giant component using the graph as of each cutoff year.

    The graphs are combined as disjoint layers, so one connected components run covers all cutoffs.
    Returns (cutoff_year, n_papers, n_citations, n_components, largest_size).
    """
    graph = _build_layered_graph(read_table(spark, data_dir, "papers"), cutoffs)
    component_stats = (
        graph_components(graph)
        .sizes()
        .groupBy(expr(f"component_id % {len(cutoffs)} AS layer"))
        .agg(
            expr("sum(size) AS n_papers"),
            expr("count(1) AS n_components"),
            expr("max(size) AS largest_size"),
        )
    )
    citation_counts = graph.edges.groupBy("layer").agg(expr("count(1) AS n_citations"))
    return (
        spark.range(1)
        .select(_explode_cutoffs(cutoffs))
        .join(component_stats, "layer", "left")
        .join(citation_counts, "layer", "left")
        .select(
            "cutoff_year", "n_papers", "n_citations", "n_components", "largest_size"
        )
        .fillna(0)
    )


def update_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the component labels in `output` from a delivery and report merges.

    Labels are initialized from `papers`; after that only new edges are processed. Returns
    (paper_id, component_id, old_component_id), where `old_component_id` is null for new papers.
    """
    tables = TableSet(spark, output_folder(spark, output, "labels"))
    if LABELS.name not in tables:
        with tables.transaction():
            update_component_labels(tables, read_table(spark, data_dir, "papers"))
            tables.replace("first_labels", LABELS.added_rows(tables))
    delivery = read_delivery(read_table(spark, data_dir, "dump_files"), ["id", "refs"])
    with tables.transaction():
        update_component_labels(tables, delivery.records)
    initial_labels = tables.read("first_labels").toDF("paper_id", "old_component_id")
    return LABELS.read(tables).join(initial_labels, "paper_id", "left")
