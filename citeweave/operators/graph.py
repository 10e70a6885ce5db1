"""The citation graph for visualization, with hashed vertex ids and one edge per reference.

Duplicate references and self-citations are kept as edges, and papers whose id hashes collide share
a vertex. For analyses of distinct papers and citations, see `citeweave.operators.citations`.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from citeweave.errors import DanglingEdgeError
from citeweave.functions.aggregates import min_row
from citeweave.functions.ids import IdFunction, vertex_id
from citeweave.operators.citations import paper_ids
from citeweave.operators.joins import skew_join, restrict_edges, with_both_ends
from citeweave.storage.scratch import materialize

# Edge `relationship` values, for edges between papers and between groups of papers respectively.
CITES = "cites"
INTER_COMPONENT = "inter-component"


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: vertices (vid, ...) and edges (src, dst, relationship).

    `records` optionally holds the vertex rows before deduplication. A subgraph filters these
    first, so that titles are aggregated only for the vertices it keeps.
    """

    vertices: DataFrame
    edges: DataFrame
    has_stored_edges: bool = False
    records: DataFrame | None = None

    def with_stored_edges(self) -> "Graph":
        """Return the graph with its edges materialized, for callers that read them repeatedly."""
        if self.has_stored_edges:
            return self
        return replace(self, edges=materialize(self.edges), has_stored_edges=True)

    def elements(self) -> DataFrame:
        """Return the vertices and edges as one DataFrame, distinguished by a `kind` column."""
        return union_with_kind(vertex=self.vertices, edge=self.edges)


def union_with_kind(**dfs_by_kind: DataFrame) -> DataFrame:
    """Union two DataFrames, adding each keyword as `kind` and filling missing columns with null."""
    first, second = (
        df.selectExpr(f"'{kind}' AS kind", "*") for kind, df in dfs_by_kind.items()
    )
    return first.unionByName(second, allowMissingColumns=True)


def paper_vertices(papers: DataFrame, vid: IdFunction = vertex_id) -> DataFrame:
    """Return (vid, paper_id, title, year) for every record with an id, including duplicates."""
    valid_papers = papers.filter("id IS NOT NULL")
    return valid_papers.select(
        vid("id").alias("vid"), expr("id AS paper_id"), "title", "year"
    )


def deduplicate_vertices(records: DataFrame) -> DataFrame:
    """Deduplicate `paper_vertices` rows by vid, keeping the smallest (paper_id, title, year)."""
    deduplicated = records.groupBy("vid").agg(
        min_row("paper_id", "title", "year").alias("kept")
    )
    return deduplicated.select("vid", "kept.paper_id", "kept.title", "kept.year")


def _explode_references(papers: DataFrame, vid: IdFunction) -> DataFrame:
    citing_papers = papers.filter("id IS NOT NULL").select(
        vid("id").alias("src"), "refs"
    )
    return citing_papers.selectExpr("src", "explode(refs) AS ref").filter(
        "ref IS NOT NULL"
    )


def reference_edges(papers: DataFrame, vid: IdFunction = vertex_id) -> DataFrame:
    """Return an edge for every reference, whether or not the cited paper has a record."""
    return _explode_references(papers, vid).select(
        "src", vid("ref").alias("dst"), lit(CITES).alias("relationship")
    )


def known_ids(papers: DataFrame, vid: IdFunction = vertex_id) -> DataFrame:
    """Return (paper_id, vid) for each distinct id."""
    return paper_ids(papers).withColumn("vid", vid("paper_id"))


def citation_edges(
    papers: DataFrame, vid: IdFunction = vertex_id, ids: DataFrame | None = None
) -> DataFrame:
    """Return an edge for every reference that exactly matches a record's id.

    Pass a materialized `known_ids` result as `ids` to avoid recomputing it.
    """
    id_lookup = (known_ids(papers, vid) if ids is None else ids).toDF("ref", "dst")
    # Spark's size estimates ignore `explode`, so in an inner join it may broadcast all references.
    # A left join prevents this, provided no filter lets the optimizer rewrite it as an inner join.
    return skew_join(
        _explode_references(papers, vid), id_lookup, "ref", "left"
    ).selectExpr(
        "src",
        "explode(if(dst IS NULL, NULL, array(dst))) AS dst",
        f"'{CITES}' AS relationship",
    )


def build_closed_graph(papers: DataFrame, vid: IdFunction = vertex_id) -> Graph:
    """Build the graph of the given papers and the references among them."""
    records = paper_vertices(papers, vid)
    return Graph(
        deduplicate_vertices(records), citation_edges(papers, vid), records=records
    )


def build_open_graph(papers: DataFrame, vid: IdFunction = vertex_id) -> Graph:
    """Build the graph of all references. Cited papers without a record get null attributes."""
    edges = materialize(reference_edges(papers, vid))
    cited_vids = edges.selectExpr("dst AS vid")
    records = paper_vertices(papers, vid).unionByName(
        cited_vids, allowMissingColumns=True
    )
    return Graph(deduplicate_vertices(records), edges, has_stored_edges=True)


def graph_from_edges(edges: DataFrame, **attributes: Column) -> Graph:
    """Build a graph whose vertices are the edge endpoints, each with the given attributes."""
    return Graph(
        edges.selectExpr("explode(array(src, dst)) AS vid")
        .distinct()
        .withColumns(attributes),
        edges,
    )


def induced_subgraph(graph: Graph, ids: DataFrame) -> Graph:
    """Return the subgraph induced by a single-column DataFrame of vids."""
    if graph.records is None:
        vertices = graph.vertices.join(ids.toDF("vid"), "vid", "left_semi")
    else:
        vertices = deduplicate_vertices(
            skew_join(graph.records, ids.toDF("vid"), "vid", "left_semi")
        )
    return Graph(vertices, restrict_edges(graph.edges, ids))


def degrees(edges: DataFrame) -> DataFrame:
    """Compute the degrees of all non-isolated vertices. A self-loop counts twice.

    Returns (vid, in_degree, out_degree, degree).
    """
    endpoints = edges.selectExpr("posexplode(array(src, dst)) AS (is_target, vid)")
    return endpoints.groupBy("vid").agg(
        expr("sum(is_target) AS in_degree"),
        expr("count(1) - sum(is_target) AS out_degree"),
        expr("count(1) AS degree"),
    )


def all_degrees(graph: Graph) -> DataFrame:
    """Return (vid, degree) for every vertex, with 0 for isolated vertices."""
    endpoints = graph.edges.selectExpr("explode(array(src, dst)) AS vid", "1 AS n_ends")
    contributions = endpoints.union(graph.vertices.selectExpr("vid", "0"))
    return contributions.groupBy("vid").agg(expr("sum(n_ends) AS degree"))


def vertices_with_min_degree(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the vids in `edges` with a degree of at least `min_degree`."""
    return degrees(edges).filter(col("degree") >= min_degree).select("vid")


def filter_by_degree(graph: Graph, min_degree: int) -> Graph:
    """Keep the vertices whose degree in the unfiltered graph is at least `min_degree`.

    Degrees are computed only once, so a retained vertex may end up without edges. A threshold of 0
    also keeps isolated vertices.
    """
    if min_degree <= 0:
        return graph
    graph = graph.with_stored_edges()
    return induced_subgraph(
        graph, materialize(vertices_with_min_degree(graph.edges, min_degree))
    )


def degree_histogram(graph: Graph) -> DataFrame:
    """Count vertices by degree, and edges by the minimum degree of their endpoints.

    A degree filter keeps exactly the vertices and edges counted at or above its threshold. Returns
    (degree, n_at, n_edges_at).
    """
    graph = graph.with_stored_edges()
    vertex_degrees = materialize(all_degrees(graph))
    edges = with_both_ends(graph.edges, vertex_degrees).selectExpr(
        "least(src_degree, dst_degree) AS degree", "1 AS is_edge"
    )
    return (
        edges.union(vertex_degrees.selectExpr("degree", "0"))
        .groupBy("degree")
        .agg(
            expr("count(1) - sum(is_edge) AS n_at"), expr("sum(is_edge) AS n_edges_at")
        )
    )


def count_graph(graph: Graph) -> DataFrame:
    """Return a single row of (n_vertices, n_edges)."""
    elements = graph.vertices.selectExpr("false AS is_edge").union(
        graph.edges.selectExpr("true")
    )
    return elements.selectExpr(
        "count_if(NOT is_edge) AS n_vertices", "count_if(is_edge) AS n_edges"
    )


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges, with their occurrence counts in `n_edges`."""
    return edges.groupBy("src", "dst", "relationship").agg(expr("count(1) AS n_edges"))


def join_edge_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Join both endpoints to a (vertex, group) DataFrame, dropping edges if either is unmatched.

    Returns (src, dst, src_group, dst_group).
    """
    return with_both_ends(edges, groups.toDF("vertex", "group")).select(
        "src", "dst", "src_group", "dst_group"
    )


def contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the inter-group edges, including duplicates, with the groups as their endpoints."""
    inter_group_edges = join_edge_groups(edges, groups).filter("src_group != dst_group")
    return inter_group_edges.selectExpr(
        "src_group AS src", "dst_group AS dst", f"'{INTER_COMPONENT}' AS relationship"
    )


def validate_edge_endpoints(graph: Graph) -> None:
    """Raise `DanglingEdgeError` if any edge endpoint is missing from the vertices."""
    n_missing = (
        graph_from_edges(graph.edges)
        .vertices.join(graph.vertices, "vid", "left_anti")
        .count()
    )
    if n_missing:
        raise DanglingEdgeError(f"{n_missing} edge ends are not vertices")
