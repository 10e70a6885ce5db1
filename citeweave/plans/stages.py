"""Individual stages of the graph jobs, exposed as DataFrames for debugging and downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count_distinct, expr

from citeweave.functions.codecs import to_delimited_record, to_json_record
from citeweave.functions.ids import wide_vertex_id
from citeweave.functions.text import sanitize_title
from citeweave.operators import components, graph, joins
from citeweave.schema import ALL_FIELDS, ANALYST_FIELDS, GRAPH_FIELDS
from citeweave.sinks import viewers
from citeweave.sources.deliveries import read_paper_records
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import materialize

MIN_DEGREE = 3
MIN_SIZE = 5


def _read_papers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "papers")


def _load_closed_graph(spark: SparkSession, data_dir: str) -> graph.Graph:
    return graph.build_closed_graph(_read_papers_table(spark, data_dir))


def _components(spark: SparkSession, data_dir: str) -> components.Components:
    return components.graph_components(_load_closed_graph(spark, data_dir))


def read_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read paper records with all fields from the valid files in a delivery."""
    return read_paper_records(read_table(spark, data_dir, "dump_files"), ALL_FIELDS)


def core_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four columns needed to build a graph."""
    return _read_papers_table(spark, data_dir).select(*GRAPH_FIELDS)


def wide_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fourteen columns used by analysts."""
    return _read_papers_table(spark, data_dir).select(*ANALYST_FIELDS)


def preview(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Return the first `n_rows` records, sorted by id, title and year for deterministic output."""
    sort_cols = ["id", "title", "year"]
    return (
        _read_papers_table(spark, data_dir)
        .select(*sort_cols)
        .orderBy(*map(asc_nulls_last, sort_cols))
        .limit(n_rows)
    )


def paper_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records, including duplicates and those with null ids."""
    return _read_papers_table(spark, data_dir).selectExpr("count(1) AS n_papers")


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct paper ids and their distinct 32-bit and 64-bit vertex ids."""
    return graph.known_ids(_read_papers_table(spark, data_dir)).agg(
        expr("count(1) AS n_ids"),
        expr("count(DISTINCT vid) AS n_vids"),
        count_distinct(wide_vertex_id("paper_id")).alias("n_wide_vids"),
    )


def vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct paper id to its vertex id, to trace exported nodes back to papers."""
    return graph.known_ids(_read_papers_table(spark, data_dir))


def paper_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex row per record with a non-null id, before deduplication."""
    return graph.paper_vertices(_read_papers_table(spark, data_dir))


def reference_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per reference, whether or not the cited paper is in the dataset."""
    return graph.reference_edges(_read_papers_table(spark, data_dir))


def citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per reference to a paper in the dataset."""
    return graph.citation_edges(_read_papers_table(spark, data_dir))


def closed_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's vertices and edges, restricted to papers in the dataset."""
    return _load_closed_graph(spark, data_dir).elements()


def open_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's vertices and edges, including cited papers missing from the dataset."""
    return graph.build_open_graph(_read_papers_table(spark, data_dir)).elements()


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edges of the closed graph."""
    return graph.count_graph(_load_closed_graph(spark, data_dir))


def min_degree_vertices(
    spark: SparkSession, data_dir: str, min_degree: int = MIN_DEGREE
) -> DataFrame:
    """Return the vertices that pass the degree filter."""
    return graph.vertices_with_min_degree(
        _load_closed_graph(spark, data_dir).edges, min_degree
    )


def whole_graph(
    spark: SparkSession, data_dir: str, min_degree: int = MIN_DEGREE
) -> DataFrame:
    """Return the vertices and edges that remain after the degree filter."""
    return graph.filter_by_degree(
        _load_closed_graph(spark, data_dir), min_degree
    ).elements()


def labelled_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices with a non-null title."""
    return viewers.filter_titled_vertices(_load_closed_graph(spark, data_dir).vertices)


def restrict_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose endpoints both have a title, so a viewer can render them."""
    titled_vids = materialize(labelled_vertices(spark, data_dir).select("vid"))
    return joins.restrict_edges(_load_closed_graph(spark, data_dir).edges, titled_vids)


def induced_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph induced by the titled vertices, with no dangling edges."""
    titled_vids = materialize(labelled_vertices(spark, data_dir).select("vid"))
    return graph.induced_subgraph(
        _load_closed_graph(spark, data_dir), titled_vids
    ).elements()


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices in each connected component."""
    return _components(spark, data_dir).sizes()


def top_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` largest components."""
    return _components(spark, data_dir).largest(k)


def large_components(
    spark: SparkSession, data_dir: str, min_size: int = MIN_SIZE
) -> DataFrame:
    """Return the components with at least `min_size` vertices."""
    return _components(spark, data_dir).sizes(min_size)


def large_component_count(
    spark: SparkSession, data_dir: str, min_size: int = MIN_SIZE
) -> DataFrame:
    """Count the components with at least `min_size` vertices."""
    return large_components(spark, data_dir, min_size).selectExpr(
        "count(1) AS n_components"
    )


def component_graph(
    spark: SparkSession, data_dir: str, min_size: int = MIN_SIZE
) -> DataFrame:
    """Build a graph with one vertex per component that passes the size filter."""
    return components.build_component_graph(
        _components(spark, data_dir), min_size
    ).elements()


def papers_with_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-null id, each labelled with its component id."""
    labelled_papers = components.label_records(
        paper_vertices(spark, data_dir), _components(spark, data_dir)
    )
    return labelled_papers.select("component_id", "paper_id", "title", "year")


def component_members(
    spark: SparkSession, data_dir: str, min_size: int = MIN_SIZE
) -> DataFrame:
    """Return the non-isolated vertices of the components that pass the size filter."""
    materialized_graph = _load_closed_graph(spark, data_dir).with_stored_edges()
    return components.non_isolated_members(
        materialized_graph, components.graph_components(materialized_graph), min_size
    )


def component_papers(
    spark: SparkSession, data_dir: str, min_size: int = MIN_SIZE
) -> DataFrame:
    """List sorted paper ids for each component that passes the size filter, in pages of 1,000."""
    members = components.label_records(
        vertex_ids(spark, data_dir), _components(spark, data_dir), min_size
    )
    return components.paginate_members(members.select("component_id", "paper_id"))


def edge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the component ids of its endpoints, which are always equal."""
    materialized_graph = _load_closed_graph(spark, data_dir).with_stored_edges()
    return graph.join_edge_groups(
        materialized_graph.edges,
        components.graph_components(materialized_graph).labels().drop("size"),
    )


def contract_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace edge endpoints with their years, keeping only edges between different years."""
    citation_graph = _load_closed_graph(spark, data_dir)
    return graph.contract_edges(
        citation_graph.edges, materialize(citation_graph.vertices.select("vid", "year"))
    )


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a graph from the year-to-year edges returned by `contract_edges`."""
    return graph.graph_from_edges(
        materialize(contract_edges(spark, data_dir))
    ).elements()


def sanitize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's title with the sanitized label used in delimited exports."""
    return _read_papers_table(spark, data_dir).select(
        "id", "title", sanitize_title("title").alias("label")
    )


def edge_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges with sanitized titles as endpoints, as written to delimited exports."""
    citation_graph = _load_closed_graph(spark, data_dir)
    return viewers.label_edge_endpoints(
        citation_graph.edges,
        materialize(viewers.get_vertex_labels(citation_graph.vertices)),
    )


def number_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the sequential edge ids (`e0`, `e1`, ...) used in exports with node positions."""
    return viewers.assign_edge_ids(
        _load_closed_graph(spark, data_dir).with_stored_edges().edges, by_ends=True
    )


def random_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the vertices to export nodes with pseudo-random layout positions."""
    return viewers.assign_node_positions(_load_closed_graph(spark, data_dir).vertices)


def style_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titled vertices with the label, color and size columns for a metadata file."""
    return viewers.add_style_columns(
        viewers.get_vertex_labels(_load_closed_graph(spark, data_dir).vertices)
    )


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record's graph fields as compact JSON."""
    return _read_papers_table(spark, data_dir).select(
        to_json_record(*GRAPH_FIELDS).alias("record")
    )


def delimited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delimited metadata file lines for the full graph."""
    return style_vertices(spark, data_dir).select(
        "vid", to_delimited_record("label", "color", "size").alias("line")
    )
