"""Jobs that contract the citation graph by year, venue, field of study or author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from citeweave.operators.citations import (
    citations,
    explode_fields_of_study,
    paper_authors,
    paper_venues,
    paper_years,
    references,
)
from citeweave.operators.graph import (
    contract_edges,
    graph_from_edges,
    deduplicate_edges,
)
from citeweave.operators.joins import skew_join, join_on_endpoint, with_shorter_end
from citeweave.operators.pairs import assign_blocks, expand_edges_by_members
from citeweave.session import estimate_partitions
from citeweave.sinks.documents import Layout
from citeweave.sinks.viewers import select_edge_endpoints, write_csv_pair
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import materialize, output_folder

# Target number of author rows per task, which bounds the memory used by each aggregation.
ROWS_PER_TASK = 400_000


def _count_citations_between_groups(papers: DataFrame, groups: DataFrame) -> DataFrame:
    """Count the citations between different groups as (src, dst, n_edges).

    Only papers in the collection have a group, so dangling references are dropped.
    """
    return materialize(
        deduplicate_edges(contract_edges(references(papers).distinct(), groups)).drop(
            "relationship"
        )
    )


def year_citation_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Contract the graph by publication year, making it small enough to visualize in full.

    Same-year citations are excluded. Writes `years_edges.csv` and `years_metadata.csv`, and
    returns (src_year, dst_year, n_citations).
    """
    papers = read_table(spark, data_dir, "papers")
    graph = graph_from_edges(
        _count_citations_between_groups(papers, paper_years(papers))
    )
    prefix = f"{output_folder(spark, output, 'years')}/years"
    write_csv_pair(prefix, graph.vertices, select_edge_endpoints(graph.edges), layout)
    return graph.edges.toDF("src_year", "dst_year", "n_citations")


def venue_citation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the graph by venue (journal or conference) to count citations between venues.

    Same-venue citations are excluded. Returns (src_venue, dst_venue, n_citations, share), where
    `share` sums to 1 for each citing venue.
    """
    papers = read_table(spark, data_dir, "papers")
    edges = _count_citations_between_groups(papers, materialize(paper_venues(papers)))
    totals = edges.groupBy("src").agg(expr("sum(n_edges) AS total"))
    return skew_join(edges, totals, "src").selectExpr(
        "src AS src_venue",
        "dst AS dst_venue",
        "n_edges AS n_citations",
        "n_edges / total AS share",
    )


def field_citation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the graph by field of study to measure citation flow between fields.

    Each citation contributes a total flow of 1, split by the normalized field weights of its two
    papers. Neighbour weights are pre-aggregated per paper before the join with that paper's own
    fields. Returns (src_field, dst_field, n_citations, flow).
    """
    papers = read_table(spark, data_dir, "papers")
    weights = (
        explode_fields_of_study(papers)
        .filter("weight > 0")
        .groupBy("paper_id", "field")
        .agg(expr("max(weight) AS weight"))
    )
    totals = weights.groupBy("paper_id").agg(expr("sum(weight) AS total"))
    normalized_weights = materialize(
        skew_join(weights, totals, "paper_id").selectExpr(
            "paper_id", "field", "weight / total AS share"
        )
    )
    edge_fields = with_shorter_end(references(papers).distinct(), normalized_weights)
    partial_sums = edge_fields.groupBy(
        "anchor", expr("anchor = dst AS is_cited"), "field"
    ).agg(expr("count(1) AS n_citations"), expr("sum(share) AS share"))
    by_field_pair = join_on_endpoint(
        partial_sums, normalized_weights, "anchor"
    ).groupBy(
        expr("if(is_cited, field, anchor_field) AS src_field"),
        expr("if(is_cited, anchor_field, field) AS dst_field"),
    )
    return by_field_pair.agg(
        expr("sum(n_citations) AS n_citations"),
        expr("sum(share * anchor_share) AS flow"),
    )


def _estimate_author_join_partitions(
    edges: DataFrame, author_counts: DataFrame, end: str
) -> int:
    """Estimate the partition count needed after joining edges to the authors of one endpoint."""
    endpoint_counts = join_on_endpoint(
        edges.groupBy(end).agg(expr("count(1) AS n_edges")), author_counts, end
    )
    n_rows = endpoint_counts.selectExpr(
        f"coalesce(sum(n_edges * {end}_count), 0)"
    ).first()[0]
    return estimate_partitions(edges.sparkSession, n_rows, ROWS_PER_TASK)


def author_citation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the graph by author to count citations between authors.

    Citations are pre-aggregated by citing author and cited paper before the fan-out to that paper's
    authors. Returns (src_author, dst_author, n_citations, n_cited_papers), excluding self-loops.
    """
    papers = read_table(spark, data_dir, "papers")
    authors = assign_blocks(paper_authors(papers).toDF("paper_id", "author"))
    author_counts = materialize(authors.groupBy("paper_id").count())
    edges = materialize(citations(papers))
    # Repartition first: few rows share a key, so map-side aggregation would hold a task's entire
    # fan-out in memory.
    incoming_counts = materialize(
        expand_edges_by_members(edges, authors, "src")
        .repartition(
            _estimate_author_join_partitions(edges, author_counts, "src"),
            "dst",
            "src_author",
        )
        .groupBy("dst", "src_author")
        .count()
    )
    n_partitions = _estimate_author_join_partitions(
        incoming_counts, author_counts, "dst"
    )
    return (
        expand_edges_by_members(incoming_counts, authors, "dst")
        .filter("src_author != dst_author")
        .repartition(n_partitions, "src_author", "dst_author")
        .groupBy("src_author", "dst_author")
        .agg(expr("sum(count) AS n_citations"), expr("count(1) AS n_cited_papers"))
    )
