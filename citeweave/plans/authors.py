"""Jobs that analyse authors and their organisations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from citeweave.operators.citations import (
    citations,
    paper_authors,
    paper_organisations,
    paper_years,
)
from citeweave.operators.components import find_components
from citeweave.operators.joins import skew_join, with_shorter_end
from citeweave.operators.pairs import pairs_within
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import materialize


def coauthor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-authorship graph.

    A paper with k authors adds 1 / (k - 1) to each pair's strength, which down-weights large
    collaborations. Returns (author_a, author_b, n_papers, strength, first_year, last_year).
    """
    papers = read_table(spark, data_dir, "papers")
    authorships = materialize(
        skew_join(paper_authors(papers), paper_years(papers), "paper_id")
    )
    pairs = pairs_within(authorships.selectExpr("struct(paper_id, year)", "author_id"))
    return pairs.groupBy(expr("a AS author_a"), expr("b AS author_b")).agg(
        expr("count(1) AS n_papers"),
        expr("sum(1 / (group_size - 1)) AS strength"),
        expr("min(grp.year) AS first_year"),
        expr("max(grp.year) AS last_year"),
    )


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph.

    Linking a paper's authors to just one of them gives the same components as linking all pairs.
    Returns (author_id, network_id, n_authors, n_papers).
    """
    authorships = materialize(paper_authors(read_table(spark, data_dir, "papers")))
    representatives = materialize(
        authorships.groupBy("paper_id").agg(expr("min(author_id) AS vid"))
    )
    links = skew_join(authorships, representatives, "paper_id").selectExpr(
        "author_id AS src", "vid AS dst"
    )
    members = find_components(authorships.select("author_id").distinct(), links).members
    component_stats = (
        members.join(representatives.groupBy("vid").count(), "vid", "left")
        .groupBy("cluster")
        .agg(
            expr("min(vid) AS network_id"),
            expr("count(1) AS n_authors"),
            expr("sum(count) AS n_papers"),
        )
    )
    return skew_join(members, component_stats, "cluster").selectExpr(
        "vid AS author_id", "network_id", "n_authors", "n_papers"
    )


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's impact metrics from the citations within the collection.

    Returns (author_id, n_papers, n_citations, n_self_citations, h_index).
    """
    papers = read_table(spark, data_dir, "papers")
    citation_edges = materialize(citations(papers))
    citation_counts = (
        citation_edges.groupBy("dst").count().toDF("paper_id", "n_received")
    )
    # Materializing after this join co-locates a paper's authors, so tasks aggregate pre-shuffle.
    author_papers = materialize(
        skew_join(paper_authors(papers), citation_counts, "paper_id", "left").fillna(0)
    )
    authorships = author_papers.select("paper_id", "author_id")
    anchor_authors = authorships.toDF("anchor", "author_id")
    candidates = with_shorter_end(citation_edges, authorships, shared="author_id")
    self_citations = skew_join(
        candidates, anchor_authors, anchor_authors.columns, "left_semi"
    )
    # Self-citations are only summed per author, so they are unioned in as rows with n_papers = 0.
    counts = author_papers.selectExpr(
        "author_id", "n_received", "1 AS n_papers", "0 AS n_own"
    ).union(
        self_citations.selectExpr(
            "author_id", "0 AS n_received", "0 AS n_papers", "1 AS n_own"
        )
    )

    # The h-index needs only a histogram of papers by citation count, which is small for any
    # author.
    histogram = counts.groupBy("author_id", "n_received").agg(
        expr("sum(n_papers) AS n_papers"), expr("sum(n_own) AS n_own")
    )
    cumulative_counts = histogram.selectExpr(
        "*",
        "sum(n_papers) OVER (PARTITION BY author_id ORDER BY n_received DESC) AS n_at_least",
    )
    return cumulative_counts.groupBy("author_id").agg(
        expr("sum(n_papers) AS n_papers"),
        expr("sum(n_papers * n_received) AS n_citations"),
        expr("sum(n_own) AS n_self_citations"),
        expr("max(least(n_received, n_at_least)) AS h_index"),
    )


def organisation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of organisations whose members co-author papers.

    Returns (org_a, org_b, n_papers, overlap), where overlap is the Jaccard similarity of the two
    organisations' sets of papers.
    """
    affiliations = materialize(
        paper_organisations(read_table(spark, data_dir, "papers"))
    )
    paper_counts = affiliations.groupBy("org").count()
    pairs = (
        pairs_within(affiliations).groupBy("a", "b").agg(expr("count(1) AS n_papers"))
    )
    for side in "ab":
        pairs = skew_join(pairs, paper_counts.toDF(side, f"n_{side}"), side)
    return pairs.selectExpr(
        "a AS org_a",
        "b AS org_b",
        "n_papers",
        "n_papers / (n_a + n_b - n_papers) AS overlap",
    )
