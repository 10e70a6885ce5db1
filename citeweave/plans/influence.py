"""Jobs that compute influence and centrality scores for papers in the citation graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from citeweave.operators.betweenness import estimate_betweenness
from citeweave.operators.citations import (
    build_citation_network,
    filter_papers_with_id,
    paper_authors,
    references,
)
from citeweave.operators.components import giant_component
from citeweave.operators.joins import skew_join
from citeweave.operators.ranking import top_k_per_group
from citeweave.operators.walks import pagerank, compute_random_walk_scores
from citeweave.sources.tables import read_table


def most_cited_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the `k` most cited papers of each year, counting citations within the collection.

    Returns (year, place, paper_id, n_citing, n_reported), where `n_reported` is the global
    citation count reported by the source.
    """
    papers = read_table(spark, data_dir, "papers")
    metadata = (
        filter_papers_with_id(papers)
        .groupBy("paper_id")
        .agg(expr("min(year) AS year"), expr("max(n_citation) AS n_reported"))
    )
    in_degrees = (
        references(papers)
        .distinct()
        .groupBy("dst")
        .count()
        .toDF("paper_id", "n_citing")
    )
    cited_papers = metadata.filter("year IS NOT NULL").join(in_degrees, "paper_id")
    ranked = top_k_per_group(cited_papers, ["year"], [desc("n_citing"), "paper_id"], k)
    return ranked.select("year", "place", "paper_id", "n_citing", "n_reported")


def paper_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every paper in the citation graph.

    Returns (paper_id, score). The scores sum to 1, and each is within 1% of its exact value.
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    return network.with_ids(pagerank(network), paper_id="node")


def related_paper_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score papers with a random walk over citations, seeded with the watched authors' papers.

    Returns (paper_id, score, is_start) for papers within ten hops of a seed paper.
    """
    papers = read_table(spark, data_dir, "papers")
    network = build_citation_network(papers)
    watched_papers = skew_join(
        paper_authors(papers),
        read_table(spark, data_dir, "watched_authors"),
        "author_id",
        "left_semi",
    )
    seeds = network.papers.join(watched_papers, "paper_id", "left_semi").select("node")
    return network.with_ids(compute_random_walk_scores(network, seeds), paper_id="node")


def approx_bridge_papers(
    spark: SparkSession, data_dir: str, n_sources: int = 32
) -> DataFrame:
    """Estimate the betweenness centrality of every paper in the giant component.

    Returns (paper_id, betweenness, standard_error), where `betweenness` is the approximate
    fraction of shortest paths between other papers that pass through the paper.
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    scores = estimate_betweenness(network.links, giant_component(network), n_sources)
    return network.with_ids(scores, paper_id="node")
