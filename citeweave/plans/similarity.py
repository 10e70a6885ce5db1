"""Jobs that compute paper similarity from co-citations and shared references."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators.citations import build_citation_network, filter_papers_with_id
from citeweave.operators.pairs import find_overlapping_pairs, find_similar_pairs
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import materialize


def co_cited_pairs(
    spark: SparkSession, data_dir: str, min_together: int = 3
) -> DataFrame:
    """Find pairs of papers co-cited by at least `min_together` papers, indicating related work.

    Returns (paper_a, paper_b, n_together, similarity), where `similarity` is the cosine similarity
    of their sets of citing papers.
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    pairs = find_overlapping_pairs(
        network.links.directed().select("dst", "src"), min_together
    )
    return network.with_ids(pairs, paper_a="a", paper_b="b").selectExpr(
        "paper_a",
        "paper_b",
        "n_common AS n_together",
        "n_common / sqrt(double(size_a) * size_b) AS similarity",
    )


def shared_reference_pairs(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of papers that share at least `min_shared` references (bibliographic coupling).

    Returns (paper_a, paper_b, n_shared, overlap), where `overlap` is the Jaccard similarity of
    their sets of cited papers.
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    pairs = find_overlapping_pairs(network.links.directed(), min_shared)
    return network.with_ids(pairs, paper_a="a", paper_b="b").selectExpr(
        "paper_a",
        "paper_b",
        "n_common AS n_shared",
        "n_common / (size_a + size_b - n_common) AS overlap",
    )


def similar_reference_lists(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5, min_size: int = 5
) -> DataFrame:
    """Find papers with similar reference lists, such as two versions of the same work.

    Includes references to papers missing from the dataset. Returns (paper_a, paper_b, similarity)
    for every pair with a Jaccard similarity of at least `min_similarity`.
    """
    references = filter_papers_with_id(
        read_table(spark, data_dir, "papers")
    ).selectExpr("paper_id", "explode(refs) AS ref")
    distinct_refs = materialize(references.filter("ref != ''").distinct())
    return find_similar_pairs(distinct_refs, min_similarity, min_size).toDF(
        "paper_a", "paper_b", "similarity"
    )
