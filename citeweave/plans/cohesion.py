"""Jobs that find cohesive subgraphs of the citation graph."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators.citations import build_citation_network
from citeweave.operators.cohesion import count_triangles, find_k_core
from citeweave.operators.cycles import find_strongly_connected_components
from citeweave.sources.tables import read_table


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's triangle count and local clustering coefficient.

    Returns (paper_id, n_neighbours, n_triangles, clustering), where clustering is the fraction of
    the paper's neighbour pairs that are directly linked.
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    return network.with_ids(count_triangles(network), paper_id="node").selectExpr(
        "paper_id",
        "degree AS n_neighbours",
        "n_triangles",
        "if(degree < 2, 0, 2 * n_triangles / (degree * (degree - 1D))) AS clustering",
    )


def degree_core(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the k-core: the largest subgraph in which every paper has at least `k` neighbours.

    A single degree filter is not enough, as it also removes neighbours. Returns (paper_id,
    n_neighbours, n_core_neighbours).
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    return network.with_ids(find_k_core(network, k), paper_id="node").toDF(
        "paper_id", "n_neighbours", "n_core_neighbours"
    )


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers in citation cycles, which suggest companion papers or incorrect links.

    Returns (paper_id, group_id, size); group_id is the strongly connected component's smallest id.
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    return network.with_ids(
        find_strongly_connected_components(network.links.directed()),
        paper_id="node",
        group_id="first_node",
    )
