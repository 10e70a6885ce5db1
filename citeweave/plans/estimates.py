"""Jobs that compute approximate collection statistics using sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from citeweave.operators.citations import (
    build_citation_network,
    citations,
    filter_papers_with_id,
    paper_titles,
    paper_venues,
    references,
)
from citeweave.operators.distances import estimate_pairs_within_hops
from citeweave.operators.frequent import count_frequent_values
from citeweave.operators.graph import all_degrees, build_closed_graph
from citeweave.operators.joins import skew_join, join_on_endpoint
from citeweave.operators.ranking import uniform_sample
from citeweave.sinks.viewers import select_edge_endpoints, write_json_pair
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import materialize, output_folder, write_snapshot

# HyperLogLog sketches with 2^13 registers have a standard error of about 1.2%.
SKETCH_BITS = 13

QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _build_sketch_expr(column: str) -> str:
    """Build a HyperLogLog aggregate expression. Values are hashed so empty strings are counted."""
    return (
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
    )


def approx_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of papers, cited works and authors, per year and overall.

    A single scan builds one sketch per metric and year, and these are merged for the `all` row.
    Returns (period, n_rows, n_papers, n_cited, n_authors); only `n_rows` is exact.
    """
    metrics = {
        "papers": "array(id)",
        "cited": "refs",
        "authors": "array_remove(authors.id, '')",
    }
    sketch_aggs = [
        expr(f"{_build_sketch_expr('value')} FILTER (WHERE kind = {index}) AS {name}")
        for index, name in enumerate(metrics)
    ]
    yearly = materialize(
        read_table(spark, data_dir, "papers")
        .filter("id IS NOT NULL")
        .selectExpr(
            "year",
            f"posexplode(array({', '.join(metrics.values())})) AS (kind, listed)",
        )
        .selectExpr("year", "kind", "explode(listed) AS value")
        .groupBy("year")
        .agg(expr("count_if(kind = 0) AS n_rows"), *sketch_aggs)
        .selectExpr("coalesce(string(year), 'unknown') AS period", "n_rows", *metrics)
    )
    overall = yearly.selectExpr(
        "'all'",
        "coalesce(sum(n_rows), 0)",
        *(f"hll_union_agg({name})" for name in metrics),
    )
    return yearly.union(overall).selectExpr(
        "period",
        "n_rows",
        *(f"hll_sketch_estimate({name}) AS n_{name}" for name in metrics),
    )


def approx_venue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct papers and authors that cite each venue.

    Returns (venue, n_papers, n_citing_papers, n_citing_authors); only `n_papers` is exact.
    """
    papers = read_table(spark, data_dir, "papers")
    venues = materialize(paper_venues(papers))
    citing_papers = (
        join_on_endpoint(references(papers), venues, "dst")
        .selectExpr("src AS paper_id", "dst_venue AS venue")
        .distinct()
    )
    # Aggregate each paper's authors into one sketch so the join does not fan out per author.
    authorships = (
        filter_papers_with_id(papers)
        .selectExpr("paper_id", "explode(authors.id) AS author_id")
        .filter("author_id != ''")
    )
    author_sketches = authorships.groupBy("paper_id").agg(
        expr(f"{_build_sketch_expr('author_id')} AS authors")
    )
    reach = (
        skew_join(citing_papers, author_sketches, "paper_id", "left")
        .groupBy("venue")
        .agg(
            expr(
                f"hll_sketch_estimate({_build_sketch_expr('paper_id')}) AS n_citing_papers"
            ),
            expr("hll_sketch_estimate(hll_union_agg(authors)) AS n_citing_authors"),
        )
    )
    return (
        venues.groupBy("venue")
        .agg(expr("count(1) AS n_papers"))
        .join(reach, "venue", "left")
        .fillna(0)
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degree quantiles, to help choose a threshold that keeps a target share of vertices.

    Returns (per_mille, degree, n_vertices). Isolated vertices are included with degree 0.
    """
    per_mille_expr = (
        f"array({', '.join(f'{quantile}L' for quantile in QUANTILES_PER_MILLE)})"
    )
    probabilities = [quantile / 1000 for quantile in QUANTILES_PER_MILLE]
    summary = all_degrees(
        build_closed_graph(read_table(spark, data_dir, "papers"))
    ).agg(
        percentile_approx("degree", probabilities, QUANTILE_ACCURACY).alias("degrees"),
        expr("count(1) AS n_vertices"),
    )
    exploded = summary.selectExpr(
        "*", f"posexplode({per_mille_expr}) AS (position, per_mille)"
    )
    return exploded.selectExpr("per_mille", "degrees[position] AS degree", "n_vertices")


def approx_most_referenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters that skew graph jobs: works with at least 0.1% of all references.

    Returns (ref_id, n_references, n_total).
    """
    ref_ids = (
        read_table(spark, data_dir, "papers")
        .selectExpr("explode(refs) AS ref_id")
        .filter("ref_id IS NOT NULL")
    )
    return count_frequent_values(ref_ids, one_in=1000).toDF(
        "ref_id", "n_references", "n_total"
    )


def approx_hop_distribution(
    spark: SparkSession, data_dir: str, max_hops: int = 6
) -> DataFrame:
    """Estimate the neighbourhood function: the number of paper pairs within each hop distance.

    Returns (hops, n_pairs), counting ordered pairs and including self-pairs.
    """
    pair_counts = estimate_pairs_within_hops(
        build_citation_network(read_table(spark, data_dir, "papers")), max_hops
    )
    values_sql = ", ".join(
        f"({hops}L, {n_pairs}L)" for hops, n_pairs in enumerate(pair_counts)
    )
    return spark.sql(f"VALUES {values_sql} AS distribution(hops, n_pairs)")


def sample_graph_for_viewer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 5000,
    seed: int = 0,
) -> DataFrame:
    """Take a reproducible uniform sample of citations, small enough to render in a browser.

    Writes `sample_vertices.json` and `sample_edges.json`. Returns (src_id, dst_id, n_total), where
    `n_total` is the citation count before sampling.
    """
    papers = read_table(spark, data_dir, "papers")
    citation_snapshot = write_snapshot(citations(papers))
    sample = uniform_sample(citation_snapshot, size, seed)
    endpoint_papers = skew_join(
        papers, sample.selectExpr("explode(array(src, dst)) AS id"), "id", "left_semi"
    )
    write_json_pair(
        f"{output_folder(spark, output, 'sample')}/sample",
        paper_titles(endpoint_papers).toDF("id", "label"),
        select_edge_endpoints(sample),
    )
    return sample.selectExpr(
        "src AS src_id", "dst AS dst_id", f"{citation_snapshot.count}L AS n_total"
    )
