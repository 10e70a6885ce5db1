"""Jobs that profile the graph's vertices, edges and degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from citeweave.functions.ids import IdFunction, vertex_id
from citeweave.functions.text import sanitize_title
from citeweave.operators.citations import paper_ids
from citeweave.operators.graph import (
    citation_edges,
    build_closed_graph,
    degree_histogram,
    degrees,
    deduplicate_edges,
)
from citeweave.operators.joins import skew_join
from citeweave.operators.ranking import add_reverse_cumulative_sums
from citeweave.sources.tables import read_table


def degree_filter_report(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (0, 3, 5),
    vid: IdFunction = vertex_id,
) -> DataFrame:
    """Count the vertices and edges that remain at each minimum degree in `thresholds`.

    Returns (min_degree, n_papers, n_ids, n_vertices, n_edges). Every row includes the source
    table's row count and distinct id count for comparison.
    """
    papers = read_table(spark, data_dir, "papers")
    totals = papers.selectExpr("count(1) AS n_papers", "count(DISTINCT id) AS n_ids")
    histogram = degree_histogram(build_closed_graph(papers, vid))
    combined_counts = histogram.unionByName(totals, allowMissingColumns=True)
    struct_exprs = ", ".join(
        f"""struct({threshold}L AS min_degree, max(n_papers) AS n_papers, max(n_ids) AS n_ids,
                   sum(if(degree >= {threshold}, n_at, 0)) AS n_vertices,
                   sum(if(degree >= {threshold}, n_edges_at, 0)) AS n_edges)"""
        for threshold in thresholds
    )
    return combined_counts.selectExpr(f"array({struct_exprs}) AS lines").selectExpr(
        "inline(lines)"
    )


def degree_threshold_sweep(
    spark: SparkSession, data_dir: str, vid: IdFunction = vertex_id
) -> DataFrame:
    """Compute the graph size at every degree threshold, to help pick a size a viewer can render.

    Returns (degree, n_at, n_vertices, n_edges). `n_at` counts vertices with exactly that degree;
    `n_vertices` and `n_edges` count what remains after filtering by that minimum degree.
    """
    histogram = degree_histogram(
        build_closed_graph(read_table(spark, data_dir, "papers"), vid)
    )
    return add_reverse_cumulative_sums(
        histogram, "degree", n_vertices="n_at", n_edges="n_edges_at"
    ).drop("n_edges_at")


def vertex_degrees(
    spark: SparkSession, data_dir: str, vid: IdFunction = vertex_id
) -> DataFrame:
    """Compute the degrees of each non-isolated vertex. Self-citations count in both directions.

    Returns (vid, in_degree, out_degree, degree).
    """
    return degrees(citation_edges(read_table(spark, data_dir, "papers"), vid))


def distinct_edges(
    spark: SparkSession, data_dir: str, vid: IdFunction = vertex_id
) -> DataFrame:
    """Deduplicate edges so that viewers do not draw them on top of each other.

    Returns (src, dst, relationship, n_edges).
    """
    return deduplicate_edges(citation_edges(read_table(spark, data_dir, "papers"), vid))


def missing_cited_papers(
    spark: SparkSession, data_dir: str, vid: IdFunction = vertex_id
) -> DataFrame:
    """List the cited ids missing from the dataset, to identify papers worth acquiring.

    Returns (ref_id, vid, n_references, n_citing, is_placeholder). `is_placeholder` is false when
    the vertex id collides with that of an existing paper.
    """
    papers = read_table(spark, data_dir, "papers")
    existing_ids = paper_ids(papers).toDF("ref_id")
    references = (
        papers.filter("id IS NOT NULL")
        .selectExpr("id", "explode(refs) AS ref_id")
        .filter("ref_id IS NOT NULL")
    )
    citation_counts = references.groupBy("ref_id").agg(
        expr("count(1) AS n_references"), expr("count(DISTINCT id) AS n_citing")
    )
    missing_papers = citation_counts.join(
        existing_ids, "ref_id", "left_anti"
    ).withColumn("vid", vid("ref_id"))
    existing_vids = existing_ids.select(
        vid("ref_id").alias("vid"), expr("true AS is_taken")
    ).distinct()
    return skew_join(missing_papers, existing_vids, "vid", "left").selectExpr(
        "ref_id",
        "vid",
        "n_references",
        "n_citing",
        "is_taken IS NULL AS is_placeholder",
    )


def vertex_id_collisions(
    spark: SparkSession, data_dir: str, vid: IdFunction = vertex_id
) -> DataFrame:
    """Find shared vertex ids, to explain why the graph has fewer vertices than source records.

    Returns (vid, n_rows, paper_ids, cause) for each vertex with multiple source rows. The cause is
    `repeated_id` for a duplicate id, or `collision` if different ids hash to the same value.
    """
    id_counts = (
        read_table(spark, data_dir, "papers")
        .filter("id IS NOT NULL")
        .groupBy("id")
        .count()
    )
    vertices = id_counts.groupBy(vid("id").alias("vid")).agg(
        expr("sum(count) AS n_rows"), expr("sort_array(collect_list(id)) AS paper_ids")
    )
    return vertices.filter("n_rows > 1").selectExpr(
        "*", "if(size(paper_ids) > 1, 'collision', 'repeated_id') AS cause"
    )


def title_label_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct papers that a title-keyed export would merge into one node.

    Returns (label, n_papers, n_titles, first_id) for each sanitized title shared by multiple ids.
    """
    titled_papers = read_table(spark, data_dir, "papers").filter(
        "id IS NOT NULL AND title IS NOT NULL"
    )
    label_counts = titled_papers.groupBy(sanitize_title("title").alias("label")).agg(
        expr("count(DISTINCT id) AS n_papers"),
        expr("count(DISTINCT title) AS n_titles"),
        expr("min(id) AS first_id"),
    )
    return label_counts.filter("n_papers > 1")
