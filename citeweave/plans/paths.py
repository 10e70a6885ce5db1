"""Jobs that traverse the citation graph from requested papers and watched authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from citeweave.operators.adjacency import adjacency
from citeweave.operators.citations import (
    build_citation_network,
    paper_authors,
    paper_ids,
    paper_links,
    paper_titles,
)
from citeweave.operators.joins import skew_join, with_both_ends
from citeweave.operators.pairs import pairs_within
from citeweave.operators.ranking import number_rows
from citeweave.operators.traversal import breadth_first_search, find_shortest_paths
from citeweave.sinks.documents import Layout, write_json_array
from citeweave.sinks.viewers import select_edge_endpoints, write_json_pairs
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import materialize, output_folder


def _find_paper_paths(
    papers: DataFrame, seeds: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Encode ids as integers, run `find_shortest_paths` and map the paths back to paper ids."""
    network = build_citation_network(papers)
    seeds = materialize(
        skew_join(seeds.toDF("name", "paper_id"), network.papers, "paper_id")
    )
    origins = number_rows(seeds.select("name").distinct(), [], "origin").rows
    encoded_pairs = materialize(with_both_ends(pairs.toDF("src", "dst"), origins))
    encoded_pairs = encoded_pairs.withColumnsRenamed(
        {"src_origin": "origin_a", "dst_origin": "origin_b"}
    )
    with adjacency(network.links.symmetric(), 2 * network.links.count) as edges:
        paths = find_shortest_paths(
            edges, skew_join(seeds, origins, "name"), encoded_pairs
        )
    steps = paths.join(encoded_pairs, ["origin_a", "origin_b"]).selectExpr(
        "src AS origin_a", "dst AS origin_b", "hops", "posexplode(path) AS (step, node)"
    )
    path_expr = expr(
        "sort_array(collect_list(struct(step, paper_id))).paper_id AS path"
    )
    return (
        network.with_ids(steps, paper_id="node")
        .groupBy(*pairs.columns, "hops")
        .agg(path_expr)
    )


def _get_requested_papers(papers: DataFrame, ids: DataFrame) -> DataFrame:
    """Return (origin, node), both set to the paper id, for each given id found in `papers`."""
    matched = skew_join(papers.select("id"), ids.toDF("id"), "id", "left_semi")
    return paper_ids(matched).selectExpr("paper_id AS origin", "paper_id AS node")


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path in the undirected citation graph for each requested pair of papers.

    Returns (request_id, status, hops, path). The status is `found`, `no_path` or `unknown_paper`.
    """
    papers = read_table(spark, data_dir, "papers")
    requests = read_table(spark, data_dir, "path_requests").selectExpr(
        "request_id", "from_id AS origin_a", "to_id AS origin_b"
    )
    seeds = materialize(
        _get_requested_papers(
            papers, requests.selectExpr("explode(array(origin_a, origin_b))")
        )
    )
    paths = _find_paper_paths(
        papers, seeds, requests.select("origin_a", "origin_b").distinct()
    )

    results = requests.join(paths, ["origin_a", "origin_b"], "left")
    for side in "ab":
        results = results.join(
            seeds.toDF(f"origin_{side}", f"paper_{side}"), f"origin_{side}", "left"
        )
    return results.selectExpr(
        "request_id",
        """CASE WHEN paper_a IS NULL OR paper_b IS NULL THEN 'unknown_paper'
                WHEN path IS NULL THEN 'no_path' ELSE 'found' END AS status""",
        "hops",
        "path",
    )


def researcher_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest citation path between each pair of watched authors.

    Returns (author_a, author_b, hops, path). The path runs from any paper by `author_a` to any
    paper by `author_b`; `hops` and `path` are null if no path exists.
    """
    papers = read_table(spark, data_dir, "papers")
    watched = (
        read_table(spark, data_dir, "watched_authors")
        .select("author_id")
        .dropna()
        .distinct()
    )
    watched_papers = skew_join(paper_authors(papers), watched, "author_id", "left_semi")
    seeds = watched_papers.selectExpr("author_id AS origin", "paper_id AS node")

    pairs = pairs_within(watched.selectExpr("'watched'", "author_id"))
    pairs = materialize(pairs.selectExpr("a AS origin_a", "b AS origin_b"))
    results = pairs.join(_find_paper_paths(papers, seeds, pairs), pairs.columns, "left")
    return results.toDF("author_a", "author_b", "hops", "path")


def citation_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all papers that each requested paper cites, directly or transitively.

    Returns (start_id, ancestor_id, depth), where `depth` is the minimum number of citation hops.
    """
    network = build_citation_network(read_table(spark, data_dir, "papers"))
    requested_ids = read_table(spark, data_dir, "path_requests").selectExpr(
        "from_id AS paper_id"
    )
    seeds = network.papers.join(requested_ids, "paper_id", "left_semi").selectExpr(
        "node AS origin", "node"
    )
    with adjacency(network.links.directed(), network.links.count) as edges:
        reachable = breadth_first_search(edges, seeds, is_symmetric=False)
    ancestors = reachable.filter("hops > 0").withColumnRenamed("hops", "depth")
    return network.with_ids(ancestors, start_id="origin", ancestor_id="node")


def paper_neighbourhoods(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_hops: int = 2,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Export the subgraph within `max_hops` of each requested paper for a graph viewer.

    Writes one pair of JSON vertex and edge files per centre to the `graphs` directory, numbered as
    in `index.json`. Returns (centre_id, paper_id, hops).
    """
    papers = read_table(spark, data_dir, "papers")
    requested_ids = read_table(spark, data_dir, "path_requests").select("from_id")
    links = paper_links(papers)
    with adjacency(links.symmetric(), 2 * links.count) as edges:
        centres = _get_requested_papers(papers, requested_ids)
        neighbours = breadth_first_search(
            edges, centres, is_symmetric=True, max_hops=max_hops
        )
    neighbours = neighbours.toDF("centre_id", "paper_id", "hops")

    with_titles = skew_join(neighbours, paper_titles(papers), "paper_id")
    nodes = with_titles.selectExpr(
        "centre_id", "paper_id AS id", "title AS label", "hops"
    )
    out_edges = skew_join(
        select_edge_endpoints(links.directed()),
        neighbours.selectExpr("centre_id", "paper_id AS source"),
        "source",
    )
    targets = neighbours.selectExpr("centre_id", "paper_id AS target")
    subgraph_edges = skew_join(out_edges, targets, targets.columns, "left_semi").select(
        *out_edges.columns
    )
    output_dir = output_folder(spark, output, "neighbourhoods")
    index = number_rows(
        neighbours.filter("hops = 0").select("centre_id"), ["centre_id"], "number"
    ).rows
    graph_names = index.selectExpr("centre_id", "string(number) AS graph_name")
    graph_dfs = (
        skew_join(df, graph_names, "centre_id").drop("centre_id")
        for df in (nodes, subgraph_edges)
    )
    write_json_pairs(f"{output_dir}/graphs", *graph_dfs, layout)
    write_json_array(f"{output_dir}/index.json", index)
    return neighbours
