"""Deduplicated views of papers and citations for use in analyses.

A paper is a distinct non-null id, which may appear in several rows. A citation is a distinct pair
of a paper and another paper whose id exactly matches an entry in any of its reference lists.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, expr

from citeweave.functions.text import normalize_name
from citeweave.operators.joins import skew_join
from citeweave.operators.ranking import number_rows
from citeweave.session import get_shuffle_partitions
from citeweave.storage.scratch import materialize, write_snapshot

# Use a shuffle hash join for up to this many ids per task to avoid sorting references as strings.
# Above that, fall back to a sort-merge join, since a hash table cannot spill.
HASHED_IDS_PER_TASK = 1_500_000


def filter_papers_with_id(papers: DataFrame) -> DataFrame:
    """Keep the rows with a non-null `id` and rename that column to `paper_id`."""
    return papers.filter("id IS NOT NULL").withColumnRenamed("id", "paper_id")


def paper_ids(papers: DataFrame) -> DataFrame:
    """Return the distinct (paper_id) rows."""
    return filter_papers_with_id(papers).select("paper_id").distinct()


def paper_years(papers: DataFrame) -> DataFrame:
    """Return (paper_id, year) with the minimum year across each paper's rows, or null."""
    return (
        filter_papers_with_id(papers).groupBy("paper_id").agg(expr("min(year) AS year"))
    )


def paper_titles(papers: DataFrame) -> DataFrame:
    """Return (paper_id, title) with each paper's lexicographically smallest title, or null."""
    return (
        filter_papers_with_id(papers)
        .groupBy("paper_id")
        .agg(expr("min(title) AS title"))
    )


def paper_venues(papers: DataFrame) -> DataFrame:
    """Select the lexicographically smallest normalised venue name for each paper that has one.

    Returns (paper_id, venue).
    """
    venues = filter_papers_with_id(papers).select(
        "paper_id", normalize_name("venue.raw").alias("venue")
    )
    return (
        venues.filter("venue IS NOT NULL")
        .groupBy("paper_id")
        .agg(expr("min(venue) AS venue"))
    )


def paper_authors(papers: DataFrame) -> DataFrame:
    """Return distinct (paper_id, author_id) pairs, excluding authors without an id."""
    authors = filter_papers_with_id(papers).selectExpr(
        "paper_id", "explode(authors.id) AS author_id"
    )
    return authors.filter("author_id != ''").distinct()


def paper_organisations(papers: DataFrame) -> DataFrame:
    """Return distinct (paper_id, org) pairs, using the authors' normalised organisation names."""
    orgs = filter_papers_with_id(papers).selectExpr(
        "paper_id", "explode(authors.org) AS org"
    )
    return (
        orgs.withColumn("org", normalize_name("org"))
        .filter("org IS NOT NULL")
        .distinct()
    )


def explode_fields_of_study(papers: DataFrame) -> DataFrame:
    """Explode the fields of study, keeping those with a name and a finite weight.

    Returns (paper_id, field, weight).
    """
    fields = filter_papers_with_id(papers).selectExpr(
        "paper_id", "inline(fos) AS (field, weight)"
    )
    return fields.filter("field IS NOT NULL AND abs(weight) < double('inf')")


def distinct_values(papers: DataFrame, values: Column) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the elements of an array column, such as words, across each paper's rows.

    Returns (paper_id, values) for single-row papers and (paper_id, value) for multi-row papers.
    Only the values of the few multi-row papers are shuffled.
    """
    valid_papers = filter_papers_with_id(papers)
    duplicate_ids = valid_papers.groupBy("paper_id").count().filter("count > 1")
    arrays = valid_papers.select("paper_id", array_distinct(values).alias("values"))
    arrays = materialize(skew_join(arrays, duplicate_ids, "paper_id", "left"))
    merged = (
        arrays.filter("count > 1")
        .selectExpr("paper_id", "explode(values) AS value")
        .distinct()
    )
    return arrays.filter("count IS NULL").drop("count"), merged


def references(papers: DataFrame) -> DataFrame:
    """Explode references, dropping self-references but keeping duplicates and unknown ids.

    Returns (src, dst).
    """
    return papers.selectExpr("id AS src", "explode(refs) AS dst").filter("src != dst")


def citations(papers: DataFrame, is_consolidated: bool = False) -> DataFrame:
    """Return the (src, dst) paper ids of each citation.

    A consolidated table has one row per id and no duplicate references, so its citations are
    already distinct and the deduplication shuffle is skipped.
    """
    matched_refs = skew_join(
        references(papers), paper_ids(papers).toDF("dst"), "dst", "left_semi"
    )
    pairs = matched_refs.select("src", "dst")
    return pairs if is_consolidated else pairs.distinct()


@dataclass(frozen=True)
class Links:
    """Materialized citations, with one (low, high, up, down) row per pair of neighbours.

    `up` means that `low` cites `high` and `down` the reverse, so neither the directed nor the
    symmetric view needs a shuffle.
    """

    pairs: DataFrame
    count: int

    @classmethod
    def of(cls, edges: DataFrame) -> "Links":
        """Deduplicate and materialize (src, dst) edges, which must not contain self-loops."""
        canonical_edges = edges.selectExpr(
            "least(src, dst) AS low", "greatest(src, dst) AS high", "src < dst AS up"
        )
        pairs = write_snapshot(
            canonical_edges.groupBy("low", "high").agg(
                expr("any(up) AS up"), expr("any(NOT up) AS down")
            )
        )
        return cls(pairs.rows, pairs.count)

    def directed(self) -> DataFrame:
        """Return (src, dst) edges from the citing paper to the cited paper."""
        both_directions = self.pairs.selectExpr(
            "stack(2, low, high, up, high, low, down) AS (src, dst, cites)"
        )
        return both_directions.filter("cites").drop("cites")

    def symmetric(self) -> DataFrame:
        """Return an edge in each direction for every pair of neighbours.

        Returns (src, dst).
        """
        return self.pairs.selectExpr("stack(2, low, high, high, low) AS (src, dst)")


def paper_links(papers: DataFrame) -> Links:
    """Build citation links keyed by paper id, for traversals of only a few hops."""
    return Links.of(
        skew_join(references(papers), paper_ids(papers).toDF("dst"), "dst", "left_semi")
    )


@dataclass(frozen=True)
class CitationNetwork:
    """A citation graph with papers numbered as nodes 0 to `n_papers` - 1, in paper id order.

    Integer nodes are much cheaper than paper ids to shuffle and compare in iterative algorithms.
    Unlike hashes they never collide, and the smallest node in a group also has its smallest id.
    """

    papers: DataFrame
    n_papers: int
    links: Links

    @property
    def nodes(self) -> DataFrame:
        """Return one (node) row per paper."""
        return self.papers.select("node")

    def with_ids(self, df: DataFrame, **columns: str) -> DataFrame:
        """Replace node columns with paper ids, as in `with_ids(df, paper_id="node")`."""
        for name, column in columns.items():
            df = skew_join(df, self.papers.toDF(name, column), column).drop(column)
        return df.select(
            *columns, *(column for column in df.columns if column not in columns)
        )


def build_citation_network(papers: DataFrame) -> CitationNetwork:
    """Assign a node number to each paper and materialize the citations between nodes."""
    numbered = number_rows(paper_ids(papers), ["paper_id"], "node")
    nodes = numbered.rows
    if numbered.count <= HASHED_IDS_PER_TASK * get_shuffle_partitions(
        papers.sparkSession
    ):
        nodes = nodes.hint("shuffle_hash")
    # Join before exploding the references, so each citing paper is looked up only once.
    citing = skew_join(
        filter_papers_with_id(papers).select("paper_id", "refs"), nodes, "paper_id"
    )
    refs = citing.selectExpr("node AS src", "explode(refs) AS paper_id").dropna()
    edges = (
        skew_join(refs, nodes, "paper_id")
        .selectExpr("src", "node AS dst")
        .filter("src != dst")
    )
    return CitationNetwork(numbered.rows, numbered.count, Links.of(edges))


def out_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, degree) with the out-degree of each node, including those with degree 0."""
    edge_counts = edges.selectExpr("src AS node", "1 AS n_edges").union(
        nodes.selectExpr("node", "0")
    )
    return edge_counts.groupBy("node").agg(expr("sum(n_edges) AS degree"))
