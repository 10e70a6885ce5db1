"""Jobs that validate and maintain the stored paper collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from citeweave.functions.ids import IdFunction, vertex_id
from citeweave.operators.abstracts import abstracts_from_index
from citeweave.operators.citations import references
from citeweave.operators.graph import build_closed_graph
from citeweave.operators.joins import with_both_ends
from citeweave.operators.registry import VERTEX_IDS, register_papers
from citeweave.operators.updates import (
    PAPERS,
    apply_changes,
    quarantine_files,
    initialize_collection,
    upsert_papers,
)
from citeweave.operators.validation import find_rule_violations, count_rule_violations
from citeweave.schema import ALL_FIELDS, validate_paper_schema
from citeweave.sinks.graph_tables import write_graph_tables
from citeweave.sources.deliveries import read_delivery
from citeweave.sources.salvage import salvage_files, parse_salvaged_papers
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import materialize, output_folder
from citeweave.storage.tables import TableSet, write_tables


def validate_papers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run data quality checks for records that would break or distort the citation graph.

    Fails if the table does not match the paper schema. Rows with a null id are written to the
    `quarantine` table, and rule violations for the remaining rows to `offenders`. Returns (rule,
    n_rows, n_total).
    """
    papers = read_table(spark, data_dir, "papers")
    validate_paper_schema(papers)
    validation_results = materialize(find_rule_violations(papers))
    write_tables(
        output_folder(spark, output, "validation"),
        quarantine=papers.filter("id IS NULL"),
        offenders=validation_results.filter("id IS NOT NULL AND size(rules) > 0"),
    )
    return count_rule_violations(validation_results)


def build_graph_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vid: IdFunction = vertex_id,
) -> DataFrame:
    """Build the graph and write the `vertices` and `edges` tables for downstream jobs.

    Both tables are committed together, and only if every edge endpoint exists in `vertices`.
    Returns the stored vertices with their out-degree as `n_edges`.
    """
    graph = build_closed_graph(read_table(spark, data_dir, "papers"), vid)
    stored_graph = write_graph_tables(output_folder(spark, output, "graph"), graph)
    out_degrees = stored_graph.edges.groupBy("src").count().toDF("vid", "n_edges")
    return stored_graph.vertices.join(out_degrees, "vid", "left").fillna({"n_edges": 0})


def merge_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a delivery by id into the collection in `output`, initialized from `papers`.

    Delivered records replace stored records with the same id, the `citations` table is updated to
    match, and invalid files are added to `quarantine`. Returns (id, title, year, refs, action) for
    the merged table, where `action` is `inserted`, `updated` or `kept`.
    """
    tables = TableSet(spark, output_folder(spark, output, "collection"))
    initialize_collection(tables, read_table(spark, data_dir, "papers"))
    delivery = read_delivery(read_table(spark, data_dir, "dump_files"), ALL_FIELDS)
    with tables.transaction():
        actions = upsert_papers(tables, delivery.records.drop("file_name"))
        quarantine_files(tables, delivery.rejected)
    merged = PAPERS.read(tables, marks=actions)
    return merged.selectExpr(
        "id", "title", "year", "refs", "coalesce(action, 'kept') AS action"
    )


def apply_paper_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply upserts and deletes to the paper and citation tables in `output`.

    Deleting a paper also removes its incoming citations, and inserting one resolves existing
    references to it into citations. Returns (src_id, dst_id, action) for the citations that were
    `added` or `removed`.
    """
    tables = TableSet(spark, output_folder(spark, output, "collection"))
    initialize_collection(tables, read_table(spark, data_dir, "papers"))
    with tables.transaction():
        citation_changes = apply_changes(
            tables, read_table(spark, data_dir, "paper_changes")
        )
    return citation_changes.toDF("src_id", "dst_id", "action")


def register_vertex_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each paper a unique vertex id that is stable across deliveries.

    The `vertex_ids` table in `output` is initialized from `papers` and extended by the delivery.
    Citations across both inputs are written to `edges`, keyed by vertex id. Returns (paper_id, vid,
    is_new, old_vid, n_cited, cited_vids), where `is_new` flags papers added by a delivery.
    """
    papers = read_table(spark, data_dir, "papers").select("id", "refs")
    tables = TableSet(spark, output_folder(spark, output, "vertex-ids"))
    with tables.transaction():
        register_papers(tables, papers, is_delivered=False)
    initial_ids = VERTEX_IDS.read(tables).filter("NOT is_delivered")
    delivered = read_delivery(
        read_table(spark, data_dir, "dump_files"), papers.columns
    ).records
    with tables.transaction():
        register_papers(tables, delivered, is_delivered=True)
        ids = VERTEX_IDS.read(tables)
        citations = with_both_ends(references(papers).union(references(delivered)), ids)
        edges = tables.replace(
            "edges", citations.selectExpr("src_vid src", "dst_vid dst").distinct()
        )
    adjacency_lists = edges.groupBy(col("src").alias("vid")).agg(
        expr("collect_list(dst) AS cited")
    )
    return (
        ids.join(
            initial_ids.selectExpr("paper_id", "vid AS old_vid"), "paper_id", "left"
        )
        .join(adjacency_lists, "vid", "left")
        .selectExpr(
            "paper_id",
            "vid",
            "is_delivered AS is_new",
            "old_vid",
            "coalesce(array_size(cited), 0L) AS n_cited",
            "coalesce(sort_array(cited), array()) AS cited_vids",
        )
    )


def repair_and_link_papers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine the collection with records recovered from truncated files and report new citations.

    Writes the combined `citations` table. Returns (src_id, dst_id, src_is_new, dst_is_new) for
    citations that were not already in the collection.
    """
    stored = read_table(spark, data_dir, "papers")
    recovered = materialize(
        parse_salvaged_papers(
            salvage_files(read_table(spark, data_dir, "cut_files")), ["id", "refs"]
        )
    )

    def union_with_new_flag(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.selectExpr("*", "false AS is_new").union(
            incoming.selectExpr("*", "true")
        )
        return combined.groupBy(*existing.columns).agg(expr("every(is_new) AS is_new"))

    ids = union_with_new_flag(stored.select("id"), recovered.select("id"))
    citations = with_both_ends(
        union_with_new_flag(references(stored), references(recovered)), ids
    )
    citations = citations.selectExpr(
        "src AS src_id",
        "dst AS dst_id",
        "src_is_new",
        "dst_is_new",
        "is_new OR dst_is_new AS is_gained",
    )
    tables = write_tables(output_folder(spark, output, "linked"), citations=citations)
    return tables.read("citations").filter("is_gained").drop("is_gained")


def rebuild_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct abstract text from the stored inverted indexes.

    Returns distinct (id, abstract, n_gaps) rows, where `n_gaps` is the number of missing words.
    """
    return abstracts_from_index(
        read_table(spark, data_dir, "papers").filter("id IS NOT NULL")
    ).distinct()
