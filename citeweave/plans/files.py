"""Jobs that load, profile, split, repair and validate files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from citeweave.operators.graph import union_with_kind
from citeweave.operators.mending import count_graph_errors, deduplicate_elements
from citeweave.schema import ANALYST_FIELDS, GRAPH_FIELDS, json_key
from citeweave.session import run_concurrently, configured
from citeweave.sinks.documents import Layout, write_json_array
from citeweave.sinks.paper_files import (
    RECORDS_PER_FILE,
    write_paper_files,
    write_record_files,
)
from citeweave.sinks.reports import write_report
from citeweave.sinks.viewers import write_json_pairs
from citeweave.sources.deliveries import read_delivery, read_valid_files
from citeweave.sources.inferred import CASE_SENSITIVE, infer_table
from citeweave.sources.large_arrays import ParsedDump, chunk_blocks, read_dump
from citeweave.sources.profiling import profile_fields
from citeweave.sources.salvage import (
    salvage_files,
    build_salvage_report,
    parse_salvaged_papers,
    select_salvaged_records,
)
from citeweave.sources.saved_graphs import parse_saved_graphs, read_graph_folder
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import materialize, output_folder
from citeweave.storage.tables import write_tables

# Names and types of the fields returned for each record loaded with an inferred schema.
_REPORTED_TYPES = {
    "id": "string",
    "title": "string",
    "refs": "array<string>",
    "year": "string",
    "n_citation": "string",
    "volume": "string",
}


def load_delivery(files: DataFrame, output: str) -> DataFrame:
    """Overwrite table `papers` with a delivery's records, and `quarantine` with invalid files."""
    delivery = read_delivery(files, ANALYST_FIELDS)
    tables = write_tables(output, papers=delivery.records, quarantine=delivery.rejected)
    write_report(
        files.sparkSession,
        f"{output}/report.json",
        n_records=delivery.n_records,
        n_rejected_files=delivery.n_rejected,
    )
    return tables.read("papers")


def repair_damaged_files(files: DataFrame, output: str) -> DataFrame:
    """Rewrite recoverable records from corrupt files and return the `salvage_files` result."""
    salvaged = materialize(salvage_files(files))
    write_record_files(select_salvaged_records(salvaged), output)
    return salvaged


def split_dump(
    dump: ParsedDump, output: str, records_per_file: int = RECORDS_PER_FILE
) -> str:
    """Write a dump's records as small paper files, and `_report.json`. Returns their folder."""
    records_dir = write_record_files(dump.records, output, records_per_file)
    metrics = {"n_records": dump.n_records, "is_cut": dump.is_cut}
    write_report(dump.records.sparkSession, f"{output}/_report.json", **metrics)
    return records_dir


def load_with_inferred_schema(dump: ParsedDump, output: str) -> DataFrame:
    """Overwrite the `papers` table with a dump, inferring the schema from all of its records.

    `report.json` contains the schema and one sample record. Returns rows of kind `field` with
    (field, field_type, n_values), and of kind `record` with selected fields of each written row.
    """
    spark = dump.records.sparkSession
    with configured(spark, CASE_SENSITIVE):
        inferred = infer_table(dump.records)
        # Parquet requires at least one column, even if the inferred schema is empty.
        rows = inferred.rows.selectExpr(
            "*" if inferred.rows.columns else "string(NULL) AS id"
        )
        papers = write_tables(output, papers=rows).read("papers")
        write_report(
            spark,
            f"{output}/report.json",
            n_records=dump.n_records,
            is_cut=dump.is_cut,
            schema=dict(papers.dtypes),
            sample_records=[
                text for (text,) in papers.selectExpr("to_json(struct(*))").take(1)
            ],
        )
        columns = [
            inferred.field(json_key(name), dtype)
            for name, dtype in _REPORTED_TYPES.items()
        ]
        records = papers.select(columns).toDF(*_REPORTED_TYPES)
        return materialize(union_with_kind(field=inferred.fields(), record=records))


def repair_graphs(
    files: DataFrame, output: str, layout: Layout = Layout.FILE
) -> DataFrame:
    """Overwrite `<output>/graphs` with valid vertex and edge files for each input graph.

    Takes (file_name, body) rows. `rejected.json` lists the unreadable files, and `removed.json`
    counts the nodes and edges dropped from each graph. Returns (graph_name, kind, id, label,
    source, target) as read back from the output.
    """
    spark = files.sparkSession
    elements = materialize(parse_saved_graphs(files))
    deduplicated = materialize(deduplicate_elements(elements))
    nodes = deduplicated.filter("kind = 'node'").select("graph_name", "id", "label")
    edges = deduplicated.filter("kind = 'edge' AND NOT is_dangling")
    endpoints = edges.select("graph_name", "source", "target")
    rejected = elements.filter("kind = 'bad_file'").select("file_name")
    removed_counts = deduplicated.groupBy("graph_name").agg(
        expr("sum(if(kind = 'node', count - 1, 0)) AS n_nodes"),
        expr("sum(if(kind = 'edge', count - int(NOT is_dangling), 0)) AS n_edges"),
    )
    graphs_dir = f"{output}/graphs"
    run_concurrently(
        spark,
        lambda: write_json_pairs(graphs_dir, nodes, endpoints, layout),
        lambda: write_json_array(f"{output}/rejected.json", rejected),
        lambda: write_json_array(f"{output}/removed.json", removed_counts),
    )
    repaired = parse_saved_graphs(read_graph_folder(spark, graphs_dir))
    return repaired.filter("kind != 'file'").drop("file_name")


def _read_large_dump(spark: SparkSession, data_dir: str) -> ParsedDump:
    return read_dump(chunk_blocks(read_table(spark, data_dir, "large_dump")))


def load_paper_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a delivery into a typed table with the fourteen fields that analysts use.

    Files that are not valid JSON arrays yield no records and go to the `quarantine` table. A rerun
    overwrites both tables. Returns the `papers` table, including each record's source `file_name`.
    """
    return load_delivery(
        read_table(spark, data_dir, "dump_files"),
        output_folder(spark, output, "delivery"),
    )


def infer_paper_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a delivery's nested fields to detect new keys and type changes before loading.

    Keys are case-sensitive. Returns (path, json_type, n_values).
    """
    return profile_fields(read_table(spark, data_dir, "dump_files"))


def split_paper_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the collection into small JSON files that graph jobs can read in parallel.

    Each file is a complete array of at most 10,000 records with all their fields. Returns
    (file_name, id, title, year, refs) as read back from the files.
    """
    records_dir = write_paper_files(
        read_table(spark, data_dir, "papers"), output_folder(spark, output, "split")
    )
    return read_valid_files(spark, records_dir, GRAPH_FIELDS)


def split_large_dump(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Split a large, possibly truncated JSON array into small valid files using all executors.

    All keys and values are preserved, including unknown keys and mistyped values. Returns
    (file_name, id, title, refs, n_keys) as read back from the files.
    """
    output = output_folder(spark, output, "split")
    lines = spark.read.text(
        split_dump(_read_large_dump(spark, data_dir), output, records_per_file)
    )
    return lines.selectExpr(
        "_metadata.file_name",
        "explode(from_json(value, 'array<map<string, string>>')) AS record",
    ).selectExpr(
        "file_name",
        "record.id",
        "record.title",
        "from_json(record['references'], 'array<string>') AS refs",
        "bigint(size(record)) AS n_keys",
    )


def load_inferred_papers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a raw dump with an inferred schema to preserve mistyped values and new keys.

    Returns (kind, field, field_type, n_values, id, title, refs, year, n_citation, volume), with
    one row per field of the output table and one per record.
    """
    return load_with_inferred_schema(
        _read_large_dump(spark, data_dir), output_folder(spark, output, "inferred")
    )


def repair_cut_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover the complete records before the point of corruption in each truncated file.

    Writes them as valid paper files with all fields preserved. Returns (file_name, ordinal, id,
    title, year, refs).
    """
    files = read_table(spark, data_dir, "cut_files")
    return parse_salvaged_papers(
        repair_damaged_files(files, output_folder(spark, output, "repaired"))
    )


def repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in `cut_files` is intact, repaired or needs redelivery.

    Returns (file_name, status, n_records, n_bytes).
    """
    return build_salvage_report(salvage_files(read_table(spark, data_dir, "cut_files")))


def load_saved_graphs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load exported graphs (vertex/edge file pairs or single documents) into a DataFrame.

    Unreadable files are listed in `rejected.json`. Returns (graph_name, kind, id, label, source,
    target) for every node and edge, including duplicates.
    """
    elements = materialize(
        parse_saved_graphs(read_table(spark, data_dir, "saved_graphs"))
    )
    rejected = elements.filter("kind = 'bad_file'").select("file_name")
    write_json_array(
        f"{output_folder(spark, output, 'saved-graphs')}/rejected.json", rejected
    )
    return elements.filter("kind IN ('node', 'edge')").drop("file_name")


def check_saved_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation errors that would make a viewer reject each exported graph.

    Checks for unreadable files, duplicate nodes, duplicate edges and dangling edges (those with an
    endpoint missing from the graph). Returns one row per `graph_name`.
    """
    elements = parse_saved_graphs(read_table(spark, data_dir, "saved_graphs"))
    return count_graph_errors(deduplicate_elements(elements))


def mend_saved_graphs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Rewrite saved graphs of any layout as viewer-compatible vertex and edge files.

    Deduplicates nodes and edges, and drops dangling edges and graphs without nodes. Returns
    (graph_name, kind, id, label, source, target) as read back from the output.
    """
    files = read_table(spark, data_dir, "saved_graphs")
    return repair_graphs(files, output_folder(spark, output, "mended"), layout)
