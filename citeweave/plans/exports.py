"""Jobs that build citation graphs from delivered paper files and export them for graph viewers."""

from collections.abc import Callable
from dataclasses import replace
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from citeweave.functions.ids import IdFunction, vertex_id
from citeweave.operators.components import open_graph_labels, with_clusters
from citeweave.operators.graph import (
    Graph,
    citation_edges,
    build_closed_graph,
    filter_by_degree,
    known_ids,
    paper_vertices,
    reference_edges,
    union_with_kind,
)
from citeweave.operators.joins import skew_join, restrict_edges, join_on_endpoint
from citeweave.schema import ANALYST_FIELDS
from citeweave.session import run_concurrently
from citeweave.sinks import viewers
from citeweave.sinks.documents import (
    Document,
    Layout,
    write_csv,
    write_fixed_text,
    write_json_array,
)
from citeweave.sinks.graph_tables import write_graph_tables
from citeweave.sinks.member_lists import (
    LIST_BOUNDS,
    read_member_lists,
    write_member_lists,
)
from citeweave.sinks.reports import write_report
from citeweave.sources.deliveries import read_paper_records, read_delivery
from citeweave.sources.tables import read_graph_tables, read_table
from citeweave.storage.scratch import materialize, output_folder, write_snapshot

MIN_COMPONENT_SIZE = 50
N_REPORTED = 10

_STYLE_SCHEMA = "color string, size bigint"


class Mode(StrEnum):
    """Export granularity: one vertex per paper, or one per connected component."""

    WHOLE = "whole"
    COMPONENTS = "components"


class Format(StrEnum):
    """Output file format: JSON arrays or semicolon-delimited CSV."""

    JSON = "json"
    CSV = "csv"


class _ExportResult(NamedTuple):
    """A job's output rows and the metrics to include in its report."""

    rows: DataFrame
    figures: dict


def _run(
    files: DataFrame, prefix: str, job: Callable[[DataFrame], _ExportResult]
) -> DataFrame:
    """Parse a delivery and run a job on its records.

    In addition to the job's output, writes the invalid input file names to `_rejected.json` and
    the metrics to `_report.json`.
    """
    spark = files.sparkSession
    delivery = read_delivery(files)
    result, _ = run_concurrently(
        spark,
        lambda: job(delivery.records),
        lambda: write_json_array(
            f"{prefix}_rejected.json", delivery.rejected.select("file_name")
        ),
    )
    counts = {"n_records": delivery.n_records, "n_rejected_files": delivery.n_rejected}
    write_report(spark, f"{prefix}_report.json", **counts, **result.figures)
    return result.rows


def _write_whole_json(
    graph: Graph, prefix: str, min_degree: int, layout: Layout
) -> _ExportResult:
    """Write the degree-filtered graph as JSON, omitting untitled vertices but not their edges."""
    filtered_graph = filter_by_degree(graph, min_degree)
    vertices = write_snapshot(filtered_graph.vertices)
    nodes = viewers.filter_titled_vertices(vertices.rows).selectExpr(
        "vid AS id", "title AS label"
    )
    edges = viewers.select_edge_endpoints(filtered_graph.edges)
    vertex_file, edge_file = viewers.write_json_pair(prefix, nodes, edges, layout)
    exported = union_with_kind(
        vertex=vertex_file.read_json_records("id bigint, label string"),
        edge=edge_file.read_json_records("source bigint, target bigint"),
    )
    return _ExportResult(
        exported, {"n_vertices": vertices.count, "n_edges": edge_file.counts[0]}
    )


def _write_whole_csv(
    graph: Graph, prefix: str, min_degree: int, layout: Layout
) -> _ExportResult:
    """Write the degree-filtered graph as CSV.

    Vertices are keyed by title, so untitled vertices and their edges are dropped.
    """
    graph = graph.with_stored_edges()
    labels = materialize(
        viewers.get_vertex_labels(filter_by_degree(graph, min_degree).vertices)
    )
    ids = labels.selectExpr("label AS id")
    edges = viewers.label_edge_endpoints(graph.edges, labels)
    vertex_file, edge_file = viewers.write_csv_pair(prefix, ids, edges, layout)
    exported = union_with_kind(
        metadata=vertex_file.read_csv(f"id string, {_STYLE_SCHEMA}"),
        edge=edge_file.read_csv("source string, target string"),
    )
    return _ExportResult(
        exported, {"n_vertices": vertex_file.counts[0], "n_edges": edge_file.counts[0]}
    )


def _write_overview(
    ids: DataFrame, prefix: str, file_format: Format, layout: Layout
) -> Document:
    """Write one vertex per component and an empty edge list, as no edge spans two components."""
    if file_format is Format.JSON:
        write_fixed_text(ids.sparkSession, f"{prefix}_edges.json", "[]\n", layout)
        return write_json_array(f"{prefix}_vertices.json", ids, layout)
    write_fixed_text(
        ids.sparkSession, f"{prefix}_cc_edges.csv", "source;target\n", layout
    )
    return write_csv(
        f"{prefix}_cc_metadata.csv", viewers.add_style_columns(ids), layout
    )


def _write_components(
    graph: Graph, prefix: str, file_format: Format, min_size: int, layout: Layout
) -> _ExportResult:
    """Write the components with at least `min_size` vertices, along with their member lists.

    Papers that share a vid may each have a vertex row; all of them are listed as members.
    """
    papers = with_clusters(graph.vertices.select("vid", "paper_id"), graph.edges).rows
    agg_exprs = "min(vid) AS component_id", "count(DISTINCT vid) AS size", *LIST_BOUNDS
    components = materialize(papers.groupBy("cluster").agg(*map(expr, agg_exprs)))
    large_components = components.filter(f"size >= {min_size}")

    ids = large_components.selectExpr("component_id AS id")
    members = skew_join(
        papers.filter("paper_id IS NOT NULL"), large_components, "cluster"
    ).select("component_id", "paper_id", "first_id", "last_id")
    ranking = components.select("component_id", "size").orderBy(
        desc("size"), "component_id"
    )
    vertex_file, members_file, top_components = run_concurrently(
        papers.sparkSession,
        lambda: _write_overview(ids, prefix, file_format, layout),
        lambda: write_member_lists(
            f"{prefix}_components.json", members, "componentId", layout
        ),
        lambda: ranking.take(N_REPORTED),
    )

    exported_members = read_member_lists(members_file).toDF("component_id", "paper_id")
    if file_format is Format.JSON:
        exported = skew_join(
            exported_members, large_components, "component_id", "left"
        ).selectExpr("paper_id", "component_id", "size AS n_vertices")
    else:
        member_counts = (
            exported_members.groupBy("component_id").count().toDF("id", "n_papers")
        )
        exported = vertex_file.read_csv(f"id bigint, {_STYLE_SCHEMA}").join(
            member_counts, "id", "left"
        )
    metrics = {
        "largest_components": [row.asDict() for row in top_components],
        "n_components_kept": vertex_file.counts[0],
    }
    return _ExportResult(exported, metrics)


def _write_graph(
    graph: Graph,
    prefix: str,
    mode: Mode,
    file_format: Format,
    threshold: int,
    layout: Layout,
) -> _ExportResult:
    if mode is Mode.COMPONENTS:
        return _write_components(graph, prefix, file_format, threshold, layout)
    write = _write_whole_json if file_format is Format.JSON else _write_whole_csv
    return write(graph, prefix, threshold, layout)


def export_graph(
    graph: Graph,
    prefix: str,
    mode: Mode | str = Mode.WHOLE,
    file_format: Format | str = Format.JSON,
    threshold: int = 0,
    valid_ids: DataFrame | None = None,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Export an existing graph under the path `prefix` and return the rows read back.

    Mode `whole` keeps vertices with degree at least `threshold` and returns the exported elements.
    Mode `components` keeps components with at least `threshold` vertices and also writes their
    member lists. It returns (paper_id, component_id, n_vertices) per member for JSON, and (id,
    color, size, n_papers) per component for CSV. If the single-column DataFrame `valid_ids` is
    given, only edges with both endpoints in it are used. Writes metrics to `<prefix>_report.json`.
    """
    if valid_ids is not None:
        graph = replace(
            graph, edges=restrict_edges(graph.edges, valid_ids), has_stored_edges=False
        )
    result = _write_graph(
        graph, prefix, Mode(mode), Format(file_format), threshold, layout
    )
    write_report(graph.edges.sparkSession, f"{prefix}_report.json", **result.figures)
    return result.rows


def export_delivery(
    files: DataFrame,
    prefix: str,
    mode: Mode | str,
    file_format: Format | str,
    threshold: int,
    id_fn: IdFunction = vertex_id,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Build a citation graph from (file_name, body) rows and export it as in `export_graph`."""
    mode, file_format = Mode(mode), Format(file_format)

    def export_records(records: DataFrame) -> _ExportResult:
        if mode is Mode.COMPONENTS:
            ids = materialize(known_ids(records, id_fn))
            graph = Graph(ids, citation_edges(records, id_fn, ids))
        else:
            graph = build_closed_graph(records, id_fn)
        return _write_graph(graph, prefix, mode, file_format, threshold, layout)

    return _run(files, prefix, export_records)


def export_positioned(
    files: DataFrame,
    prefix: str,
    id_fn: IdFunction = vertex_id,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Write `<prefix>.json` with one positioned node per record and return the exported elements.

    A reference becomes an edge if its vertex id matches an existing node.
    """

    def export_records(records: DataFrame) -> _ExportResult:
        nodes = paper_vertices(records, id_fn)
        edges = join_on_endpoint(
            reference_edges(records, id_fn),
            nodes.select("vid").distinct(),
            "dst",
            "left_semi",
        )
        document = viewers.write_positioned_document(
            f"{prefix}.json", Graph(nodes, edges), layout
        )
        schema = "id string, label string, x double, y double, size bigint, source bigint, target bigint"
        elements = document.read_json_records(schema).selectExpr(
            "if(source IS NULL, 'node', 'edge') AS kind",
            "bigint(if(source IS NULL, id, NULL)) AS node_id",
            "label",
            "x",
            "y",
            "size",
            "if(source IS NULL, NULL, id) AS edge_id",
            "source",
            "target",
        )
        return _ExportResult(
            elements, {"n_nodes": document.counts[0], "n_edges": document.counts[1]}
        )

    return _run(files, prefix, export_records)


def export_node_link(
    files: DataFrame,
    prefix: str,
    id_fn: IdFunction = vertex_id,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Write the unfiltered graph to `<prefix>.json` in node-link format and return its elements."""

    def export_records(records: DataFrame) -> _ExportResult:
        graph = build_closed_graph(records, id_fn)
        document = viewers.write_node_link_document(f"{prefix}.json", graph, layout)
        node_schema = "id bigint, paperId string, title string, year bigint"
        link_schema = "source bigint, target bigint, relationship string"
        elements = (
            document.read_json_records(f"{node_schema}, {link_schema}")
            .withColumnRenamed("paperId", "paper_id")
            .selectExpr("if(source IS NULL, 'node', 'link') AS kind", "*")
        )
        return _ExportResult(
            elements, {"n_nodes": document.counts[0], "n_links": document.counts[1]}
        )

    return _run(files, prefix, export_records)


def label_open_graph(
    files: DataFrame, prefix: str, id_fn: IdFunction = vertex_id
) -> DataFrame:
    """Label each record with its connected component, including paths through missing papers.

    The report previews the delivery with its schema, one sample record and ten labelled records.
    Returns (component_id, paper_id, title, year).
    """

    def label_records(records: DataFrame) -> _ExportResult:
        labelled = open_graph_labels(
            paper_vertices(records, id_fn), reference_edges(records, id_fn)
        )
        labelled = materialize(
            labelled.select("component_id", "paper_id", "title", "year")
        )
        wide_records = read_paper_records(files, ANALYST_FIELDS)
        report_fields = {
            "schema": dict(wide_records.dtypes),
            "sample_records": [
                row.asDict(recursive=True) for row in wide_records.take(1)
            ],
            "labelled_records": [row.asDict() for row in labelled.take(N_REPORTED)],
        }
        return _ExportResult(labelled, report_fields)

    return _run(files, prefix, label_records)


def _prepare_export(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, str]:
    return (
        read_table(spark, data_dir, "dump_files"),
        f"{output_folder(spark, output, 'export')}/graph",
    )


def export_components_json(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    id_fn: IdFunction = vertex_id,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Export a delivery's components with at least 50 vertices as JSON. This is the main job.

    Writes `graph_vertices.json` (one node per component), `graph_edges.json` (empty, because no
    citation spans two components) and `graph_components.json` (the member lists). Returns
    (paper_id, component_id, n_vertices) for each member.
    """
    files, prefix = _prepare_export(spark, data_dir, output)
    return export_delivery(
        files, prefix, Mode.COMPONENTS, Format.JSON, MIN_COMPONENT_SIZE, id_fn, layout
    )


def export_components_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    id_fn: IdFunction = vertex_id,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Export a delivery's components with at least 50 vertices as semicolon-delimited CSV.

    Writes `graph_cc_metadata.csv`, `graph_cc_edges.csv` and `graph_components.json` (the member
    lists). Returns the metadata rows (id, color, size), each with its member count `n_papers`.
    """
    files, prefix = _prepare_export(spark, data_dir, output)
    return export_delivery(
        files, prefix, Mode.COMPONENTS, Format.CSV, MIN_COMPONENT_SIZE, id_fn, layout
    )


def export_whole_graph_json(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    id_fn: IdFunction = vertex_id,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Export a delivery's papers with degree at least 3, and the edges between them, as JSON.

    The filter makes the graph small enough to render in a browser. Writes `graph_vertices.json`
    and `graph_edges.json`, and returns their elements as (kind, id, label, source, target).
    """
    files, prefix = _prepare_export(spark, data_dir, output)
    return export_delivery(files, prefix, Mode.WHOLE, Format.JSON, 3, id_fn, layout)


def export_whole_graph_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    id_fn: IdFunction = vertex_id,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Export a delivery's papers with degree at least 5 for viewers that key nodes by label.

    Writes `graph_metadata.csv` and `graph_edges.csv` with cleaned titles in place of ids, and
    returns their rows as (kind, id, color, size, source, target).
    """
    files, prefix = _prepare_export(spark, data_dir, output)
    return export_delivery(files, prefix, Mode.WHOLE, Format.CSV, 5, id_fn, layout)


def export_positioned_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    id_fn: IdFunction = vertex_id,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Export a delivery for viewers that need node positions and edge ids.

    Writes `graph.json` with one randomly positioned node per record, and returns its elements as
    (kind, node_id, label, x, y, size, edge_id, source, target).
    """
    return export_positioned(*_prepare_export(spark, data_dir, output), id_fn, layout)


def export_node_link_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    id_fn: IdFunction = vertex_id,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Export a delivery's unfiltered graph as one node-link document with ids, titles and years.

    Writes `graph.json` and returns its elements as (kind, id, paper_id, title, year, source,
    target, relationship).
    """
    return export_node_link(*_prepare_export(spark, data_dir, output), id_fn, layout)


def label_open_graph_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    id_fn: IdFunction = vertex_id,
) -> DataFrame:
    """Label each delivered record with its component, including paths through missing papers.

    A delivery is only a subset of the literature, so two records that cite the same missing paper
    are still related. Returns (component_id, paper_id, title, year).
    """
    return label_open_graph(*_prepare_export(spark, data_dir, output), id_fn)


def export_stored_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    id_fn: IdFunction = vertex_id,
    layout: Layout = Layout.FILE,
) -> DataFrame:
    """Save the collection's graph as tables, then export JSON and CSV using only those tables.

    Writes the `vertices` and `edges` tables, JSON vertex and edge files with numeric ids, and CSV
    equivalents keyed by cleaned titles. Returns the exported elements as (format, kind, id, label,
    source, target).
    """
    output_dir = output_folder(spark, output, "export")
    write_graph_tables(
        output_dir, build_closed_graph(read_table(spark, data_dir, "papers"), id_fn)
    )
    graph = read_graph_tables(spark, output_dir)
    prefix = f"{output_dir}/graph"
    json_rows, csv_rows = (
        export_graph(graph, prefix, file_format=fmt, layout=layout) for fmt in Format
    )
    return json_rows.selectExpr(
        "'json' AS format",
        "kind",
        *(f"string({name}) AS {name}" for name in json_rows.columns[1:]),
    ).union(
        csv_rows.selectExpr(
            "'csv'",
            "if(kind = 'edge', kind, 'vertex')",
            "id",
            "NULL",
            "source",
            "target",
        )
    )
