"""Export formats for graph viewers. `prefix` is the path prefix of each output file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, monotonically_increasing_id

from citeweave.functions.codecs import to_json_record
from citeweave.functions.display import (
    POSITIONED_NODE_SIZE,
    metadata_style,
    random_position,
)
from citeweave.functions.text import safe_file_name, sanitize_title
from citeweave.operators.graph import Graph
from citeweave.operators.joins import with_both_ends
from citeweave.operators.ranking import number_rows
from citeweave.session import run_concurrently
from citeweave.sinks.documents import (
    Document,
    Layout,
    write_csv,
    write_json_array,
    write_json_object,
)
from citeweave.sinks.task_files import write_named_arrays
from citeweave.storage.files import published_folder


def filter_titled_vertices(vertices: DataFrame) -> DataFrame:
    """Return vertices with a non-null paper ID and title. Empty titles are kept."""
    return vertices.filter("paper_id IS NOT NULL AND title IS NOT NULL")


def select_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return edge endpoints as (source, target), the column names that viewers expect."""
    return edges.selectExpr("src AS source", "dst AS target")


def get_vertex_labels(vertices: DataFrame) -> DataFrame:
    """Return (vid, label) for each titled vertex, using its sanitized title as the label."""
    return filter_titled_vertices(vertices).select(
        "vid", sanitize_title("title").alias("label")
    )


def label_edge_endpoints(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels from `get_vertex_labels`.

    Returns (source, target). Edges with an unlabelled endpoint are dropped.
    """
    return with_both_ends(edges, labels).selectExpr(
        "src_label AS source", "dst_label AS target"
    )


def assign_edge_ids(edges: DataFrame, by_ends: bool = False) -> DataFrame:
    """Return (id, source, target) with IDs `e0`, `e1`, ...

    With `by_ends`, persisted edges are first sorted by endpoint, so IDs are deterministic across
    runs. Duplicate edges get a unique tiebreaker, since equal keys would all land in one partition.
    """
    endpoints = select_edge_endpoints(edges)
    sort_keys = []
    if by_ends:
        endpoints = endpoints.withColumn("copy", monotonically_increasing_id())
        sort_keys = endpoints.columns
    numbered = number_rows(endpoints, sort_keys, "number").rows
    return numbered.selectExpr("concat('e', number) AS id", "source", "target")


def assign_node_positions(vertices: DataFrame, seed: int = 0) -> DataFrame:
    """Return (id, label, x, y, size) with seeded random canvas coordinates."""
    nodes = vertices.selectExpr("vid AS id", "title AS label").withColumns(
        random_position("id", seed)
    )
    return nodes.withColumn("size", lit(POSITIONED_NODE_SIZE).cast("long"))


def add_style_columns(nodes: DataFrame) -> DataFrame:
    """Add the `color` and `size` columns used in metadata files."""
    return nodes.withColumns(metadata_style())


def write_json_pair(
    prefix: str, nodes: DataFrame, edges: DataFrame, layout: Layout = Layout.FILE
) -> list[Document]:
    """Write `_vertices.json` and `_edges.json`, with the columns of the frames as keys."""
    return run_concurrently(
        nodes.sparkSession,
        lambda: write_json_array(f"{prefix}_vertices.json", nodes, layout),
        lambda: write_json_array(f"{prefix}_edges.json", edges, layout),
    )


def write_json_pairs(
    folder: str, nodes: DataFrame, edges: DataFrame, layout: Layout = Layout.FILE
) -> None:
    """Overwrite `folder` with vertex and edge JSON files for each `graph_name` that has nodes.

    The remaining columns become JSON keys. Each file or directory of part files is named with
    `safe_file_name`, and large outputs are written by multiple tasks.
    """
    vertex_file, edge_file = (
        safe_file_name(concat("graph_name", lit(f"_{kind}.json")))
        for kind in ("vertices", "edges")
    )
    elements = (
        nodes.select(vertex_file, to_json_record(*nodes.drop("graph_name").columns))
        .union(
            edges.select(edge_file, to_json_record(*edges.drop("graph_name").columns))
        )
        .union(nodes.select("graph_name").distinct().select(edge_file, lit(None)))
    )
    with published_folder(nodes.sparkSession, folder) as staging:
        write_named_arrays(elements, staging.path, Layout(layout) is Layout.PARTS)


def write_csv_pair(
    prefix: str, ids: DataFrame, edges: DataFrame, layout: Layout = Layout.FILE
) -> list[Document]:
    """Write `_metadata.csv` (id;color;size) for a one-column frame, and `_edges.csv`."""
    return run_concurrently(
        ids.sparkSession,
        lambda: write_csv(
            f"{prefix}_metadata.csv", add_style_columns(ids.toDF("id")), layout
        ),
        lambda: write_csv(f"{prefix}_edges.csv", edges, layout),
    )


def write_positioned_document(
    path: str, graph: Graph, layout: Layout = Layout.FILE, seed: int = 0
) -> Document:
    """Write {nodes: [{id, label, x, y, size}], edges: [{id, source, target}]}."""
    nodes = assign_node_positions(graph.vertices, seed)
    return write_json_object(
        path, layout, nodes=nodes, edges=assign_edge_ids(graph.edges)
    )


def write_node_link_document(
    path: str, graph: Graph, layout: Layout = Layout.FILE
) -> Document:
    """Write {nodes: [{id, paperId, title, year}], links: [{source, target, relationship}]}."""
    return write_json_object(
        path,
        layout,
        nodes=graph.vertices.selectExpr(
            "vid AS id", "paper_id AS paperId", "title", "year"
        ),
        links=graph.edges.selectExpr("src AS source", "dst AS target", "relationship"),
    )
