"""Readers for graphs exported for a viewer, as a pair of JSON array files or a single document."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    regexp_extract,
    struct,
    substr,
    transform,
    when,
)

from citeweave.functions.codecs import with_parsed_json
from citeweave.functions.text import percent_decode
from citeweave.sources.files import read_text_files
from citeweave.storage.files import FileSystem

_FILE_NAME_PATTERN = r"(?s)\A(.*?)(_vertices|_edges|)\.json(/part-[^/]*\.json)?\z"

_NODE_SCHEMA = "id bigint, label string, title string"
_EDGE_SCHEMA = "source bigint, target bigint"
_DOCUMENT_SCHEMA = f"nodes array<struct<{_NODE_SCHEMA}>>, edges array<struct<{_EDGE_SCHEMA}>>, links array<struct<{_EDGE_SCHEMA}>>"
_ELEMENT_TYPES = {
    "id": "bigint",
    "label": "string",
    "source": "bigint",
    "target": "bigint",
}


def _element_struct(kind: str, **values: Column) -> Column:
    """Build an output row as a struct, filling missing fields with typed nulls."""
    fields = [
        values[name].alias(name) if name in values else expr(f"{type_}(NULL) AS {name}")
        for name, type_ in _ELEMENT_TYPES.items()
    ]
    return struct(expr(f"'{kind}' AS kind"), *fields)


def _node_struct(node: Column) -> Column:
    return _element_struct(
        "node", id=node["id"], label=coalesce(node["label"], node["title"])
    )


def _edge_struct(edge: Column) -> Column:
    return _element_struct("edge", source=edge["source"], target=edge["target"])


def _null_if_any_null(array_expr: str) -> Column:
    """Return the array, or null if any of its elements is null."""
    return expr(
        f"if(forall({array_expr}, item -> item IS NOT NULL), {array_expr}, NULL)"
    )


def parse_saved_graphs(files_df: DataFrame) -> DataFrame:
    """Parse (file_name, body) rows into node and edge rows.

    `G_vertices.json` and `G_edges.json` are arrays; any other `G.json` is an object with `nodes`
    and either `edges` or `links`. Each may also be a directory of part files in the same format.
    Every file yields its `node` and `edge` rows plus one row of kind `file`, or only a `bad_file`
    row if it is not valid JSON in the expected format. Returns (file_name, graph_name, kind, id,
    label, source, target).
    """
    graph_files_df = (
        files_df.filter(col("file_name").rlike(_FILE_NAME_PATTERN))
        .withColumn("graph_name", regexp_extract("file_name", _FILE_NAME_PATTERN, 1))
        .withColumn("role", regexp_extract("file_name", _FILE_NAME_PATTERN, 2))
        .withColumn("object_text", expr("if(role = '', body, NULL)"))
        .withColumn("array_text", expr("if(role != '', body, NULL)"))
    )
    parsed_df = with_parsed_json(
        graph_files_df, "object_text", "document", _DOCUMENT_SCHEMA, is_array=False
    )
    parsed_df = with_parsed_json(
        parsed_df,
        "array_text",
        "items",
        f"{_NODE_SCHEMA}, {_EDGE_SCHEMA}",
        is_array=True,
    )

    document_elements = concat(
        transform(_null_if_any_null("document.nodes"), _node_struct),
        transform(
            _null_if_any_null("coalesce(document.edges, document.links)"), _edge_struct
        ),
    )
    graph_elements = (
        when(
            expr("role = '_vertices'"),
            transform(_null_if_any_null("items"), _node_struct),
        )
        .when(
            expr("role = '_edges'"), transform(_null_if_any_null("items"), _edge_struct)
        )
        .otherwise(document_elements)
    )
    elements = coalesce(
        concat(array(_element_struct("file")), graph_elements),
        array(_element_struct("bad_file")),
    )
    return parsed_df.select("file_name", "graph_name", inline(elements))


def read_graph_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as (file_name, body), with percent-decoded relative names."""
    root = (
        unquote(FileSystem(spark, folder).uri(folder)).replace(":///", ":/").rstrip("/")
    )
    relative_path = substr("file_name", lit(len(root) + 2))
    files_df = read_text_files(spark, folder, is_nested=True)
    return files_df.withColumn("file_name", percent_decode(relative_path))
