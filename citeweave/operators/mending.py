"""Deduplicate and validate the element rows of saved graphs so that viewers can load them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import materialize


def deduplicate_elements(elements: DataFrame) -> DataFrame:
    """Deduplicate rows of (graph_name, kind, id, label, source, target).

    Each node keeps its smallest label. Adds `count`, the number of merged rows, and `is_dangling`,
    which flags edges with an endpoint that is not a node in the same graph.
    """
    deduplicated = materialize(
        elements.groupBy("graph_name", "kind", "id", "source", "target").agg(
            expr("min(label) AS label"), expr("count(1) AS count")
        )
    )
    nodes = deduplicated.filter("kind = 'node'")
    joined = deduplicated
    for end in ("source", "target"):
        node_lookup = nodes.selectExpr(
            "graph_name", f"id AS {end}", f"true AS has_{end}"
        )
        joined = skew_join(joined, node_lookup, ["graph_name", end], "left")
    missing_endpoint = "has_source IS NULL OR has_target IS NULL"
    return joined.selectExpr(
        *deduplicated.columns, f"kind = 'edge' AND ({missing_endpoint}) AS is_dangling"
    )


def count_graph_errors(elements: DataFrame) -> DataFrame:
    """Count the elements and validation errors per graph in `deduplicate_elements` output."""
    return elements.groupBy("graph_name").agg(
        expr("sum(if(kind = 'bad_file', count, 0)) AS n_bad_files"),
        expr("sum(if(kind = 'node', count, 0)) AS n_nodes"),
        expr("sum(if(kind = 'edge', count, 0)) AS n_edges"),
        expr("sum(if(kind = 'node', count - 1, 0)) AS n_repeated_nodes"),
        expr("sum(if(kind = 'edge', count - 1, 0)) AS n_repeated_edges"),
        expr("sum(if(is_dangling, count, 0)) AS n_dangling_edges"),
    )
