"""Persist a graph as tables for downstream analysis and export jobs."""

from citeweave.operators.graph import Graph, validate_edge_endpoints
from citeweave.storage.tables import TableSet


def write_graph_tables(folder: str, graph: Graph) -> Graph:
    """Overwrite `vertices` and `edges` in one transaction and return the persisted graph.

    The transaction is aborted if the graph has dangling edges.
    """
    tables = TableSet(graph.edges.sparkSession, folder)
    with tables.transaction():
        written_dfs = tables.replace_all(vertices=graph.vertices, edges=graph.edges)
        persisted_graph = Graph(*written_dfs, has_stored_edges=True)
        validate_edge_endpoints(persisted_graph)
    return persisted_graph
