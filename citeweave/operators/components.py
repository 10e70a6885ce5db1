"""Connected components by iterative graph contraction.

Each pass shuffles a vertex's edges to one task (or several, for a hub). The task finds its local
clusters of connected vertices and labels each with its member of lowest random priority. Clusters
that share a vertex are linked, and those links form the smaller graph for the next pass. As
in randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020), a pass is expected to remove a constant fraction of the vertices regardless of topology, so
even a long chain takes a logarithmic number of passes. Merging within tasks only speeds up
convergence.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, desc, expr

from citeweave.errors import NotConvergedError
from citeweave.operators.citations import CitationNetwork
from citeweave.operators.graph import INTER_COMPONENT, Graph, degrees
from citeweave.operators.joins import skew_join
from citeweave.operators.ranking import number_rows
from citeweave.storage.scratch import Snapshot, materialize, write_snapshot

# A task merges about this many edges at a time, or fewer if long ids hit the byte limit first.
# Merging uses several times a chunk's size, so this bounds worker memory regardless of input size.
EDGES_PER_CHUNK = 200_000
BYTES_PER_CHUNK = 8 << 20

# Hash buckets per chunk of links. With smaller buckets, links would be too scattered to merge well.
LOTS_PER_CHUNK = 10

MAX_PASSES = 100


@dataclass(frozen=True)
class Components:
    """The connected components of a graph.

    `members` maps each `vid` to a `cluster`, an arbitrary representative vertex of its component.
    """

    members: DataFrame
    n_vertices: int

    def _clusters(self) -> DataFrame:
        return self.members.groupBy("cluster").agg(
            expr("min(vid) AS component_id"), expr("count(1) AS size")
        )

    def sizes(self, min_size: int = 1) -> DataFrame:
        """List the components with at least `min_size` vertices, identified by their smallest vid.

        Returns (component_id, size).
        """
        return (
            self._clusters()
            .filter(f"size >= {min_size}")
            .select("component_id", "size")
        )

    def labels(self, min_size: int = 1) -> DataFrame:
        """Label the vertices in components with at least `min_size` vertices.

        Returns (vid, component_id, size).
        """
        large_clusters = self._clusters().filter(f"size >= {min_size}")
        return skew_join(self.members, large_clusters, "cluster").select(
            "vid", "component_id", "size"
        )

    def largest(self, k: int) -> DataFrame:
        """List the `k` largest components, breaking ties by smallest id.

        Returns (component_id, size).
        """
        return self.sizes().orderBy(desc("size"), "component_id").limit(k)


def _min_vertex_labels(
    n_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label vertices 0 to n - 1 with the smallest vertex in their component, using union-find."""
    parent = np.arange(n_vertices)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parent


def _merge_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Index a chunk's vertices by priority and find local components. Returns (vid, cluster)."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    src_priority = edges["src_priority"].to_numpy()
    dst_priority = edges["dst_priority"].to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate([src_priority, dst_priority])
    order = np.argsort(priority)
    vertices = endpoints.dictionary.take(order)
    src, dst = np.split(np.argsort(order)[codes], 2)
    cluster = _min_vertex_labels(len(vertices), src, dst)
    # Each edge goes to two tasks. Only one emits its `dst`, to keep the link count from growing.
    should_emit = np.zeros(len(vertices), bool)
    should_emit[src] = should_emit[dst[src_priority <= dst_priority]] = True
    return pa.record_batch(
        {
            "vid": vertices.filter(should_emit),
            "cluster": vertices.take(cluster[should_emit]),
        }
    )


def _merge_batches(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges, n_bytes = [], 0, 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        n_bytes += batch.nbytes
        if n_edges >= edges_per_chunk or n_bytes >= BYTES_PER_CHUNK:
            yield _merge_chunk(pa.Table.from_batches(chunk))
            chunk, n_edges, n_bytes = [], 0, 0
    if n_edges:
        yield _merge_chunk(pa.Table.from_batches(chunk))


def _contract_edges(
    edges: DataFrame, seed: int, partition_key: str = "src"
) -> Snapshot:
    """Run one contraction pass, co-locating edges by `partition_key` except in skewed partitions.

    Writes a snapshot with a (vid, cluster, home) row for each cluster a vertex was assigned to,
    where `home` is the smallest of those clusters.
    """
    id_type = edges.schema["src"].dataType.simpleString()
    merge = functools.partial(_merge_batches, EDGES_PER_CHUNK)
    priorities = [
        f"xxhash64({endpoint}, {seed}) AS {endpoint}_priority"
        for endpoint in ("src", "dst")
    ]
    # Sort so that a retried task produces the same chunks and clusters. Links would break if
    # downstream tasks read inconsistent output from two attempts after an executor is lost.
    clusters = (
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        .withColumn("lot", expr(f"hash({partition_key})"))
        .hint("rebalance", "lot")
        .sortWithinPartitions("src", "dst")
        .selectExpr("src", "dst", *priorities)
        .mapInArrow(merge, f"vid {id_type}, cluster {id_type}")
    )
    # A chunk emits a vertex at most once, so even a hub has only one row per chunk in this window.
    vertex_window = "OVER (PARTITION BY vid ORDER BY cluster)"
    assignments = clusters.selectExpr(
        "*",
        f"min(cluster) {vertex_window} AS home",
        f"lag(cluster) {vertex_window} AS previous",
    )
    deduplicated = assignments.filter("cluster IS DISTINCT FROM previous").drop(
        "previous"
    )
    return write_snapshot(deduplicated, n_links="count(nullif(cluster, home))")


def _resolve_clusters(df: DataFrame, passes: list[Snapshot]) -> DataFrame:
    """Resolve each row's `home` to its final `cluster`, joining the last (smallest) pass first."""
    *mappings, resolved = df, *(
        p.rows.filter("cluster = home").select("vid", "home") for p in passes
    )
    for mapping in reversed(mappings):
        joined = skew_join(mapping, resolved.toDF("home", "later"), "home", "left")
        resolved = joined.selectExpr(
            "* EXCEPT (home, later)", "coalesce(later, home) AS home"
        )
    return resolved.withColumnRenamed("home", "cluster")


def _contract_until_converged(edges: DataFrame, max_passes: int) -> list[Snapshot]:
    passes = [_contract_edges(edges, seed=0)]
    while n_links := passes[-1].figures["n_links"]:
        if len(passes) >= max_passes:
            raise NotConvergedError(
                f"components were still merging after {max_passes} passes"
            )
        links = passes[-1].rows.selectExpr("cluster AS src", "home AS dst")
        partition_key = (
            f"pmod(xxhash64(src), {-(-LOTS_PER_CHUNK * n_links // EDGES_PER_CHUNK)})"
        )
        passes.append(
            _contract_edges(
                links.filter("src != dst").distinct(), len(passes), partition_key
            )
        )
    return passes


def with_clusters(
    df: DataFrame, edges: DataFrame, max_passes: int = MAX_PASSES
) -> Snapshot:
    """Snapshot `df` with a `cluster` column identifying the connected component of each `vid`.

    `edges` has columns (src, dst). A vertex may have several rows in `df`, or none.
    """
    passes = _contract_until_converged(edges.filter("src != dst"), max_passes)
    members = write_snapshot(
        _resolve_clusters(df.selectExpr("*", "vid AS home"), passes)
    )
    for snapshot in passes:
        snapshot.discard()
    return members


def find_components(
    ids: DataFrame, edges: DataFrame, max_passes: int = MAX_PASSES
) -> Components:
    """Find the connected components of (src, dst) edges, ignoring direction.

    `ids` has a single column of distinct vertex ids, which may be numbers or strings.
    """
    members = with_clusters(ids.toDF("vid"), edges, max_passes)
    return Components(members.rows, members.count)


def graph_components(graph: Graph) -> Components:
    """Find the connected components of a graph. Each isolated vertex is its own component."""
    return find_components(graph.vertices.select("vid"), graph.edges)


def open_graph_labels(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `component_id` of each record's `vid`, allowing edges to vids that have no record.

    Such a vid can also be a component's id. The edges are evaluated once and not materialized,
    since the first pass already outputs all their endpoints.
    """
    passes = _contract_until_converged(edges, MAX_PASSES)
    endpoints = passes[0].rows.filter("cluster = home").select("vid", "home")
    members = materialize(_resolve_clusters(endpoints, passes[1:]))
    component_ids = members.groupBy("cluster").agg(expr("min(vid) AS component_id"))
    labels = skew_join(members, component_ids, "cluster").drop("cluster")
    return skew_join(records, labels, "vid", "left").withColumn(
        "component_id", coalesce("component_id", "vid")
    )


def giant_component(network: CitationNetwork) -> DataFrame:
    """Return (node) for the members of a network's largest component."""
    members = find_components(network.nodes, network.links.directed()).members
    sizes = members.groupBy("cluster").agg(
        expr("count(1) AS size"), expr("min(vid) AS first_node")
    )
    largest = sizes.orderBy(desc("size"), "first_node").limit(1)
    return members.join(broadcast(largest), "cluster", "left_semi").selectExpr(
        "vid AS node"
    )


def label_records(
    records: DataFrame, components: Components, min_size: int = 1
) -> DataFrame:
    """Join `component_id` and `size` on `vid`, dropping rows in components below `min_size`."""
    return skew_join(records, components.labels(min_size), "vid")


def non_isolated_members(
    graph: Graph, components: Components, min_size: int
) -> DataFrame:
    """List the non-isolated vertices in components with at least `min_size` vertices.

    Returns (vid, component_id, degree).
    """
    return (
        components.labels(min_size)
        .join(degrees(graph.edges), "vid")
        .select("vid", "component_id", "degree")
    )


def paginate_members(members: DataFrame, page_size: int = 1000) -> DataFrame:
    """Collect (component_id, paper_id) rows into sorted arrays of at most `page_size` ids.

    The members of a giant component would not fit in one row. Returns (component_id, page, papers).
    """
    numbered = number_rows(members, ["component_id", "paper_id"], "number").rows
    offsets = numbered.groupBy("component_id").agg(expr("min(number) AS start"))
    pages = skew_join(numbered, offsets, "component_id").groupBy(
        "component_id", expr(f"(number - start) DIV {page_size} AS page")
    )
    return pages.agg(expr("sort_array(collect_list(paper_id)) AS papers"))


def build_component_graph(components: Components, min_size: int = 1) -> Graph:
    """Build an edgeless graph with one (vid, size) vertex per component of at least `min_size`."""
    vertices = components.sizes(min_size).toDF("vid", "size")
    edges = vertices.selectExpr(
        "vid AS src", "vid AS dst", f"'{INTER_COMPONENT}' AS relationship"
    ).filter("false")
    return Graph(vertices, edges)
