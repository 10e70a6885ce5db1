"""Betweenness centrality: the fraction of all shortest paths that pass through a node.

Shortest paths are counted by breadth-first search (BFS) from a random sample of sources, and
dependencies are accumulated backwards, level by level (Brandes, 2001). A path's contribution to a
node scales linearly with the node's distance from the source, which keeps the estimate unbiased
without favouring the sources' own neighbours (Geisberger, Sanders and Schultes, 2008). Each message
batches the values of only those sources at the same distance from its sender, so an edge carries
one value per source forwards and one backwards, regardless of the number of levels.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, sqrt

from citeweave.operators.adjacency import Adjacency, adjacency
from citeweave.operators.citations import Links
from citeweave.operators.ranking import number_rows, uniform_sample
from citeweave.storage.scratch import Snapshot, read_snapshots, write_snapshot

# The sources that have reached a node are tracked in a bitmask that must fit in one long.
SOURCES_PER_SEARCH = 32


def _masked_array_sql(values: list[str], mask: str) -> str:
    """Build SQL for an array of the per-source values selected by `mask`. Values must be >= 0."""
    masked_values = (
        f"if({mask} & {1 << bit}L = 0, -1D, {value})"
        for bit, value in enumerate(values)
    )
    return f"array_remove(array({', '.join(masked_values)}), -1D)"


def _sum_by_source(path_columns: list[str]) -> list[Column]:
    """Build one sum per source over the `values` of messages with that source's `sent` bit set."""
    return [
        expr(
            f"sum(if(sent & {1 << bit}L = 0, 0D, values[bit_count(sent & {(1 << bit) - 1}L)]))"
        ).alias(name)
        for bit, name in enumerate(path_columns)
    ]


def _send_messages(edges: Adjacency, level: Snapshot, column: str) -> DataFrame:
    """Send each node's `column` array to its neighbours. Returns (dst, sent, values)."""
    senders = level.rows.selectExpr("node", "reached AS sent", f"{column} AS values")
    # Force a sort-merge join: path counts compress so well that Spark would broadcast large levels.
    return edges.follow(senders.hint("merge")).select("dst", "sent", "values")


def _count_paths(
    edges: Adjacency, sources: DataFrame, path_columns: list[str], n_nodes: int
) -> list[Snapshot]:
    """Count the shortest paths from each source, writing one snapshot per BFS level.

    Like `sources`, each snapshot has (node, reached, paths), where `reached` is the bitmask of the
    sources at that distance and `paths` holds their path counts.
    """
    aggregations = [
        expr("bit_or(sent) & ~bit_or(seen) AS reached"),
        *_sum_by_source(path_columns),
    ]

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        aggregated = messages.groupBy("dst").agg(*aggregations).filter("reached != 0")
        return aggregated.selectExpr(
            "dst AS node",
            "reached",
            f"{_masked_array_sql(path_columns, 'reached')} AS paths",
        )

    levels = [write_snapshot(sources)]
    while levels[-1].count:
        visited = read_snapshots(levels[-2:]).selectExpr(
            "node", "0L", "array()", "reached"
        )
        messages = _send_messages(edges, levels[-1], "paths").selectExpr(
            "*", "0L AS seen"
        )
        frontier_fraction = levels[-1].count / n_nodes
        levels.append(
            write_snapshot(
                edges.gather(
                    messages.union(visited), None, aggregate_messages, frontier_fraction
                )
            )
        )
    return levels[:-1]


def _accumulate_dependencies(
    edges: Adjacency, levels: list[Snapshot], path_columns: list[str], n_nodes: int
) -> list[Snapshot]:
    """Accumulate dependencies backwards, returning one snapshot per BFS level beyond the sources.

    `credit` sums a node's per-source contributions, and `squares` sums their squares.
    """
    aggregations = _sum_by_source(path_columns)

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        aggregated = (
            messages.filter("sent & reached != 0")
            .groupBy("dst", "reached")
            .agg(*aggregations)
        )
        return aggregated.selectExpr(
            "dst AS node", f"{_masked_array_sql(path_columns, 'reached')} AS owed"
        )

    dependencies = []
    for distance in range(len(levels) - 1, 0, -1):
        level = levels[distance].rows
        dependency_sql = "array_repeat(0D, size(paths))"
        if dependencies:
            messages = _send_messages(edges, dependencies[-1], "owed")
            receivers = level.selectExpr("node AS dst", "reached")
            successor_sums = edges.gather(
                messages,
                receivers,
                aggregate_messages,
                dependencies[-1].count / n_nodes,
            )
            level = level.join(successor_sums.hint("merge"), "node", "left")
            dependency_sql = f"coalesce(owed, {dependency_sql})"
        contributions = level.selectExpr(
            "node",
            "reached",
            f"zip_with(paths, {dependency_sql}, (n, due) -> due + 1 / (n * {distance})) AS owed",
            f"zip_with(paths, {dependency_sql}, (n, due) -> {distance} * n * due) AS shares",
        )
        sums = contributions.selectExpr(
            "* EXCEPT (shares)",
            "aggregate(shares, 0D, (total, share) -> total + share) AS credit",
            "aggregate(shares, 0D, (total, share) -> total + share * share) AS squares",
        )
        dependencies.append(write_snapshot(sums))
    return dependencies


def estimate_betweenness(
    links: Links, nodes: DataFrame, n_sources: int, seed: int = 0
) -> DataFrame:
    """Return (node, betweenness, standard_error) for the `nodes` of one connected component.

    The standard error is based on the variance across sources. It is 0 if every node is a source.
    """
    if n_sources < 1:
        raise ValueError("n_sources must be at least 1")
    members = write_snapshot(nodes)
    sample = number_rows(uniform_sample(members, n_sources, seed), [], "place")
    dependencies = []
    with adjacency(links.symmetric(), 2 * links.count) as edges:
        for source_indices in itertools.batched(
            range(sample.count), SOURCES_PER_SEARCH
        ):
            path_columns = [f"paths_{source}" for source in range(len(source_indices))]
            sources = sample.rows.filter(col("place").isin(*source_indices)).selectExpr(
                "node",
                f"shiftleft(1L, int(place - {source_indices[0]})) AS reached",
                "array(1D) AS paths",
            )
            levels = _count_paths(edges, sources, path_columns, members.count)
            dependencies += _accumulate_dependencies(
                edges, levels, path_columns, members.count
            )

    contributions = members.rows.selectExpr("node", "0D AS credit", "0D AS squares")
    if dependencies:
        contributions = contributions.union(
            read_snapshots(dependencies).select(*contributions.columns)
        )
    n, k = max(members.count, 1), max(sample.count, 1)
    scale = n / k / max((n - 1) * (n - 2) / 2, 1)
    variance = greatest(k * F.sum("squares") - F.sum("credit") ** 2, lit(0.0)) / max(
        k - 1, 1
    )
    return contributions.groupBy("node").agg(
        (scale * F.sum("credit")).alias("betweenness"),
        (scale * sqrt(variance * (1 - k / n))).alias("standard_error"),
    )
