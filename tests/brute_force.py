"""Brute-force reference implementations used to verify the Spark graph algorithms."""

import struct
from collections import Counter, defaultdict, deque


def string_hash(text: str) -> int:
    value = 0
    for (code_unit,) in struct.iter_unpack(">H", text.encode("utf-16-be")):
        value = (31 * value + code_unit) % 2**32
    return value - 2**32 if value >= 2**31 else value


def extract_citation_graph(rows: list[dict]) -> tuple[set, set]:
    ids = {row["id"] for row in rows} - {None}
    edges = {(row["id"], ref) for row in rows for ref in row["refs"] or []}
    return ids, {
        (src, dst) for src, dst in edges if src != dst and src in ids and dst in ids
    }


def build_adjacency(edges) -> dict[object, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def build_undirected_adjacency(edges) -> dict[object, set]:
    return build_adjacency([*edges, *((dst, src) for src, dst in edges)])


def shortest_distances(adjacency: dict, sources) -> dict:
    """Return the hop count from the nearest source to each reachable node, in BFS order."""
    distances = dict.fromkeys(sources, 0)
    queue = deque(distances)
    while queue:
        node = queue.popleft()
        for nbr in adjacency[node] - distances.keys():
            distances[nbr] = distances[node] + 1
            queue.append(nbr)
    return distances


def components(nodes, edges) -> list[set]:
    """Return the connected components, largest first."""
    adjacency = build_undirected_adjacency(edges)
    unvisited = set(nodes)
    result = []
    while unvisited:
        result.append(set(shortest_distances(adjacency, [unvisited.pop()])))
        unvisited -= result[-1]
    return sorted(result, key=len, reverse=True)


def betweenness(nodes: set, adjacency: dict) -> dict:
    """Compute each node's normalized betweenness centrality using Brandes' algorithm."""
    centrality = dict.fromkeys(nodes, 0.0)
    for source in nodes:
        depth = shortest_distances(adjacency, [source])
        n_paths, dependency = {}, {}
        for node in depth:
            n_paths[node] = (
                sum(n_paths[nbr] for nbr in adjacency[node] if depth[nbr] < depth[node])
                or 1
            )
        for node in list(depth)[:0:-1]:
            successors = [nbr for nbr in adjacency[node] if depth[nbr] > depth[node]]
            dependency[node] = sum(
                n_paths[node] / n_paths[nbr] * (1 + dependency[nbr])
                for nbr in successors
            )
            centrality[node] += dependency[node] / ((len(nodes) - 1) * (len(nodes) - 2))
    return centrality


def modularity(adjacency: dict, community: dict) -> float:
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        community[node] == community[nbr]
        for node in adjacency
        for nbr in adjacency[node]
    )
    volumes = defaultdict(int)
    for node, nbrs in adjacency.items():
        volumes[community[node]] += len(nbrs)
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def total_modularity_gain(adjacency: dict, community: dict) -> float:
    """Sum the best modularity gain each node could achieve by changing community on its own."""
    total_degree = sum(map(len, adjacency.values()))
    volumes = Counter()
    total_gain = 0
    for node, nbrs in adjacency.items():
        volumes[community[node]] += len(nbrs)
    for node, nbrs in adjacency.items():
        current, nbr_counts = community[node], Counter(community[nbr] for nbr in nbrs)
        scores = {
            target: nbr_counts[target]
            - len(nbrs)
            * (volumes[target] - len(nbrs) * (target == current))
            / total_degree
            for target in (current, *nbr_counts)
        }
        total_gain += 2 * (max(scores.values()) - scores[current]) / total_degree
    return total_gain
