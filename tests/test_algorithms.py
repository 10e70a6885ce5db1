"""Tests for graph algorithms against pure Python reference implementations."""

import itertools
import json
import random

import numpy as np
import pytest

from citeweave.errors import NotConvergedError
from citeweave.operators.citations import build_citation_network
from citeweave.operators.cohesion import find_k_core
from citeweave.operators.modularity import TOLERANCE, build_modularity_hierarchy
from citeweave.operators.walks import pagerank
from citeweave.plans import communities
from tests import brute_force
from tests.datasets import read_rows


def build_network(spark, edges):
    nodes = {node for edge in edges for node in edge}
    rows = [
        (f"{node:04d}", [f"{dst:04d}" for src, dst in edges if src == node])
        for node in nodes
    ]
    return build_citation_network(
        spark.createDataFrame(rows, "id string, refs array<string>")
    )


def assert_valid_path(row, adjacency, sources: set, targets: set) -> None:
    distances = brute_force.shortest_distances(adjacency, sources)
    assert row.hops == min(
        (distances[target] for target in targets & distances.keys()), default=None
    )
    if row.hops is None:
        assert row.path is None
    else:
        assert (
            len(row.path) == row.hops + 1
            and row.path[0] in sources
            and row.path[-1] in targets
        )
        assert all(dst in adjacency[src] for src, dst in itertools.pairwise(row.path))


def test_iteration_limits_raise_not_converged_error(spark, monkeypatch):
    network = build_network(
        spark,
        [(n, (n + 1) % 12) for n in range(12)] + [(n, n + 1) for n in range(11, 20)],
    )
    with pytest.raises(NotConvergedError):
        pagerank(network, max_steps=1)
    with pytest.raises(NotConvergedError):
        find_k_core(network, 2, max_passes=2)
    monkeypatch.setattr("citeweave.operators.modularity.MAX_SWEEPS", 0)
    with pytest.raises(NotConvergedError):
        build_modularity_hierarchy(network.links.symmetric())


def test_communities_are_nested_and_have_high_modularity(spark, sample_dir, tmp_path):
    ids, citations = brute_force.extract_citation_graph(read_rows(sample_dir, "papers"))
    rows = communities.modularity_communities(
        spark, sample_dir, str(tmp_path)
    ).collect()
    levels = [
        {row.paper_id: row.community_id for row in rows if row.level == n}
        for n in sorted({row.level for row in rows})
    ]
    assert (
        len(levels) > 1
        and len(rows) == len(levels) * len(ids)
        and all(level.keys() == ids for level in levels)
    )
    for fine, coarse in itertools.pairwise(levels):
        assert all(
            coarse[paper_id] == coarse[fine[paper_id]] <= fine[paper_id] <= paper_id
            for paper_id in ids
        )

    scores = [
        brute_force.modularity(brute_force.build_undirected_adjacency(citations), level)
        for level in levels
    ]
    assert scores == sorted(scores) and scores[-1] > 0.6
    for level in (levels[0], levels[-1]):
        assert (
            brute_force.total_modularity_gain(
                brute_force.build_undirected_adjacency(citations), level
            )
            < TOLERANCE
        )
    assert [
        level["modularity"]
        for level in json.loads((tmp_path / "report.json").read_text())["levels"]
    ] == pytest.approx(scores)
