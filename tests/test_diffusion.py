"""Tests for vector diffusion between node blocks, checked against brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest
from citeweave.operators import diffusion, distances
from tests import brute_force
from tests.test_algorithms import build_network

EDGES = {(n, random.Random(n).randrange(n)) for n in range(1, 200)} | {
    (n, 0) for n in range(1, 200, 3)
}


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(diffusion, "BLOCK_BYTES", 30_000)


def test_hub_exchanges_one_vector_per_block():
    rule = diffusion.DiffusionRule(2, np.float64, np.ones_like, np.add)
    hub = np.zeros(500, np.int64)
    leaves = np.arange(500)
    for src, dst in ((hub, leaves), (leaves, hub)):
        edges = pa.table({"block": hub, "to": hub + 1, "src": src, "dst": dst})
        routes = diffusion._deserialize_packets(
            diffusion._serialize_routes(rule, edges).to_batches()
        )
        [(_, _, (_, send_indices, receive_indices))] = routes
        _, sent = diffusion._combine_by_key(rule, np.ones((500, 2)), send_indices)
        _, received = diffusion._combine_by_key(rule, sent, receive_indices)
        assert len(sent) == 1 and np.array_equal(received[:, 0], np.bincount(dst))


@pytest.mark.parametrize("size", [1, 30, 1000, 2500, 50_000])
def test_hll_cardinality_estimate_is_within_ten_percent(size):
    hashes = np.random.default_rng(size).integers(-(2**63), 2**63, (size, 1))
    sketch = distances._init_hll_sketches(10, hashes).max(axis=0, keepdims=True)
    assert distances._estimate_total_cardinality(sketch) == pytest.approx(size, rel=0.1)


def test_hops_are_counted_across_blocks(spark, small_blocks):
    adjacency = brute_force.build_undirected_adjacency(EDGES)
    path_lengths = [
        n
        for node in range(200)
        for n in brute_force.shortest_distances(adjacency, [node]).values()
    ]
    expected = [sum(length <= hops for length in path_lengths) for hops in range(4)]
    assert distances.estimate_pairs_within_hops(
        build_network(spark, EDGES), 3
    ) == pytest.approx(expected, rel=0.1)


def test_empty_graph_has_no_pairs(spark):
    assert distances.estimate_pairs_within_hops(build_network(spark, []), 3) == [0] * 4
