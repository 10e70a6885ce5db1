"""Tests for the viewer graph and its connected components."""

import random

import pytest

from citeweave.errors import DanglingEdgeError
from citeweave.operators import components, graph
from tests.comparing import to_multiset
from tests.datasets import EDGE_CASES


@pytest.fixture(scope="module")
def papers(spark):
    return spark.createDataFrame(
        EDGE_CASES, "id string, title string, year bigint, refs array<string>"
    )


def test_degrees_include_duplicate_edges_and_self_loops(papers):
    degrees = graph.degrees(graph.citation_edges(papers)).select("vid", "degree")
    assert dict(degrees.collect()) == {97: 2, 98: 3, 99: 1, 100: 2, 2112: 2}


@pytest.mark.parametrize("min_degree, counts", [(0, (7, 5)), (2, (4, 4)), (3, (1, 0))])
def test_degree_filter_is_single_pass(papers, min_degree, counts):
    assert (
        graph.count_graph(
            graph.filter_by_degree(graph.build_closed_graph(papers), min_degree)
        ).first()
        == counts
    )


def test_open_graph_adds_placeholder_vertices_for_missing_papers(papers):
    open_graph = graph.build_open_graph(papers)
    assert graph.count_graph(open_graph).first() == (8, 7)
    assert open_graph.vertices.filter("paper_id IS NULL").collect() == [
        (120, None, None, None)
    ]
    graph.validate_edge_endpoints(open_graph)
    with pytest.raises(DanglingEdgeError):
        graph.validate_edge_endpoints(
            graph.Graph(graph.build_closed_graph(papers).vertices, open_graph.edges)
        )


def mixed_edges() -> list[tuple[int, int]]:
    """Return a long id-ordered chain, a star with a third of the edges, and sparse random edges."""
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(-3000, -1)]
    star = [(n, 2000) for n in range(2500)]
    return (
        chain
        + star
        + [(rng.randrange(3000, 6000), rng.randrange(3000, 6000)) for _ in range(2000)]
    )


def test_edge_contraction_is_independent_of_input_order(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 300)
    forward_result, reversed_result = (
        to_multiset(
            components._contract_edges(
                spark.createDataFrame(edges, ["src", "dst"]), seed=0
            ).rows
        )
        for edges in (mixed_edges(), mixed_edges()[::-1])
    )
    assert forward_result == reversed_result
