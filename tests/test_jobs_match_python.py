"""Tests that jobs match Python reference implementations on skewed data without broadcasts."""

import json

import pytest
from citeweave.cli import main
from citeweave.plans import components
from citeweave.sources.tables import read_graph_tables
from citeweave.storage.tables import TableSet
from tests.brute_force import string_hash
from tests.comparing import to_multiset
from tests.datasets import EDGE_CASES, write_data_dir
from tests.plain_jobs import ReferenceJobs


@pytest.fixture(scope="module")
def plain(awkward_dir) -> ReferenceJobs:
    return ReferenceJobs(awkward_dir)


def test_stored_subgraph_contains_edges_of_large_components(
    spark, awkward_dir, tmp_path
):
    data_dir = write_data_dir(awkward_dir, tmp_path / "data", papers=EDGE_CASES)
    components.large_component_subgraph(spark, data_dir, f"{tmp_path}/out", min_size=3)
    a, b, c = map(string_hash, "abc")
    edges = read_graph_tables(spark, f"{tmp_path}/out").edges.select(
        "src", "dst", "relationship"
    )
    assert to_multiset(edges) == to_multiset(
        [(a, b, "cites"), (a, b, "cites"), (b, c, "cites")]
    )


def test_graph_repair_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "saved é" / "sub%"
    input_dir.mkdir(parents=True)
    nodes = [{"id": 1, "title": "b"}, {"id": 1, "label": "a"}]
    links = [{"source": 1, "target": 1}] * 2 + [{"source": 1, "target": 2}]
    (input_dir / "g.json").write_text(json.dumps({"nodes": nodes, "links": links}))
    main(["mend", str(input_dir.parent), f"{tmp_path}/once"])
    main(["mend", f"{tmp_path}/once/graphs", f"{tmp_path}/twice"])
    for run in ("once", "twice"):
        output_files = (tmp_path / run / "graphs").iterdir()
        assert {path.name: json.loads(path.read_text()) for path in output_files} == {
            "sub%25%2Fg_vertices.json": [{"id": 1, "label": "a"}],
            "sub%25%2Fg_edges.json": links[:1],
        }
    removed = json.loads((tmp_path / "once" / "removed.json").read_text())
    assert removed == [{"graph_name": "sub%/g", "n_nodes": 1, "n_edges": 2}]

    main(["check", f"{tmp_path}/twice/graphs", f"{tmp_path}/checked"])
    faults = TableSet(spark, f"{tmp_path}/checked").read("faults")
    assert faults.collect() == [("sub%/g", 0, 1, 1, 0, 0, 0)]
