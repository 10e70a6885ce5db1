"""Tests that read exported files back with the standard library JSON and CSV parsers."""

import csv
import itertools
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from citeweave.cli import main
from citeweave.functions.ids import wide_vertex_id
from citeweave.operators.graph import build_closed_graph
from citeweave.plans import (
    collection,
    communities,
    contractions,
    exports,
    paths,
    stages,
)
from citeweave.sinks.documents import (
    Layout,
    write_csv,
    write_json_array,
    write_json_object,
)
from citeweave.sinks.member_lists import read_member_lists, write_member_lists
from citeweave.sources.files import read_text_files
from citeweave.sources.saved_graphs import parse_saved_graphs, read_graph_folder
from citeweave.sources.tables import read_graph_tables
from citeweave.storage.tables import TableSet
from tests.brute_force import extract_citation_graph, string_hash, build_adjacency
from tests.comparing import to_multiset
from tests.datasets import EDGE_CASES, to_json_record, make_paper, read_rows

LABELS = [
    "",
    " padded ",
    "two\nlines",
    "carriage\r\nreturn\r",
    'quote " and ; and \\',
    "plain",
]


def load(path):
    return json.loads(Path(path).read_bytes())


def load_csv(path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file, delimiter=";"))


@pytest.fixture
def export(spark, tmp_path):
    """Provide a function that exports the edge cases and a truncated file, returning the prefix."""
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    (input_dir / "papers.json").write_text(
        json.dumps([to_json_record(row) for row in EDGE_CASES], indent=2)
    )
    # This file is deliberately truncated.
    (input_dir / "cut.json").write_text('[{"id": "x"}, {"id"')

    def run_export(command: str, *options: str) -> str:
        main([command, str(input_dir), str(tmp_path / "out" / "graph"), *options])
        return str(tmp_path / "out" / "graph")

    return run_export


def test_whole_graph_json_export_and_overwrite_with_empty_result(spark, export):
    prefix = export("export", "--mode", "whole")
    assert {"id": 97, "label": 'Alpha; "one"'} in load(f"{prefix}_vertices.json")
    assert sorted(node["id"] for node in load(f"{prefix}_vertices.json")) == [
        97,
        98,
        100,
        101,
        102,
        2112,
    ]
    assert to_multiset(load(f"{prefix}_edges.json")) == to_multiset(
        [(97, 98), (97, 98), (98, 99), (100, 100), (2112, 2112)]
    )
    assert load(f"{prefix}_report.json") == {
        "n_records": 8,
        "n_rejected_files": 1,
        "n_vertices": 7,
        "n_edges": 5,
    }
    assert [Path(row["file_name"]).name for row in load(f"{prefix}_rejected.json")] == [
        "cut.json"
    ]
    loaded = parse_saved_graphs(
        read_text_files(spark, f"{prefix}_{{vertices,edges}}.json")
    )
    assert dict(loaded.groupBy("kind").count().collect()) == {
        "file": 2,
        "node": 6,
        "edge": 5,
    }

    export("export", "--mode", "whole", "--threshold", "9")
    assert load(f"{prefix}_vertices.json") == load(f"{prefix}_edges.json") == []
    assert not [path for path in Path(prefix).parent.iterdir() if path.is_dir()]


def test_whole_graph_csv_export(export):
    prefix = export("export", "--mode", "whole", "--format", "csv")
    header, *edges = load_csv(f"{prefix}_edges.csv")
    assert header == ["source", "target"]
    assert to_multiset(edges) == to_multiset(
        [("Alpha one", "Bta")] * 2 + [("Same", "Same"), ("Line\nbreak", "Line\nbreak")]
    )
    header, *nodes = load_csv(f"{prefix}_metadata.csv")
    assert header == ["id", "color", "size"]
    assert to_multiset(nodes) == to_multiset(
        (label, "red", "10")
        for label in ("Alpha one", "Bta", "Same", "Same", "", "Line\nbreak")
    )


def test_components_json_export_and_overwrite_with_empty_result(export):
    prefix = export("export", "--threshold", "1")
    assert sorted(node["id"] for node in load(f"{prefix}_vertices.json")) == [
        97,
        100,
        101,
        102,
        2112,
    ]
    assert load(f"{prefix}_edges.json") == []
    members = {
        97: ["a", "b", "c"],
        100: ["d"],
        101: ["e"],
        102: ["f"],
        2112: ["Aa", "BB"],
    }
    assert load(f"{prefix}_components.json") == [
        {"componentId": component_id, "papers": ids}
        for component_id, ids in members.items()
    ]
    report = load(f"{prefix}_report.json")
    assert (
        report["largest_components"][0] == {"component_id": 97, "size": 3}
        and report["n_components_kept"] == 5
    )

    export("export")
    assert load(f"{prefix}_vertices.json") == load(f"{prefix}_components.json") == []


def test_components_csv_export_with_wide_ids(export):
    prefix = export("export", "--format", "csv", "--threshold", "2", "--wide-ids")
    members = {
        row["componentId"]: row["papers"] for row in load(f"{prefix}_components.json")
    }
    assert sorted(members.values()) == [["Aa", "BB"], ["a", "b", "c"]]
    assert to_multiset(load_csv(f"{prefix}_cc_metadata.csv")[1:]) == to_multiset(
        (str(component_id), "red", "10") for component_id in members
    )
    assert Path(f"{prefix}_cc_edges.csv").read_text() == "source;target\n"


def test_node_link_export(export):
    document = load(export("node-link") + ".json")
    assert {"id": 99, "paperId": "c", "title": None, "year": 2003} in document["nodes"]
    assert {"source": 98, "target": 99, "relationship": "cites"} in document["links"]
    assert {key: len(items) for key, items in document.items()} == {
        "nodes": 7,
        "links": 5,
    }


def test_missing_papers_connect_components_in_open_graph(spark, export):
    output_dir = export("label")
    labels = TableSet(spark, output_dir).read("labels")
    assert {row.paper_id for row in labels.filter("component_id = 97").collect()} == {
        "a",
        "b",
        "c",
        "e",
    }
    report = load(f"{output_dir}/delivery_report.json")
    assert (
        report["schema"]["year"],
        len(report["sample_records"]),
        len(report["labelled_records"]),
    ) == ("bigint", 1, 8)


def test_positioned_export_matches_references_by_vertex_id(spark, tmp_path):
    # "C#" is not a paper id, but it hashes to the same vertex id as "Aa".
    rows = [
        *EDGE_CASES,
        EDGE_CASES[0],
        make_paper("g", refs=["C#"]),
        make_paper(None, refs=["a"]),
    ]
    files_df = spark.createDataFrame(
        [("papers.json", json.dumps([to_json_record(row) for row in rows]))],
        "file_name string, body string",
    )
    result_df = exports.export_positioned(files_df, f"{tmp_path}/graph")
    document = load(tmp_path / "graph.json")

    expected_nodes = [(string_hash(row["id"]), row["title"], 3) for row in rows[:-1]]
    expected_edges = [
        (string_hash(row["id"]), string_hash(ref))
        for row in rows[:-1]
        for ref in row["refs"] or []
        if ref not in (None, "x")
    ]
    assert to_multiset(
        (node["id"], node["label"], node["size"]) for node in document["nodes"]
    ) == to_multiset(expected_nodes)
    assert all(
        0 <= node["x"] < 800 and 0 <= node["y"] < 600 for node in document["nodes"]
    )
    assert to_multiset(
        (edge["source"], edge["target"]) for edge in document["edges"]
    ) == to_multiset(expected_edges)
    assert {edge["id"] for edge in document["edges"]} == {
        f"e{index}" for index in range(len(expected_edges))
    }
    assert to_multiset(
        result_df.filter("kind = 'node'").select("node_id", "label", "x", "y", "size")
    ) == to_multiset(document["nodes"])
    assert to_multiset(
        result_df.filter("kind = 'edge'").select("edge_id", "source", "target")
    ) == to_multiset(document["edges"])


def test_json_array_is_valid_with_empty_leading_partitions(spark, tmp_path):
    write_json_array(
        f"{tmp_path}/ids.json", spark.range(0, 100, 1, 10).filter("id % 40 = 35")
    )
    assert load(tmp_path / "ids.json") == [{"id": 35}, {"id": 75}]


def test_failed_write_preserves_existing_file(spark, tmp_path):
    write_json_array(f"{tmp_path}/ids.json", spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        write_json_array(
            f"{tmp_path}/ids.json",
            spark.range(1).select(
                raise_error("made-up failure").cast("int").alias("id")
            ),
        )
    assert load(tmp_path / "ids.json") == [{"id": 0}]


def list_output_files(target: Path) -> list[Path]:
    return sorted(target.glob("part-*")) if target.is_dir() else [target]


@pytest.mark.parametrize("layout", Layout)
def test_csv_round_trips_labels_with_special_characters(spark, tmp_path, layout):
    rows = list(itertools.product(LABELS, LABELS))
    schema = "source string, target string"
    document = write_csv(
        f"{tmp_path}/edges.csv", spark.createDataFrame(rows, schema), layout
    )
    parts = list(map(load_csv, list_output_files(tmp_path / "edges.csv")))
    assert all(part[0] == ["source", "target"] for part in parts)
    assert to_multiset(row for part in parts for row in part[1:]) == to_multiset(rows)
    assert to_multiset(document.read_csv(schema)) == to_multiset(rows)


def test_single_csv_file_is_read_with_one_task_per_written_partition(spark, tmp_path):
    labels = [*LABELS, None, "NULL", "\ufeffmarked", "é"]
    rows = [(label, n) for label in labels for n in (-1, None, 1 << 60)]
    rows[-1] = ('long "\n' * 700_000, 0)
    schema = "label string, size bigint"
    input_df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 5), schema)
    result_df = write_csv(f"{tmp_path}/a b/100% é.csv", input_df).read_csv(schema)
    assert to_multiset(result_df) == to_multiset(rows)
    assert result_df.select(spark_partition_id()).distinct().count() == 5


def test_json_parts_are_valid_and_reruns_overwrite_any_layout(spark, tmp_path):
    runs = [
        (Layout.PARTS, 8, 10),
        (Layout.PARTS, 2, 4),
        (Layout.FILE, 8, 1),
        (Layout.PARTS, 0, 1),
    ]
    for layout, size, n_files in runs:
        nodes = spark.range(0, size, 1, 8)
        edges = spark.range(-size, 0, 1, 2)
        document = write_json_object(
            f"{tmp_path}/graph.json", layout, nodes=nodes, edges=edges
        )
        parts = list(map(load, list_output_files(tmp_path / "graph.json")))
        assert len(parts) == n_files
        assert to_multiset(
            node for part in parts for node in part["nodes"]
        ) == to_multiset(nodes)
        assert to_multiset(
            edge for part in parts for edge in part["edges"]
        ) == to_multiset(edges)
        assert to_multiset(document.read_json_records("id bigint")) == to_multiset(
            spark.range(-size, size)
        )


@pytest.mark.parametrize("layout", Layout)
def test_member_lists_round_trip_across_file_splits(spark, tmp_path, configure, layout):
    rows = [(-7, f'"{n}]}}') for n in range(1200)] + [
        (n // 2, f"]{n}") for n in range(90)
    ]
    members = spark.createDataFrame(rows + [(99, "")])
    document = write_member_lists(f"{tmp_path}/members.json", members, "key", layout)
    groups = [
        group
        for part in list_output_files(tmp_path / "members.json")
        for group in load(part)
    ]
    assert to_multiset(
        (group["key"], paper_id) for group in groups for paper_id in group["papers"]
    ) == to_multiset(members)
    configure({"spark.sql.files.maxPartitionBytes": 1500})
    assert to_multiset(read_member_lists(document)) == to_multiset(members)


@pytest.mark.parametrize("options", [[], ["--parts"]])
def test_stored_graph_export_round_trips(spark, awkward_dir, tmp_path, options):
    collection.build_graph_tables(
        spark, awkward_dir, f"{tmp_path}/tables", wide_vertex_id
    )
    main(
        [
            "export-stored",
            f"{tmp_path}/tables",
            f"{tmp_path}/out/g",
            "--mode",
            "whole",
            *options,
        ]
    )
    graph = read_graph_tables(spark, f"{tmp_path}/tables")
    loaded = parse_saved_graphs(read_graph_folder(spark, f"{tmp_path}/out"))
    loaded = loaded.filter("graph_name = 'g'")
    assert to_multiset(
        loaded.filter("kind = 'node'").select("id", "label")
    ) == to_multiset(graph.vertices.select("vid", "title").dropna())
    assert to_multiset(
        loaded.filter("kind = 'edge'").select("source", "target")
    ) == to_multiset(graph.edges.select("src", "dst"))


def test_only_edges_between_valid_ids_are_exported(spark, tmp_path):
    graph = build_closed_graph(spark.createDataFrame(EDGE_CASES))
    valid_ids = spark.range(97, 99)
    members = exports.export_graph(
        graph, f"{tmp_path}/graph", "components", "json", 2, valid_ids
    )
    assert to_multiset(members) == to_multiset([("a", 97, 2), ("b", 97, 2)])


def test_node_positions_are_uniformly_distributed(spark, sample_dir):
    nodes = stages.random_positions(spark, sample_dir).collect()
    ids, _ = extract_citation_graph(read_rows(sample_dir, "papers"))
    assert sorted(node.id for node in nodes) == sorted(set(map(string_hash, ids)))
    cell_counts = Counter((node.x // 200, node.y // 200) for node in nodes)
    assert cell_counts.keys() == set(itertools.product(range(4), range(3)))
    assert max(cell_counts.values()) < 1.4 * min(cell_counts.values())


def test_year_graph_export(spark, awkward_dir, tmp_path):
    edges = [
        (str(row.src_year), str(row.dst_year))
        for row in contractions.year_citation_graph(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    ]
    assert to_multiset(load_csv(tmp_path / "years_edges.csv")) == to_multiset(
        [("source", "target"), *edges]
    )
    years = {year for edge in edges for year in edge}
    assert to_multiset(load_csv(tmp_path / "years_metadata.csv")[1:]) == to_multiset(
        (year, "red", "10") for year in years
    )


def test_community_graph_export(spark, sample_dir, tmp_path):
    community_edges = communities.export_community_graph(
        spark, sample_dir, str(tmp_path)
    )
    assert to_multiset(load(tmp_path / "communities_edges.json")) == to_multiset(
        community_edges.filter("source != target").drop("source_size", "target_size")
    )
    sizes = {
        node["id"]: node["size"]
        for node in load(tmp_path / "communities_vertices.json")
    }
    assert sizes == {
        row["communityId"]: len(row["papers"])
        for row in load(tmp_path / "communities_members.json")
    }
    assert len(sizes) > 1 and min(sizes.values()) >= 50


def test_neighbourhood_export_contains_induced_subgraphs(spark, awkward_dir, tmp_path):
    def load_graph_file(name: str) -> list:
        return load(tmp_path / "graphs" / name)

    neighbourhoods = paths.paper_neighbourhoods(spark, awkward_dir, str(tmp_path))
    members = build_adjacency(neighbourhoods.drop("hops").collect())
    _, edges = extract_citation_graph(read_rows(awkward_dir, "papers"))
    file_numbers = {
        entry["centre_id"]: entry["number"] for entry in load(tmp_path / "index.json")
    }
    assert file_numbers.keys() == members.keys()
    for centre, number in file_numbers.items():
        assert {
            node["id"] for node in load_graph_file(f"{number}_vertices.json")
        } == members[centre]
        induced_edges = filter(members[centre].issuperset, edges)
        assert to_multiset(load_graph_file(f"{number}_edges.json")) == to_multiset(
            induced_edges
        )
