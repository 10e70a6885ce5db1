"""Tests for the state of stored tables after reruns and partial failures."""

import json

import pytest

from citeweave.cli import main
from citeweave.errors import SchemaMismatchError
from citeweave.operators.citations import citations
from citeweave.operators.updates import CITATIONS, PAPERS, merge_duplicate_papers
from citeweave.plans import collection, components, files
from citeweave.schema import validate_paper_schema
from citeweave.sources.tables import read_table
from citeweave.storage.files import FileSystem
from citeweave.storage.tables import TableSet
from tests.brute_force import extract_citation_graph, build_adjacency
from tests.comparing import to_multiset
from tests.datasets import change, make_paper, read_rows, write_data_dir


def read_table_rows(spark, folder, *names) -> list:
    """Return a multiset of rows for each plain table (given by name) or keyed table."""
    tables = TableSet(spark, str(folder))
    dfs = [
        tables.read(name) if isinstance(name, str) else name.read(tables)
        for name in names
    ]
    return [to_multiset(df.selectExpr("to_json(struct(*))")) for df in dfs]


def test_merge_duplicate_papers_handles_nulls_and_duplicate_refs(spark):
    rows = [
        ("a", None, 1990, ["c", None, "b", "b"], "untitled"),
        ("a", "A", 2001, ["", "B", "c", "a"], None),
        ("a", "A", 2001, None, "kept"),
        ("b", None, None, [None], None),
        ("c", "C", None, None, None),
        ("", "", 0, [], ""),
        (None, "Nameless", 2000, ["a"], None),
    ]
    papers = spark.createDataFrame(
        rows * 2,
        "id string, title string, year bigint, refs array<string>, abstract string",
    )
    assert to_multiset(merge_duplicate_papers(papers)) == to_multiset(
        [
            ("a", "A", 2001, ["", "B", "a", "b", "c"], "kept"),
            ("b", None, None, [], None),
            ("c", "C", None, [], None),
            ("", "", 0, [], ""),
        ]
    )
    assert merge_duplicate_papers(papers.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "job, names",
    [
        (files.load_paper_files, ["papers", "quarantine"]),
        (collection.build_graph_tables, ["vertices", "edges"]),
        (collection.merge_delivery, [PAPERS, "quarantine"]),
        (collection.apply_paper_changes, [PAPERS, CITATIONS]),
        (components.update_components, ["labels"]),
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, job, names):
    job(spark, awkward_dir, str(tmp_path))
    initial_rows = read_table_rows(spark, tmp_path, *names)
    job(spark, awkward_dir, str(tmp_path))
    assert (
        all(initial_rows) and read_table_rows(spark, tmp_path, *names) == initial_rows
    )


def test_apply_changes_recovers_from_failure_and_ignores_stale_changes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def write_change_feed(name, *changes):
        base_papers = [make_paper("a", refs=["b", "c"]), make_paper("b")]
        return write_data_dir(
            awkward_dir,
            tmp_path / name,
            papers=base_papers,
            paper_changes=list(changes),
        )

    output = str(tmp_path / "tables")
    delete_dir = write_change_feed("first", change(1, "b", hour=5, op="delete"))
    assert collection.apply_paper_changes(spark, delete_dir, output).collect() == [
        ("a", "b", "removed")
    ]
    rows_before = read_table_rows(spark, output, PAPERS, CITATIONS)

    next_dir = write_change_feed(
        "second", change(2, "b", ["a"], hour=4), change(3, "c", ["a", "b"])
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(FileSystem, "write", None)
        collection.apply_paper_changes(spark, next_dir, output)
    assert read_table_rows(spark, output, PAPERS, CITATIONS) == rows_before

    assert to_multiset(
        collection.apply_paper_changes(spark, next_dir, output)
    ) == to_multiset([("a", "c", "added"), ("c", "a", "added")])
    tables = TableSet(spark, output)
    assert to_multiset(CITATIONS.read(tables)) == to_multiset(
        citations(PAPERS.read(tables))
    )


def delivery(name: str, *records: dict) -> list[dict]:
    """Return rows for a JSON file of records and a deliberately truncated file."""
    return [
        {"file_name": f"{name}.json", "body": json.dumps(records)},
        {"file_name": f"{name}-cut.json", "body": "[{"},
    ]


def test_merge_actions_reflect_only_latest_delivery(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("citeweave.operators.keyed.MAX_VERSION", 2)
    base_papers = [make_paper("a"), make_paper("a"), make_paper(""), make_paper(None)]
    runs = [
        (["a", "b", "b", None], {"": "kept", "a": "updated", "b": "inserted"}),
        ([], {"": "kept", "a": "kept", "b": "kept"}),
        (["", "b", "c"], {"": "updated", "a": "kept", "b": "updated", "c": "inserted"}),
    ]
    for n, (ids, expected_actions) in enumerate(runs):
        dump_files = delivery("sent", *({"id": paper_id} for paper_id in ids))
        data_dir = write_data_dir(
            awkward_dir,
            tmp_path / f"data{n}",
            papers=base_papers,
            dump_files=dump_files,
        )
        merged = collection.merge_delivery(spark, data_dir, f"{tmp_path}/tables")
        assert to_multiset(merged.select("id", "action")) == to_multiset(
            expected_actions.items()
        )


@pytest.mark.parametrize("step", [1, -1])
def test_deliveries_and_changes_apply_to_same_tables_in_either_order(
    spark, awkward_dir, tmp_path, step
):
    base_papers = [
        make_paper("a", refs=["sent", "gone"]),
        make_paper("a", refs=["fed"]),
    ]
    data_dir = write_data_dir(
        awkward_dir,
        tmp_path / "data",
        papers=[*base_papers, make_paper("gone"), make_paper(None)],
        dump_files=delivery("first", {"id": "sent", "references": ["fed"]}),
        paper_changes=[
            change(1, "fed", ["last", None, "a", "a"]),
            change(2, "gone", op="delete"),
        ],
    )
    output = str(tmp_path / "tables")
    for job in [collection.merge_delivery, collection.apply_paper_changes][::step]:
        job(spark, data_dir, output)
    next_files = delivery("next", {"id": "last"})
    next_dir = write_data_dir(awkward_dir, tmp_path / "later", dump_files=next_files)
    assert to_multiset(
        collection.merge_delivery(spark, next_dir, output).select("id", "refs")
    ) == to_multiset(
        [
            ("a", ["fed", "gone", "sent"]),
            ("sent", ["fed"]),
            ("fed", ["a", "last"]),
            ("last", []),
        ]
    )
    tables = TableSet(spark, output)
    assert to_multiset(CITATIONS.read(tables)) == to_multiset(
        [("a", "sent"), ("a", "fed"), ("sent", "fed"), ("fed", "a"), ("fed", "last")]
    )
    assert dict(tables.read("quarantine").collect()).keys() == {
        "first-cut.json",
        "next-cut.json",
    }


def test_registered_vertex_ids_are_unique_and_stable(spark, awkward_dir, tmp_path):
    base_papers = read_rows(awkward_dir, "papers")
    incoming_papers = [
        row.asDict() for row in files.load_paper_files(spark, awkward_dir).collect()
    ]
    old_ids, (ids, edges) = extract_citation_graph(base_papers)[
        0
    ], extract_citation_graph(base_papers + incoming_papers)
    rows = collection.register_vertex_ids(
        spark, awkward_dir, f"{tmp_path}/ids"
    ).collect()
    vertex_ids = {row.paper_id: row.vid for row in rows}
    adjacency = build_adjacency(edges)
    assert sorted(vertex_ids.values()) == list(range(len(ids)))
    assert to_multiset(rows) == to_multiset(
        (
            paper_id,
            vertex_ids[paper_id],
            paper_id not in old_ids,
            vertex_ids[paper_id] if paper_id in old_ids else None,
            len(adjacency[paper_id]),
            sorted(vertex_ids[cited_id] for cited_id in adjacency[paper_id]),
        )
        for paper_id in ids
    )

    next_files = read_rows(awkward_dir, "dump_files") + delivery("more", {"id": "0"})
    next_dir = write_data_dir(
        awkward_dir, tmp_path / "later", papers=base_papers, dump_files=next_files
    )
    rerun_df = collection.register_vertex_ids(spark, next_dir, f"{tmp_path}/ids")
    assert dict(rerun_df.select("paper_id", "vid").collect()) == vertex_ids | {
        "0": len(ids)
    }


def test_validation_reports_violations_and_quarantines_null_ids(
    spark, awkward_dir, tmp_path
):
    rows = [
        make_paper("a", "A", 2000, ["b", "b", "a", None, "x"]),
        make_paper("b", "B", 2001),
        make_paper(None, "Nameless", 2000),
    ]
    main(
        [
            "run",
            "validate_papers",
            write_data_dir(awkward_dir, tmp_path / "data", papers=rows),
            str(tmp_path / "out"),
        ]
    )
    tables = TableSet(spark, str(tmp_path / "out"))
    rules = [
        "null_reference",
        "repeated_reference",
        "self_reference",
        "absent_reference",
        "later_reference",
    ]
    assert tables.read("offenders").collect() == [("a", rules)]
    assert [row.title for row in tables.read("quarantine").collect()] == ["Nameless"]
    assert {
        row.rule for row in tables.read("result").filter("n_rows = 1").collect()
    } == {"null_id", *rules}


def test_schema_validation_rejects_missing_columns_and_wrong_types(spark, awkward_dir):
    papers = read_table(spark, awkward_dir, "papers")
    with pytest.raises(
        SchemaMismatchError,
        match="year should be bigint but is string; doi should be string but is missing",
    ):
        validate_paper_schema(
            papers.withColumn("year", papers.year.cast("string")).drop("doi")
        )
