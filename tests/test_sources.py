"""Tests for reading, splitting and repairing files. All corrupt inputs are synthetic."""

import json
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from citeweave.cli import main
from citeweave.plans import collection, files, stages
from citeweave.schema import ALL_FIELDS
from citeweave.sinks.paper_files import write_paper_files
from citeweave.sources.deliveries import (
    read_paper_records,
    read_delivery,
    read_paper_lines,
)
from citeweave.sources.files import read_text_files
from citeweave.sources.large_arrays import chunk_files, read_dump, read_large_arrays
from citeweave.sources.profiling import profile_fields
from citeweave.sources.salvage import salvage_body
from citeweave.sources.tables import read_table
from citeweave.storage.tables import TableSet
from tests.brute_force import extract_citation_graph
from tests.comparing import to_multiset
from tests.datasets import (
    EDGE_CASES,
    to_json_record,
    make_paper,
    read_rows,
    write_blocks,
)


def try_parse_json(text):
    try:
        return json.loads(text.decode() if isinstance(text, bytes) else text)
    except ValueError:
        return None


def recover_records(body: bytes) -> list[dict]:
    """Return the records in the longest prefix that is valid JSON once its array is closed."""
    for end in range(len(body), 0, -1):
        if body[end - 1 : end] == b"}":
            if isinstance(record := try_parse_json(body[:end]), dict):
                return [record]
            if (records := try_parse_json(body[:end] + b"]")) is not None:
                return records
    return []


@pytest.mark.parametrize(
    "body, status, n_records",
    [
        (b'[{"id":"a"},{"id":"b"}]', "intact", 2),
        (b' \n{"id":"a"}\r\n', "intact", 1),
        (b"[ ]", "intact", 0),
        (b'[1, {"id":"a"}, [{"id":"nested"}], null]', "intact", 1),
        (b'[{"id":"a"},{"id":"b"},{"id', "repaired", 2),
        (b'[{"id":"a"},{"id":"b","venue":{"raw":"x"}', "repaired", 1),
        (b'[{"id":"a"},{"id":"b","title":"x}', "repaired", 1),
        (b'[{"id":"a"} {"id":"b"}]', "repaired", 1),
        (b'[{"id":"a"},]', "repaired", 1),
        (b'[{"id":"a"},{"w":NaN},{"id":"c"}]', "repaired", 1),
        (b'[{"id":"a"}]\xc3', "repaired", 1),
        (b'{"id":"a"} junk', "repaired", 1),
        (b"[] junk", "invalid", 0),
        (b'\xef\xbb\xbf[{"id":"a"}]', "invalid", 0),
        (b'[{"id":"a","venue":{"raw":"x"}', "invalid", 0),
        (b'[{"id":"a', "no_closing_bracket", 0),
        (b"", "no_closing_bracket", 0),
    ],
)
def test_salvage_body_returns_status_and_records(body, status, n_records):
    actual_status, records = salvage_body(body)
    assert (actual_status, len(records)) == (status, n_records)


_texts = st.text('a"\\{}[],é数\n', max_size=6)
_records = st.dictionaries(
    _texts,
    _texts | st.lists(st.dictionaries(_texts, st.integers(), max_size=2), max_size=2),
    max_size=3,
)


@given(st.lists(_records, max_size=4))
def test_truncation_at_any_byte_keeps_exactly_the_complete_records(records):
    body, end_offsets = b"[", []
    for record in records:
        body += (b",\n" if end_offsets else b"") + json.dumps(
            record, ensure_ascii=False
        ).encode()
        end_offsets.append(len(body))
    body += b"]"
    for offset in range(len(body) + 1):
        status, raw_records = salvage_body(body[:offset])
        assert list(map(json.loads, raw_records)) == [
            record for record, end in zip(records, end_offsets) if end <= offset
        ]
        assert (status == "intact") == (offset == len(body))


def test_repair_jobs_match_brute_force_recovery(spark, awkward_dir):
    bodies = {
        row["file_name"]: row["body"] for row in read_rows(awkward_dir, "cut_files")
    }
    recovered = {name: recover_records(body) for name, body in bodies.items()}
    assert to_multiset(files.repair_cut_files(spark, awkward_dir)) == to_multiset(
        (name, ordinal, *map(record.get, ("id", "title", "year", "references")))
        for name, records in recovered.items()
        for ordinal, record in enumerate(records)
    )
    assert to_multiset(
        files.repair_report(spark, awkward_dir).selectExpr(
            "file_name", "status = 'intact'", "n_records", "n_bytes"
        )
    ) == to_multiset(
        (
            name,
            isinstance(try_parse_json(body), list | dict),
            len(recovered[name]),
            len(body),
        )
        for name, body in bodies.items()
    )


def test_recovered_records_add_citations_in_both_directions(spark, awkward_dir):
    existing_papers = read_rows(awkward_dir, "papers")
    records = [
        record
        for row in read_rows(awkward_dir, "cut_files")
        for record in recover_records(row["body"])
    ]
    ids, edges_before = extract_citation_graph(existing_papers)
    _, edges_after = extract_citation_graph(
        existing_papers
        + [
            make_paper(record.get("id"), refs=record.get("references"))
            for record in records
        ]
    )
    assert {
        ("a", "x"),
        ("x", "a"),
        ("x", "y"),
        ("c", "a"),
    } <= edges_after - edges_before
    assert to_multiset(
        collection.repair_and_link_papers(spark, awkward_dir)
    ) == to_multiset(
        (src, dst, src not in ids, dst not in ids)
        for src, dst in edges_after - edges_before
    )


def test_repair_preserves_all_fields_and_overwrites_previous_output(spark, tmp_path):
    source = tmp_path / "cut"
    output = str(tmp_path / "repaired")
    source.mkdir()
    (source / "empty.json").write_bytes(b"")
    for doi in ("first", "second"):
        (source / "cut.json").write_text(
            f'[{{\n "id": "é",\n "doi": "{doi}"\n}}, {{"id": "lost', encoding="utf-8"
        )
        main(["repair", str(source), output])
    assert read_paper_records(read_text_files(spark, output), ["id", "doi"]).drop(
        "file_name"
    ).collect() == [("é", "second")]
    assert spark.read.json(output).select("id", "doi").collect() == [("é", "second")]
    assert to_multiset(
        TableSet(spark, f"{output}/_report").read("outcomes").select("status")
    ) == to_multiset([("repaired",), ("no_closing_bracket",)])


def test_empty_truncated_and_undecodable_files_are_listed_as_rejected(spark, tmp_path):
    bodies = {
        "a b+%.json": b'[{"id": "a"}]',
        "empty é.json": b"",
        "cut.json": b'[{"id": "b"},',
        "bytes.json": b'[{"id": "\xff"}]',
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    delivery = read_delivery(read_text_files(spark, f"{tmp_path}/*.json"))
    assert [
        (Path(row.file_name).name, row.id) for row in delivery.records.collect()
    ] == [("a b+%.json", "a")]
    assert sorted(
        Path(name).name for (name,) in delivery.rejected.select("file_name").collect()
    ) == sorted(list(bodies)[1:])


def test_json_lines_give_the_same_records_as_an_array(spark, tmp_path):
    (tmp_path / "papers.jsonl").write_text(
        "\n\n".join(json.dumps(to_json_record(row)) for row in EDGE_CASES)
    )
    assert to_multiset(
        read_paper_records(read_paper_lines(spark, str(tmp_path))).drop("file_name")
    ) == to_multiset(EDGE_CASES)


def test_indexed_abstract_parses_from_string_or_object(spark, awkward_dir):
    def normalize_json(value):
        return json.dumps(
            (try_parse_json(value) or value) if isinstance(value, str) else value
        )

    parsed_files = [
        try_parse_json(row["body"]) or []
        for row in read_rows(awkward_dir, "dump_files")
    ]
    expected = [
        (record.get("id"), normalize_json(record.get("indexed_abstract")))
        for records in parsed_files
        for record in records
    ]
    assert to_multiset(
        (row.id, normalize_json(row.indexed_abstract))
        for row in stages.read_papers(spark, awkward_dir).collect()
    ) == to_multiset(expected)


def test_field_profile_counts_every_value(spark, awkward_dir):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "long",
        float: "double",
    }
    counts = Counter()

    def visit(path, value):
        counts[path[1:], type_names.get(type(value), "null")] += bool(path)
        for key in value if isinstance(value, dict) else ():
            visit(f"{path}.{key}", value[key])
        for element in value if isinstance(value, list) else ():
            visit(f"{path}[]", element)

    for row in read_rows(awkward_dir, "dump_files"):
        for record in try_parse_json(row["body"]) or []:
            visit("", record)
    assert counts["ID", "string"] == counts["indexed_abstract.The[]", "double"] == 1
    assert to_multiset(files.infer_paper_schema(spark, awkward_dir)) == to_multiset(
        (*key, n) for key, n in counts.items() if n
    )


def test_field_profile_types_numbers_by_literal_and_handles_deep_nesting(spark):
    longs = ["0", "-0", "9" * 19, "-" + "1" * 50]
    doubles = ["1.0", "1e2", "1" + "0" * 30 + ".0"]
    key = "1" * 30
    body = f'[{{"{key}": [{", ".join(longs + doubles)}], "deep": {"[" * 7}null{"]" * 7}}}, 5, null]'
    profile_df = profile_fields(spark.createDataFrame([(body,)], ["body"])).filter(
        "json_type != 'array'"
    )
    assert to_multiset(profile_df) == to_multiset(
        [
            (f"{key}[]", "long", 4),
            (f"{key}[]", "double", 3),
            ("deep" + "[]" * 7, "null", 1),
        ]
    )


def test_split_files_respect_record_limit_and_preserve_all_fields(
    spark, awkward_dir, tmp_path
):
    papers_df = read_table(spark, awkward_dir, "papers")
    write_paper_files(papers_df.limit(3), str(tmp_path))
    output_dir = write_paper_files(
        papers_df.repartition(3), str(tmp_path), records_per_file=50
    )
    record_counts = [
        len(json.loads(path.read_bytes()))
        for path in Path(output_dir).glob("part-*.json")
    ]
    assert 1 <= min(record_counts) and max(record_counts) == 50

    expected = read_rows(awkward_dir, "papers")
    for field in (field for row in expected for field in row["fos"] or [] if field):
        field["w"] = field["w"] if math.isfinite(field["w"] or 0) else None
    records_df = read_paper_records(read_text_files(spark, str(tmp_path)), ALL_FIELDS)
    assert to_multiset(records_df.drop("file_name")) == to_multiset(expected)


def test_split_job_returns_the_collection_unchanged(spark, awkward_dir):
    assert to_multiset(
        files.split_paper_dump(spark, awkward_dir).drop("file_name")
    ) == to_multiset(stages.core_columns(spark, awkward_dir))


def test_json_records_round_trip(spark, awkward_dir):
    encoded = stages.json_records(spark, awkward_dir).collect()
    assert to_multiset(json.loads(row.record) for row in encoded) == to_multiset(
        stages.core_columns(spark, awkward_dir)
    )


def make_edge_case_records(n_records: int) -> list[dict]:
    rng = random.Random(10)

    def make_text() -> str:
        return "".join(
            rng.choices(
                ['"', "\\", "{", "}", "},{", "]", "数", "\n", " "],
                k=rng.choice([0, 5, 300]),
            )
        )

    return [
        {
            "id": f"p{n}",
            "title": make_text(),
            "authors": [{"name": make_text()}, {}],
            make_text(): {},
        }
        for n in range(n_records)
    ]


@pytest.fixture
def tiny_chunks(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 40,
        }
    )


def test_large_arrays_are_read_in_chunks_regardless_of_formatting(
    spark, tmp_path, tiny_chunks
):
    records = make_edge_case_records(60)
    (tmp_path / "compact.json").write_bytes(
        json.dumps(records, ensure_ascii=False, separators=(",", ":")).encode()
    )
    (tmp_path / "indented.json").write_text(f" {json.dumps(records, indent=1)}\n")
    (tmp_path / "none.json").write_text("[ ]")
    chunks = [
        json.loads(row.body)
        for row in read_large_arrays(spark, str(tmp_path)).collect()
    ]
    assert max(map(len, chunks)) < 10
    assert sorted(json.dumps(record) for chunk in chunks for record in chunk) == sorted(
        map(json.dumps, records * 2)
    )


def test_splitting_truncated_array_keeps_exactly_the_complete_records(spark, tmp_path):
    source = tmp_path / "cut"
    output = str(tmp_path / "split")
    source.mkdir()
    body = '[{"id": "a", "venue": {"raw": "}"}}, {"id": "é\\"", "year": 12}]'.encode()
    for offset in range(1, len(body) + 1):
        (source / f"{offset}.json").write_bytes(body[:offset])
    main(["split", str(source), output])
    expected = [
        (record["id"], record.get("year"))
        for offset in range(len(body) + 1)
        for record in recover_records(body[:offset])
    ]
    assert to_multiset(
        read_paper_records(read_text_files(spark, output)).select("id", "year")
    ) == to_multiset(expected)


def test_large_file_without_record_boundary_raises(
    spark, tmp_path, tiny_chunks, monkeypatch
):
    monkeypatch.setattr("citeweave.sources.large_arrays.MAX_RECORD_BYTES", 5000)
    (tmp_path / "object.json").write_text(
        json.dumps({"papers": make_edge_case_records(60)})
    )
    with pytest.raises(ValueError, match="no record ends"):
        read_large_arrays(spark, str(tmp_path))
    (tmp_path / "object.json").write_text(
        json.dumps([{"papers": make_edge_case_records(60)}])
    )
    with pytest.raises(ValueError, match="no record ends"):
        read_dump(chunk_files(spark, str(tmp_path)))


def split_into_blocks(body: bytes, max_block_bytes: int) -> list[tuple[int, bytes]]:
    rng, blocks, start = random.Random(11), [], 0
    while start < len(body):
        end = start + rng.randint(0, max_block_bytes)
        blocks.append((3 * len(blocks) - 50, body[start:end]))
        start = end
    return rng.sample(blocks, len(blocks))


def test_split_large_dump_preserves_all_keys(spark, sample_dir, tmp_path):
    blocks = sorted(
        read_rows(sample_dir, "large_dump"), key=lambda block: block["block_no"]
    )
    records = recover_records(b"".join(block["body"] for block in blocks))
    result_df = files.split_large_dump(
        spark, sample_dir, str(tmp_path), records_per_file=100
    )
    assert to_multiset(result_df.drop("file_name")) == to_multiset(
        (*map(record.get, ("id", "title", "references")), len(record))
        for record in records
    )
    parts = [json.loads(path.read_bytes()) for path in tmp_path.rglob("part-*.json")]
    assert {len(part) for part in parts} <= set(range(1, 101))
    assert sorted(json.dumps(record) for part in parts for record in part) == sorted(
        map(json.dumps, records)
    )
    assert json.loads((tmp_path / "_report.json").read_text())["n_records"] == len(
        records
    )


def test_schema_inference_preserves_mixed_type_values_and_all_keys(spark, tmp_path):
    records = [
        {
            "id": "a",
            "Title": 1,
            "title": " T ",
            "year": 2001,
            "references": ["b", None],
            "w": 1,
        },
        {
            "id": None,
            "year": "2001",
            "volume": 3,
            "w": 0.5,
            "odd.key": {"The": [1], "the": [2]},
        },
        {
            "year": [1],
            "only_null": None,
            "hollow": {},
            "none": [],
            "flag": True,
            "big": 10**25,
        },
    ]
    data_dir = write_blocks(
        tmp_path, split_into_blocks(json.dumps(records, indent=1).encode()[:-2], 40)
    )
    for _ in range(2):
        result_df = files.load_inferred_papers(spark, data_dir, f"{tmp_path}/out")
    fields = {
        row.field: row[2:4] for row in result_df.filter("kind = 'field'").collect()
    }
    assert fields == {
        "id": ("string", 1),
        "Title": ("long", 1),
        "title": ("string", 1),
        "year": ("string", 3),
        "references": ("array", 1),
        "w": ("double", 2),
        "volume": ("long", 1),
        "odd.key": ("struct", 1),
        "only_null": ("string", 0),
        "hollow": ("struct", 1),
        "none": ("array", 1),
        "flag": ("boolean", 1),
        "big": ("long", 1),
    }
    records_df = result_df.filter("kind = 'record'")
    assert to_multiset(
        records_df.selectExpr("id", "title", "refs", "replace(year, ' ')", "volume")
    ) == to_multiset(
        [
            ("a", " T ", ["b", None], "2001", None),
            (None, None, None, "2001", "3"),
            (None, None, None, "[1]", None),
        ]
    )


def test_empty_dump_has_no_records(spark, tmp_path):
    data_dir = write_blocks(tmp_path, [])
    assert files.split_large_dump(spark, data_dir).count() == 0
    assert files.load_inferred_papers(spark, data_dir).count() == 0
