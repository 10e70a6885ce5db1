"""Small input tables for tests. All papers, authors and corrupt files are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "papers",
    "dump_files",
    "cut_files",
    "paper_changes",
    "saved_graphs",
    "path_requests",
    "watched_authors",
)


def make_paper(paper_id, title=None, year=None, refs=None, **extra_fields) -> dict:
    return {"id": paper_id, "title": title, "year": year, "refs": refs, **extra_fields}


def author(author_id, name=None, org=None) -> dict:
    return {"id": author_id, "name": name, "org": org}


def to_json_record(row: dict) -> dict:
    """Convert a table row to a JSON record, renaming `refs` to `references`."""
    return {"references" if key == "refs" else key: value for key, value in row.items()}


def change(
    change_id, paper_id, refs=None, hour=0, delay=timedelta(), op="upsert"
) -> dict:
    changed_at = datetime(2024, 1, 5) + timedelta(hours=hour)
    timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
    return {
        "change_id": 9_000_000 + change_id,
        "op": op,
        **timestamps,
        **make_paper(paper_id, f"v{change_id}", None, refs),
    }


# "Aa" and "BB" hash to the same vertex ID, and "x" is a dangling reference.
EDGE_CASES = [
    make_paper("a", 'Alpha; "one"', 2001, ["b", "b", "x"]),
    make_paper("b", "Béta", 2002, ["c"]),
    make_paper("c", None, 2003, None),
    make_paper("d", "Same!", None, ["d"]),
    make_paper("e", "Same?", 2005, ["x", None]),
    make_paper("f", "数据", 2006, []),
    make_paper("Aa", "Line\nbreak", 2007, ["BB"]),
    make_paper("BB", "Twin", 2008, []),
]

_CLIQUE_TITLES = [
    "",
    " padded ",
    "two\r\nlines",
    "tab\tand\x0bvertical\r",
    "!?",
    None,
    "{braces}",
]
_CLIQUE = [
    make_paper(f"k{n}", title, 1999, [f"k{m}" for m in range(7)])
    for n, title in enumerate(_CLIQUE_TITLES)
]
_CHAIN = [
    make_paper(f"link{n:02d}", f"Part {n}", 1975 + n % 50, [f"link{n + 1:02d}"])
    for n in range(55)
]


def _inverted_index_json(length, index) -> str:
    return json.dumps({"IndexLength": length, "InvertedIndex": index})


_EDGE_CASE_PAPERS = [
    *EDGE_CASES,
    *_CLIQUE,
    *_CHAIN,
    EDGE_CASES[0],
    make_paper("a", None, 1990, ["A", " b", "", "k1"], n_citation=-4),
    make_paper("b", "Béta", None, ["a"]),
    make_paper(None, "Nameless", 2000, ["a", "nowhere"]),
    make_paper("", "Empty id", 0, ["\U0001f600"]),
    make_paper("\U0001f600", "Beyond the basic plane", 2999, ["\uff5e"]),
    make_paper(
        "\uff5e",
        "Sorts first by code point, last by UTF-16 unit",
        -5,
        ["\U0001f600", "C#"],
    ),
]

_PAPERS_WITH_METADATA = [
    make_paper(
        "g",
        "Odd lists",
        2010,
        ["h", "a"],
        authors=[
            None,
            author("", "A. Nobody", " Made-up Lab "),
            author("u1", "Una One", "MADE-UP LAB"),
            author("u1"),
            author("u2", None, "Other Lab"),
            author(None, None, ""),
        ],
        fos=[
            None,
            {"name": "F", "w": float("nan")},
            {"name": "G", "w": float("inf")},
            {"name": None, "w": 1.0},
            {"name": "H", "w": 0.0},
            {"name": "I", "w": 0.25},
            {"name": "I", "w": 0.5},
            {"name": "", "w": 0.5},
        ],
        venue={"raw": "  Made-up VENUE "},
        keywords=[None, ""],
        indexed_abstract=_inverted_index_json(
            5, {"the": [0, 3], "The": [0], "end": [4, 5, -1], "unused": []}
        ),
    ),
    make_paper(
        "h",
        "Cited",
        2011,
        ["g"],
        authors=[author("u2")],
        fos=[{"name": "I", "w": 2.0}],
        venue={"raw": None},
        indexed_abstract=_inverted_index_json(2, {}),
    ),
    make_paper("i", indexed_abstract=_inverted_index_json(3, {"cut": [0]})[:-2]),
    make_paper(
        "j", indexed_abstract=_inverted_index_json(1, {"trailing": [0]}) + " junk"
    ),
    make_paper("l", indexed_abstract=_inverted_index_json(1.0, {"fraction": [0]})),
]

_EDGE_CASE_RECORDS = [to_json_record(row) for row in _EDGE_CASE_PAPERS]

EDGE_CASE_ROWS = {
    "papers": _EDGE_CASE_PAPERS + _PAPERS_WITH_METADATA,
    "dump_files": [
        {"file_name": name, "body": body}
        for name, body in {
            "compact.json": json.dumps(
                _EDGE_CASE_RECORDS, separators=(",", ":"), ensure_ascii=False
            ),
            "indented.json": json.dumps(_EDGE_CASE_RECORDS[:8], indent=2).replace(
                "\n", "\r\n"
            )
            + "\r\n",
            "keys.json": '[{"ID": "upper", "id": "lower", "Title": 1.5, '
            '"indexed_abstract": {"The": [1e2, true]}}, {}]',
            "none.json": " [ ] ",
            "empty.json": "",
            "cut.json": '[{"id": "cut-1"}, {"id": "cut-2"}',
            "junk.json": '[{"id": "junk"}] and more',
            "twice.json": '[{"id": "first"}],[{"id": "second"}]',
            "quotes.json": "[{'id': 'single'}]",
        }.items()
    ],
    "cut_files": [
        {"file_name": name, "body": body}
        for name, body in {
            "in-character.json": (
                '[{"id": "x", "references": ["a", "y"]}, {"id": "y"}, {"id": "é'.encode()[
                    :-1
                ]
            ),
            "known.json": b' {"id": "c", "references": ["a", "c"]}\0\0',
            "bad-byte.json": b'[{"id": "kept"}, {"id": "\xff"}, {"id": "lost"}]',
            "headless.json": b'"a"}, {"id": "never"}]',
            "empty.json": b"",
        }.items()
    ],
    "paper_changes": [
        change(1, "n1", ["n2", "n2", "n1", "a", None, "", "never"]),
        change(1, "n1", ["n2", "n2", "n1", "a", None, "", "never"]),
        change(2, "n2", ["n1", "n3"], hour=30, delay=timedelta(hours=24)),
        change(
            3,
            "n3",
            ["n1", "n2", "n4"],
            hour=31,
            delay=timedelta(hours=24, microseconds=1),
        ),
        change(4, "n4", hour=50, op="delete"),
        change(5, "n4", ["n1", "n2", "n3"], hour=40, delay=timedelta(days=20)),
        change(6, "n5", hour=1, op="delete"),
        change(
            7,
            "n5",
            ["n1", "n2", "n3"],
            hour=1,
            delay=timedelta(days=9, milliseconds=900),
        ),
        change(8, "b", hour=300, op="delete"),
        change(9, "x", ["c"], hour=400),
        change(10, None, ["a"]),
    ],
    "saved_graphs": [
        {"file_name": name, "body": body}
        for name, body in {
            "pair_vertices.json": '[{"id": 1}, {"id": 1, "label": ""}, {"id": 2, "label": null}]',
            "pair_edges.json": '[{"source": 1, "target": 2}, {"source": 1, "target": 2}, '
            '{"source": 3, "target": 3}]',
            "half_vertices.json": '[{"id": 1}, {"id"',
            "half_edges.json": '[{"source": 1, "target": 1}]',
            "bare.json": '{"nodes": [], "links": []}',
            "titled.json": '{"nodes": [{"id": 5, "title": "T"}], '
            '"links": [{"source": 5, "target": 6}]}',
            "list.json": '[{"nodes": [], "edges": []}]',
            "object_edges.json": '{"source": 1, "target": 2}',
            "no-edges.json": '{"nodes": [{"id": 1}]}',
            "notes.txt": "[]",
        }.items()
    ],
    "path_requests": [
        {"request_id": 100 + n, "from_id": from_id, "to_id": to_id}
        for n, (from_id, to_id) in enumerate(
            [
                ("link49", "link42"),
                ("f", "f"),
                ("x", "x"),
                (None, None),
                ("g", "k3"),
                ("d", "a"),
            ]
        )
    ],
    "watched_authors": [
        {"author_id": author_id, "author_name": None}
        for author_id in ("u1", "u2", "", "no papers")
    ],
}


def write_edge_case_tables(source: Path, target: Path) -> str:
    """Copy the tables from `source` to `target`, appending the edge-case rows."""
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)]
        )
        pq.write_table(extended, target / f"{name}.parquet")
    return str(target)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_data_dir(template_dir: str, target: Path, **rows_by_table: list[dict]) -> str:
    """Write a data directory containing only the given rows, using the `template_dir` schemas."""
    target.mkdir(exist_ok=True)
    for name in TABLES:
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            target / f"{name}.parquet",
        )
    return str(target)


def write_blocks(target: Path, blocks: list[tuple[int, bytes]]) -> str:
    """Write a data directory with only a `large_dump` table of the given (block_no, body) rows."""
    schema = pa.schema({"block_no": pa.int64(), "body": pa.binary()})
    rows = [dict(zip(schema.names, block)) for block in blocks]
    pq.write_table(pa.Table.from_pylist(rows, schema), target / "large_dump.parquet")
    return str(target)
