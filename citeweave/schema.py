"""Paper record schema: field names, data types and the column subsets used by jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from citeweave.errors import SchemaMismatchError

# Data type of each paper field, keyed by table column name. All fields are nullable.
PAPER_TYPES = {
    "id": "string",
    "title": "string",
    "year": "bigint",
    "refs": "array<string>",
    "abstract": "string",
    "doc_type": "string",
    "doi": "string",
    "issn": "string",
    "n_citation": "bigint",
    "keywords": "array<string>",
    "url": "array<string>",
    "authors": "array<struct<id:string,name:string,org:string>>",
    "v12_id": "bigint",
    "v12_authors": "array<struct<id:bigint,name:string,org:string>>",
    "fos": "array<struct<name:string,w:double>>",
    "venue": "struct<raw:string>",
    "isbn": "string",
    "issue": "string",
    "lang": "string",
    "page_start": "string",
    "page_end": "string",
    "volume": "string",
    "indexed_abstract": "string",
}

ALL_FIELDS = tuple(PAPER_TYPES)

# Fields needed to build a citation graph.
GRAPH_FIELDS = ("id", "title", "year", "refs")

# Fields exposed to analysts when a delivery is loaded into a table.
ANALYST_FIELDS = (
    "id",
    "title",
    "doi",
    "keywords",
    "n_citation",
    "year",
    "issn",
    "url",
    "abstract",
    "authors",
    "doc_type",
    "v12_authors",
    "refs",
    "v12_id",
)


def json_key(field: str) -> str:
    """Return a field's JSON key. Tables use `refs` because `references` is reserved in SQL."""
    return "references" if field == "refs" else field


def build_json_schema(fields: Iterable[str]) -> str:
    """Build the DDL schema string for reading the given fields from JSON."""
    return ", ".join(f"`{json_key(field)}` {PAPER_TYPES[field]}" for field in fields)


def build_record_columns(struct_col: str, fields: Iterable[str]) -> list[str]:
    """Build expressions to flatten a struct parsed with `build_json_schema` into table columns."""
    return [f"{struct_col}.`{json_key(field)}` AS {field}" for field in fields]


def validate_paper_schema(papers: DataFrame) -> None:
    """Raise if any paper field is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(papers.dtypes)
    mismatches = [
        f"{field} should be {expected_type} but is {actual_types.get(field, 'missing')}"
        for field, expected_type in PAPER_TYPES.items()
        if actual_types.get(field) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
