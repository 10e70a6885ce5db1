"""Readers for deliveries: batches of files that each contain a JSON array of paper records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citeweave.functions.codecs import with_parsed_json
from citeweave.schema import (
    GRAPH_FIELDS,
    json_key,
    build_json_schema,
    build_record_columns,
)
from citeweave.storage.scratch import write_snapshot


@dataclass(frozen=True)
class Delivery:
    """Records from a delivery's valid files, and (file_name, body) rows for its rejected files."""

    records: DataFrame
    rejected: DataFrame
    n_records: int
    n_rejected: int


def parse_paper_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse (file_name, body) rows into one row per record, or a placeholder if a file has none.

    `ordinal` is the record's position in its file, or null for a placeholder row.
    `rejected_body` is the file's content if it is not a valid JSON array of papers, otherwise null.
    """
    parsed = with_parsed_json(
        files, "body", "records", build_json_schema(fields), is_array=True
    )
    return (
        parsed.selectExpr(
            "file_name", "if(records IS NULL, body, NULL) AS rejected_body", "records"
        )
        .selectExpr(
            "file_name",
            "rejected_body",
            "posexplode_outer(records) AS (ordinal, record)",
        )
        .selectExpr(
            "file_name",
            "rejected_body",
            "ordinal",
            *build_record_columns("record", fields)
        )
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records and their file names from `parse_paper_files` output."""
    return parsed.filter("ordinal IS NOT NULL").drop("rejected_body", "ordinal")


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return (file_name, body) for each invalid file in `parse_paper_files` output."""
    return parsed.filter("rejected_body IS NOT NULL").selectExpr(
        "file_name", "rejected_body AS body"
    )


def read_paper_records(
    files: DataFrame, fields: Sequence[str] = GRAPH_FIELDS
) -> DataFrame:
    """Return records from valid files without materializing them, for single-pass queries."""
    return get_accepted_records(parse_paper_files(files, fields))


def read_delivery(files: DataFrame, fields: Sequence[str] = GRAPH_FIELDS) -> Delivery:
    """Parse the files and materialize the result, so downstream steps do not reparse the JSON."""
    snapshot = write_snapshot(
        parse_paper_files(files, fields),
        n_records="count(ordinal)",
        n_rejected="count(rejected_body)",
    )
    return Delivery(
        get_accepted_records(snapshot.rows),
        get_rejected_files(snapshot.rows),
        snapshot.figures["n_records"],
        snapshot.figures["n_rejected"],
    )


def read_valid_files(
    spark: SparkSession, path: str, fields: Sequence[str]
) -> DataFrame:
    """Read `file_name` and the given fields from JSON array files. Fail fast on malformed input."""
    records = spark.read.json(
        path, build_json_schema(fields), multiLine=True, mode="FAILFAST"
    )
    return records.select("_metadata.file_name", *map(json_key, fields)).toDF(
        "file_name", *fields
    )


def read_paper_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines as one (file_name, body) row per record, keeping large files splittable."""
    lines = spark.read.text(path).filter("trim(value) != ''")
    return lines.selectExpr(
        "_metadata.file_path AS file_name", "concat('[', value, ']') AS body"
    )
