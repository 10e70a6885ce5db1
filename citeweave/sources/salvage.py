"""Recovery of complete records from truncated or corrupt JSON files.

Spark's JSON reader rejects a whole file at the first error, so tasks find the record boundaries
with the standard library's decoder. Applying a schema to the records is left to Spark.
"""

import codecs
import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from citeweave.schema import GRAPH_FIELDS, build_json_schema, build_record_columns

_JSON_SPACE = " \t\r\n"
_COMMA = re.compile(f"[{_JSON_SPACE}]*,[{_JSON_SPACE}]*")
_ARRAY_START = re.compile(rf"\[[{_JSON_SPACE}]*")


def _reject_constant(name: str) -> None:
    """Make Python's decoder reject NaN and Infinity, which are not valid JSON."""
    raise ValueError(f"{name} is not JSON")


def _extract_complete_objects(text: str) -> tuple[list[str], bool]:
    """Return the raw JSON of each complete top-level object, and whether the whole text is valid."""
    decoder = json.JSONDecoder(
        parse_constant=_reject_constant, parse_int=str, parse_float=str
    )
    objects = []
    try:
        if text.startswith("{"):
            _, end = decoder.raw_decode(text)
            return [text[:end]], end == len(text)
        separator = _ARRAY_START.match(text)
        if not separator:
            return [], False
        if text[separator.end() :] == "]":
            return [], True
        while separator:
            value, end = decoder.raw_decode(text, separator.end())
            if isinstance(value, dict):
                objects.append(text[separator.end() : end])
            separator = _COMMA.match(text, end)
        return objects, text[end:].lstrip(_JSON_SPACE) == "]"
    except (ValueError, RecursionError):
        return objects, False


def salvage_body(body: bytes) -> tuple[str, list[str]]:
    """Return a file's status and the raw JSON of the records that precede any corruption."""
    try:
        text, is_utf8 = body.decode(), True
    except UnicodeDecodeError as error:
        text, is_utf8 = body[: error.start].decode(), False
    records, is_json = _extract_complete_objects(text.strip(_JSON_SPACE))
    if is_utf8 and is_json:
        return "intact", records
    if records:
        return "repaired", records
    return (
        "invalid" if b"}" in body or b"]" in body else "no_closing_bracket"
    ), records


def is_valid_json_prefix(body: bytes) -> bool:
    """Return whether `body` is truncated but otherwise valid JSON, judging by its last token."""
    try:
        json.loads(codecs.getincrementaldecoder("utf-8")().decode(body), parse_int=str)
    except json.JSONDecodeError as error:
        return error.msg.startswith("Unterminated") or len(
            error.doc
        ) - error.pos <= len("false")
    except (ValueError, RecursionError):
        pass
    return False


def _salvage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [salvage_body(body.as_py()) for body in batch["body"]]
        yield pa.record_batch(
            {
                "file_name": batch["file_name"],
                "n_bytes": batch["n_bytes"],
                "status": pa.array([status for status, _ in results], pa.string()),
                "records": pa.array(
                    [records for _, records in results], pa.list_(pa.string())
                ),
            }
        )


def salvage_files(files_df: DataFrame) -> DataFrame:
    """Return one row per record recovered from (file_name, body) rows, and one per file with none.

    `record` is the original JSON text and `ordinal` its position in the file. The other columns
    describe the file. `status` is `intact`, `repaired` if any record was recovered, `invalid` if
    none was but the file contains a closing bracket, or `no_closing_bracket`.
    """
    sized_df = files_df.selectExpr(
        "file_name", "bigint(octet_length(body)) AS n_bytes", "binary(body) AS body"
    )
    schema = "file_name string, n_bytes bigint, status string, records array<string>"
    return (
        sized_df.mapInArrow(_salvage_batches, schema)
        .selectExpr("*", "bigint(size(records)) AS n_records")
        .selectExpr("*", "posexplode_outer(records) AS (ordinal, record)")
        .drop("records")
    )


def build_salvage_report(salvaged_df: DataFrame) -> DataFrame:
    """Return (file_name, status, n_records, n_bytes) per file in the `salvage_files` output."""
    first_rows_df = salvaged_df.filter("ordinal IS NULL OR ordinal = 0")
    return first_rows_df.select("file_name", "status", "n_records", "n_bytes")


def select_salvaged_records(salvaged_df: DataFrame) -> DataFrame:
    """Return (file_name, ordinal, record) per record in the `salvage_files` output."""
    records_df = salvaged_df.filter("ordinal IS NOT NULL")
    return records_df.selectExpr("file_name", "bigint(ordinal) AS ordinal", "record")


def parse_salvaged_papers(
    salvaged_df: DataFrame, fields: Sequence[str] = GRAPH_FIELDS
) -> DataFrame:
    """Return (file_name, ordinal) and the given paper fields of each recovered record."""
    parsed_df = select_salvaged_records(salvaged_df).withColumn(
        "record", from_json("record", build_json_schema(fields))
    )
    return parsed_df.selectExpr(
        "file_name", "ordinal", *build_record_columns("record", fields)
    )
