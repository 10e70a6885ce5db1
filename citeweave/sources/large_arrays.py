"""Read JSON arrays that are too large for one task, such as an entire dataset in a single file.

A task that starts mid-file does not know the parser state: whether it is inside an escape sequence
or a string, or its nesting depth. Each chunk therefore summarizes its effect on all three and where
its depth is lowest, both for starting inside and outside a string. Prefix sums over these small
summaries then resolve the actual state and the record boundaries.
"""

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    rlike,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from citeweave.operators.joins import skew_join
from citeweave.sources.salvage import is_valid_json_prefix, salvage_body
from citeweave.storage.scratch import materialize, write_snapshot

# This many bytes without a record boundary means the file is not an array of papers.
MAX_RECORD_BYTES = 256 << 20

# Approximate target size when concatenating byte blocks into chunks.
CHUNK_BYTES = 4 << 20

# Keep this low: chunks can be megabytes each, and Parquet readers load thousands of rows per batch.
CHUNKS_PER_FILE = 4

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
# Matches the chunk prefix whose meaning depends on the backslashes preceding the chunk.
_HEAD = re.compile(rb'(\\*)("?)')
_QUOTE, _OPEN, _CLOSE = b'"{}'
_SPACE = r"[ \t\r\n]*"

_CHUNK_KEY = ["file_name", "block", "number"]
_NESTING_TYPE = pa.struct(
    dict.fromkeys(["change", "lowest", "first_end", "last_end"], pa.int64())
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "file_size": pa.int64(),
        "block": pa.int64(),
        "number": pa.int64(),
        "text": pa.binary(),
        "length": pa.int64(),
        "head_quote": pa.int64(),
        "backslashes_from": pa.int64(),
        "n_quotes": pa.int64(),
        "cases": pa.list_(_NESTING_TYPE),
    }
)
_SALVAGE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "part": pa.int64(),
        "stop": pa.string(),
        "records": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ParsedDump:
    """The raw JSON of each `record` up to the end of its file or the first corrupt byte."""

    records: DataFrame
    n_records: int
    is_cut: bool


def _summarize_nesting(positions: np.ndarray, deltas: np.ndarray) -> dict:
    """Return a brace sequence's net depth change and where it closes to its minimum depth."""
    depths = deltas.cumsum()[deltas < 0]
    ends = positions[deltas < 0] + 1
    min_depth = depths.min(initial=1)
    ends = ends[depths == min_depth].tolist() or [0]
    return {
        "change": deltas.sum(),
        "lowest": min_depth,
        "first_end": ends[0],
        "last_end": ends[-1],
    }


def _build_chunk(text: bytes, **metadata) -> pa.RecordBatch:
    """Build a single-row batch with a chunk's bytes, metadata and parser state summary.

    `head_quote` is the offset of a quote preceded only by backslashes. The quote count and nesting
    cover the bytes after it, with nesting computed for starting both outside and inside a string.
    `backslashes_from` is the offset where the trailing backslashes start, or null if the chunk
    contains only backslashes.
    """
    head = _HEAD.match(text)
    codes = np.frombuffer(_ESCAPE.sub(b"  ", text[head.end() :]), np.uint8)
    quotes = np.flatnonzero(codes == _QUOTE)
    braces = np.flatnonzero((codes == _OPEN) | (codes == _CLOSE))
    deltas = np.where(codes[braces] == _OPEN, 1, -1)
    parity, braces = np.searchsorted(quotes, braces) % 2, braces + head.end()
    summary = {
        "text": text,
        "length": len(text),
        "head_quote": len(head[1]) if head[2] else None,
        "backslashes_from": len(text.rstrip(b"\\")) or None,
        "n_quotes": len(quotes),
        "cases": [
            _summarize_nesting(braces[parity == case], deltas[parity == case])
            for case in (0, 1)
        ],
    }
    return pa.RecordBatch.from_pylist([metadata | summary], _CHUNK_SCHEMA)


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate fragments into one chunk per batch and file block, restoring `}` delimiters."""
    prev_source = None
    for index, batch in enumerate(batches):
        runs = [
            pc.run_end_encode(key).run_ends.to_pylist()
            for key in batch["origin"].flatten()
        ]
        for start, end in itertools.pairwise(sorted({0}.union(*runs))):
            source = batch["origin"][start].as_py()
            prefix = [] if source["block"] == 0 and source != prev_source else [b""]
            text = b"}".join(prefix + batch["piece"][start:end].to_pylist())
            yield _build_chunk(text, number=index, **source)
            prev_source = source


def _concat_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch["body"]).to_numpy()) // CHUNK_BYTES
        ends = pc.run_end_encode(chunk_ids).run_ends.to_pylist()
        for start, end in itertools.pairwise([0, *ends]):
            text = b"".join(batch["body"][start:end].to_pylist())
            yield _build_chunk(
                text, file_name="dump", block=batch["block_no"][start].as_py(), number=0
            )


def chunk_files(spark: SparkSession, path: str) -> DataFrame:
    """Materialize the files at `path` as chunks, reading each file in parallel across executors."""
    fragments = spark.read.text(path, lineSep="}").selectExpr(
        """struct(_metadata.file_path AS file_name, _metadata.file_size,
                  _metadata.file_block_start AS block) AS origin""",
        "binary(value) AS piece",
    )
    chunks = fragments.mapInArrow(_concat_pieces, from_arrow_schema(_CHUNK_SCHEMA))
    return write_snapshot(chunks, CHUNKS_PER_FILE).rows


def chunk_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize the `body` values, ordered by `block_no`, as the chunks of a single file."""
    sorted_blocks = blocks.select("block_no", "body").orderBy("block_no")
    chunks = sorted_blocks.mapInArrow(_concat_blocks, from_arrow_schema(_CHUNK_SCHEMA))
    return write_snapshot(chunks, CHUNKS_PER_FILE).rows


def _compute_spans(chunks: DataFrame) -> DataFrame:
    """Split each chunk at its first and last record boundary into (part, start, n_bytes) rows.

    Odd parts contain complete records within a chunk. Even parts span chunks, from one chunk's last
    record boundary to the next one's first. A part too large for one task is flagged `is_overlong`
    and truncated. The window functions process only small chunk summaries, never the text.
    """
    file_window = Window.partitionBy("file_name")
    preceding = file_window.orderBy("block", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def prefix_agg(sql: str):
        return coalesce(expr(sql).over(preceding), lit(0))

    n_backslashes = col("offset") - prefix_agg("max(offset + backslashes_from)")
    n_quotes = prefix_agg("sum(head_quotes + n_quotes)") + col("head_quotes")
    resolved = (
        chunks.withColumn("offset", prefix_agg("sum(length)"))
        .withColumn(
            "head_quotes", coalesce((n_backslashes + col("head_quote") + 1) % 2, lit(0))
        )
        .withColumn("nesting", col("cases")[(n_quotes % 2).cast("int")])
        .withColumn(
            "has_end", prefix_agg("sum(nesting.change)") + col("nesting.lowest") <= 0
        )
        .withColumn("seam", 2 * prefix_agg("sum(int(has_end))"))
        .withColumn("total", F.sum("length").over(file_window))
    )
    # A closing brace at EOF has no fragment after it, so it is detectable only from the file size.
    length = "length + int(offset + length = total AND total + 1 <=> file_size)"
    splits = f"if(has_end, array(nesting.first_end, nesting.last_end, {length}), array({length}))"
    part_bytes_sql = "sum(n_bytes) OVER (PARTITION BY file_name, part"
    return (
        resolved.selectExpr(*_CHUNK_KEY, "seam", f"{splits} AS cuts")
        .selectExpr("*", "posexplode(cuts) AS (i, cut)")
        .selectExpr(
            *_CHUNK_KEY,
            "seam + i AS part",
            "coalesce(get(cuts, i - 1), 0) AS start",
            "cut",
        )
        .selectExpr(*_CHUNK_KEY, "part", "start", "cut - start AS n_bytes")
        .where("n_bytes > 0")
        .withColumn("is_overlong", expr(f"{part_bytes_sql}) > {MAX_RECORD_BYTES}"))
        .withColumn("reach", expr(f"{part_bytes_sql} ORDER BY block, number)"))
        .where(f"reach - n_bytes < {MAX_RECORD_BYTES}")
    )


def _assemble_parts(chunks: DataFrame, spans: DataFrame) -> DataFrame:
    """Return (file_name, part, is_overlong, text), with each text aligned to record boundaries."""
    text = expr("substr(concat(text, binary('}')), start + 1, n_bytes)")
    parts = chunks.join(spans, _CHUNK_KEY).withColumn("text", text)
    boundary_parts = (
        parts.where("part % 2 = 0")
        .groupBy("file_name", "part", "is_overlong")
        .agg(expr("listagg(text) WITHIN GROUP (ORDER BY block, number) AS text"))
    )
    return (
        parts.where("part % 2 = 1")
        .select(*boundary_parts.columns)
        .union(boundary_parts)
    )


def _wrap_as_json_arrays(parts: DataFrame) -> DataFrame:
    """Replace `text` with a `body` that is a valid JSON array if and only if it was well-formed.

    The first part must open the file's array, and all others must start with a comma. `is_last`
    flags a part that contains only the end of the array.
    """
    text = col("text").cast("string")
    is_first = col("part") == 0
    separator = regexp_extract(text, rf"\A{_SPACE}[\[,]", 0)
    has_valid_prefix = separator.endswith(when(is_first, "[").otherwise(","))
    records = substr("text", F.length(separator) + 1).cast("string")
    start_pattern = when(is_first, rf"\A{_SPACE}\[").otherwise(r"\A")
    return parts.select(
        *parts.drop("text").columns,
        rlike(text, concat(start_pattern, lit(rf"{_SPACE}\]{_SPACE}\z"))).alias(
            "is_last"
        ),
        concat(when(has_valid_prefix, "[").otherwise(","), records, lit("]")).alias(
            "body"
        ),
    )


def read_large_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Split JSON arrays of objects, of any size or formatting, into small (file_name, body) arrays.

    Each `file_name` has the form `<source file>#<part number>`. If a file is truncated, only its
    last part is invalid, so every complete record is preserved.
    """
    chunks = chunk_files(spark, path)
    spans = materialize(_compute_spans(chunks.drop("text")))
    if span := spans.where("is_overlong").first():
        raise ValueError(
            f"{span.file_name} has {MAX_RECORD_BYTES} bytes in which no record ends"
        )
    arrays = _wrap_as_json_arrays(_assemble_parts(chunks, spans)).where("NOT is_last")
    return arrays.select(concat_ws("#", "file_name", "part").alias("file_name"), "body")


def _salvage_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recover each part's records and set `stop` to the reason, if any, to stop reading there."""
    for batch in batches:
        for row in batch.to_pylist():
            status, records = salvage_body(row["body"])
            reason = (
                "end" if row["is_last"] else None if status == "intact" else "damage"
            )
            if (
                reason == "damage"
                and row["is_overlong"]
                and is_valid_json_prefix(row["body"][:-1])
            ):
                reason = "overlong"
            result = row | {"stop": reason, "records": records}
            yield pa.RecordBatch.from_pylist([result], _SALVAGE_SCHEMA)


def read_dump(chunks: DataFrame) -> ParsedDump:
    """Read the complete records from chunked files, up to the first invalid byte in each file.

    Corrupt data never raises, but a record larger than `MAX_RECORD_BYTES` raises `ValueError`.
    """
    arrays = _wrap_as_json_arrays(
        _assemble_parts(chunks, materialize(_compute_spans(chunks.drop("text"))))
    )
    salvaged = materialize(
        arrays.withColumn("body", col("body").cast("binary"))
        .mapInArrow(_salvage_parts, from_arrow_schema(_SALVAGE_SCHEMA))
        .selectExpr("file_name", "part", "stop", "explode_outer(records) AS record")
    )
    first_stop = expr(
        "min(struct(part, stop)) FILTER (WHERE stop IS NOT NULL) AS first"
    )
    file_status = write_snapshot(
        salvaged.groupBy("file_name").agg(first_stop),
        n_whole="count_if(first.stop = 'end')",
        overlong="max(if(first.stop = 'overlong', file_name, NULL))",
    )
    if file_name := file_status.figures["overlong"]:
        raise ValueError(
            f"{file_name} has {MAX_RECORD_BYTES} bytes in which no record ends"
        )
    records = skew_join(salvaged, file_status.rows, "file_name").where(
        "record IS NOT NULL AND (part > first.part) IS NOT TRUE"
    )
    is_truncated = file_status.figures["n_whole"] < max(file_status.count, 1)
    return ParsedDump(records.select("record"), records.count(), is_truncated)
