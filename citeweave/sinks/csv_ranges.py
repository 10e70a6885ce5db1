"""Parallel reads of a single CSV file, using byte ranges aligned to record boundaries."""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeweave.functions.codecs import DELIMITER
from citeweave.sinks.task_files import BUFFER_BYTES, resolve_arrow_path


def _open_input_file(uri: str) -> pa.NativeFile:
    parent_uri, _, file_name = uri.rpartition("/")
    filesystem, path = resolve_arrow_path(parent_uri, unquote(file_name))
    return filesystem.open_input_file(path)


def is_arrow_readable(uri: str) -> bool:
    """Check whether Arrow can open the file at a URI returned by `FileSystem.uri`."""
    try:
        _open_input_file(uri).close()
    except (pa.ArrowException, OSError):
        return False
    return True


def _iter_record_blocks(stream: pa.NativeFile) -> Iterator[bytes]:
    """Split a stream at unquoted newlines into blocks of complete records."""
    buffer = b""
    while chunk := stream.read(BUFFER_BYTES):
        buffer += chunk
        data = np.frombuffer(buffer, np.uint8)
        is_quoted = np.logical_xor.accumulate(data == ord('"'))
        block_end = np.flatnonzero((data == ord("\n")) & ~is_quoted).max(initial=-1) + 1
        yield buffer[:block_end]
        buffer = buffer[block_end:]
    if buffer:
        raise ValueError("a range of the file ends inside a record")


def _parse_csv_block(block: bytes, schema: pa.Schema) -> pa.Table:
    # Prepend a dummy header so the start of the first value is not mistaken for a byte order mark.
    csv_bytes = b"header\n" + block
    return csv.read_csv(
        pa.BufferReader(csv_bytes),
        csv.ReadOptions(
            column_names=schema.names,
            skip_rows=1,
            block_size=len(csv_bytes),
            use_threads=False,
        ),
        csv.ParseOptions(
            delimiter=DELIMITER, newlines_in_values=True, ignore_empty_lines=False
        ),
        csv.ConvertOptions(
            column_types=schema,
            check_utf8=False,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )


def read_csv_ranges(
    spark: SparkSession, uri: str, ranges: Sequence[tuple[int, int]], schema: str
) -> DataFrame:
    """Read the given (start, end) byte ranges of a CSV file, streaming one range per task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_ranges = (
            ranges[range_index]
            for batch in batches
            for range_index in batch["id"].to_pylist()
        )
        with _open_input_file(uri) as file:
            for start, end in partition_ranges:
                for block in filter(
                    None, _iter_record_blocks(file.get_stream(start, end - start))
                ):
                    yield from _parse_csv_block(block, arrow_schema).to_batches()

    return spark.range(0, len(ranges), 1, len(ranges)).mapInArrow(
        read_partition, schema
    )
