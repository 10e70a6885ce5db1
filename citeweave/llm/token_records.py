"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A store is a directory with three parts:

- `records/part-<shard>.rec`: concatenated frames, in ascending `doc_id` order across the shards.
- `index`: a Parquet table (doc_id, shard, offset, size, n_tokens) with one row per frame.
- `shards`: a Parquet table (shard, n_records, n_tokens, first_token). It is written last, so its
  presence marks the store as complete.

All numbers are little-endian. A frame consists of the payload length (uint64), the masked checksum
of those eight bytes (uint32), the payload, and its masked checksum (uint32). A payload consists of
the doc_id (int64), a non-null flag for it (uint8), the bytes per token id (uint8: 2 or 4), and the
token ids.
"""

import itertools
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from citeweave.llm.columns import document_id, valid_utf8_text
from citeweave.llm.tokenizing import ID_TYPE, SharedTokenizer
from citeweave.sinks.task_files import BUFFER_BYTES, resolve_arrow_path, new_file
from citeweave.storage.files import FileSystem

_LENGTH = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<q?B"
# Standard offset for masking a rotated CRC, so that the data can itself contain checksums.
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "shard", "offset", "size", "n_tokens"], pa.int64())
)
_SEQUENTIAL_READ_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)
_SHUFFLED_READ_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of `data`, rotated right by 15 bits and offset by `_MASK_DELTA`."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame_record(doc_id: int | None, token_ids: bytes, bytes_per_id: int) -> bytes:
    """Serialize a document's 32-bit token ids as a frame, using `bytes_per_id` bytes for each."""
    packed_ids = np.frombuffer(token_ids, ID_TYPE).astype(f"<u{bytes_per_id}").tobytes()
    payload = (
        struct.pack(_PAYLOAD_HEAD, doc_id or 0, doc_id is not None, bytes_per_id)
        + packed_ids
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def _read_checked(file, size: int) -> bytes:
    block = file.read(size + struct.calcsize(_CHECKSUM))
    data = block[:size]
    if block[size:] != masked_checksum(data):
        raise CorruptRecordError("a record is cut short or does not match its checksum")
    return data


def read_record(file) -> tuple[int | None, bytes]:
    """Read and validate the next frame of a binary file, returning its doc_id and 32-bit ids."""
    (length,) = struct.unpack(_LENGTH, _read_checked(file, struct.calcsize(_LENGTH)))
    payload = _read_checked(file, length)
    doc_id, has_id, bytes_per_id = struct.unpack_from(_PAYLOAD_HEAD, payload)
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEAD)
    )
    return doc_id if has_id else None, token_ids.astype(ID_TYPE).tobytes()


def _shard_name(shard: int) -> str:
    return f"records/part-{shard:07}.rec"


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 256 + len(row.get("ids", b""))
        if batch_bytes >= BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _write_shard(
    batches: Iterator[pa.RecordBatch], store_uri: str, tokenizer: SharedTokenizer
) -> Iterator[dict]:
    """Write a partition's documents and yield their index rows. Retries write identical bytes."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    bytes_per_id = (
        2 if max(tokenizer.encoder.largest_id, tokenizer.end_id) < 1 << 16 else 4
    )
    with new_file(store_uri, _shard_name(shard)) as file:
        offset = 0
        for doc_id, token_ids in tokenizer.documents(
            itertools.chain([first_batch], batches)
        ):
            size = file.write(frame_record(doc_id, token_ids, bytes_per_id))
            n_tokens = len(token_ids) // ID_TYPE.itemsize
            yield dict(
                doc_id=doc_id, shard=shard, offset=offset, size=size, n_tokens=n_tokens
            )
            offset += size


def _scan_shards(batches: Iterator[pa.RecordBatch], store_uri: str) -> Iterator[dict]:
    for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = resolve_arrow_path(store_uri, _shard_name(row["shard"]))
        token_offset = row["first_token"]
        with fs.open_input_stream(
            path, compression=None, buffer_size=BUFFER_BYTES
        ) as file:
            for _ in range(row["n_records"]):
                doc_id, token_ids = read_record(file)
                yield dict(doc_id=doc_id, start=token_offset, ids=token_ids)
                token_offset += len(token_ids) // ID_TYPE.itemsize


def _seek_records(batches: Iterator[pa.RecordBatch], store_uri: str) -> Iterator[dict]:
    for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = resolve_arrow_path(store_uri, _shard_name(row["shard"]))
        with fs.open_input_file(path) as file:
            doc_id, token_ids = read_record(
                pa.BufferReader(file.read_at(row["size"], row["offset"]))
            )
        yield dict(doc_id=doc_id, ids=token_ids)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a directory written by `write_token_records`. Every frame is validated on read.

    `ids` are returned as little-endian unsigned 32-bit integers, regardless of their stored width.
    """

    spark: SparkSession
    folder: str

    def _uri(self) -> str:
        return FileSystem(self.spark, self.folder).uri(self.folder)

    def index(self) -> DataFrame:
        """Return the location of each record as (doc_id, shard, offset, size, n_tokens)."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self) -> DataFrame:
        """Scan all shards in parallel, without using the index.

        Returns (doc_id, start, ids), where `start` is the number of tokens in all earlier records.
        """
        uri = self._uri()
        shards = self.spark.read.parquet(f"{self.folder}/shards")
        return shards.repartition(max(shards.count(), 1)).mapInArrow(
            lambda batches: _to_record_batches(
                _scan_shards(batches, uri), _SEQUENTIAL_READ_SCHEMA
            ),
            from_arrow_schema(_SEQUENTIAL_READ_SCHEMA),
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Return (doc_id, ids) in a random order determined by `seed`. Only the index is sorted."""
        uri = self._uri()
        sort_key = xxhash64(lit(seed), "shard", "offset")
        shuffled_index = self.index().orderBy(sort_key, "shard", "offset")
        return shuffled_index.mapInArrow(
            lambda batches: _to_record_batches(
                _seek_records(batches, uri), _SHUFFLED_READ_SCHEMA
            ),
            from_arrow_schema(_SHUFFLED_READ_SCHEMA),
        )


def write_token_records(
    docs: DataFrame, output_dir: str, tokenizer_file: str | None = None, end_id: int = 0
) -> TokenStore:
    """Tokenize every document, append `end_id`, and write a store with one shard per partition.

    `output_dir` must be new, and on a file system that both Spark and Arrow can access from all
    executors.

    A null or empty text is encoded as just `end_id`. Every row becomes a record: null ids sort
    first, and rows with the same id are ordered by text. Other columns are ignored. Empty input
    gives an empty store.
    """
    spark = docs.sparkSession
    fs = FileSystem(docs.sparkSession, output_dir)
    if any(
        fs.exists(f"{output_dir}/{subdir}") for subdir in ("records", "index", "shards")
    ):
        raise FileExistsError(f"{output_dir} already holds token records")
    uri = fs.uri(output_dir)
    tokenizer = SharedTokenizer(spark, tokenizer_file, end_id)
    partitioned_docs = docs.select(document_id(), valid_utf8_text()).repartitionByRange(
        "doc_id"
    )
    partitioned_docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _to_record_batches(
            _write_shard(iter(batches), uri, tokenizer), _INDEX_SCHEMA
        ),
        from_arrow_schema(_INDEX_SCHEMA),
    ).write.parquet(f"{output_dir}/index")

    store = TokenStore(spark, output_dir)
    aggregates = expr("count(1) AS n_records"), expr("sum(n_tokens) AS n_tokens")
    shards = store.index().groupBy("shard").agg(*aggregates)
    # This unpartitioned window only processes one row per writer partition.
    first_token = expr("sum(n_tokens) OVER (ORDER BY shard) - n_tokens")
    shards.withColumn("first_token", first_token).write.parquet(f"{output_dir}/shards")
    return store
