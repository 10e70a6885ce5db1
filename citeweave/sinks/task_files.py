"""Write files directly from tasks, for file names or framing that Spark's writers do not support.

The output directory must be accessible through Arrow from every executor. Files become visible only
when complete, and every task attempt writes the same files, so retries are idempotent.
"""

import itertools
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from citeweave.storage.files import FileSlice, FileSystem, OwnFolder, draft_beside
from citeweave.storage.scratch import observe_metrics, write_snapshot

BUFFER_BYTES = 1 << 22


class PartFormat(NamedTuple):
    """Part file format: `head`, the lines with the first `separator` stripped, then `tail`.

    The writer rolls over to a new file after the line that reaches `max_bytes` or `max_lines`.
    """

    head: str
    separator: str
    tail: str
    max_bytes: int
    max_lines: int = 1 << 62


def resolve_arrow_path(folder_uri: str, name: str) -> tuple[ArrowFileSystem, str]:
    """Return the Arrow file system and path for a file under a URI from `FileSystem.uri`."""
    fs, folder = ArrowFileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))
    return fs, f"{folder}/{name}"


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file within a task and rename it to `name` on successful exit."""
    fs, path = resolve_arrow_path(folder_uri, name)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)


def _concat_lines(lines: pa.Array) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), b"")[
        0
    ].as_py()


def _iter_part_bodies(
    batches: Iterator[pa.RecordBatch], fmt: PartFormat
) -> Iterator[bytes]:
    body, n_lines = bytearray(), 0
    for batch in batches:
        lines, start = batch["line"], 0
        offsets = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy()))
        while start < len(lines):
            max_end = int(
                np.searchsorted(offsets, offsets[start] + fmt.max_bytes - len(body))
            )
            chunk = lines[start : min(max_end, start + fmt.max_lines - n_lines)]
            body += _concat_lines(chunk)
            start = start + len(chunk)
            n_lines = n_lines + len(chunk)
            if n_lines == fmt.max_lines or len(body) >= fmt.max_bytes:
                yield body
                body, n_lines = bytearray(), 0
    if n_lines:
        yield body


def _run(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def write_parts(lines: DataFrame, folder: str, suffix: str, fmt: PartFormat) -> int:
    """Write a single-column DataFrame to `part-<partition>-<index><suffix>`, without a shuffle.

    Returns the number of lines written. Never writes empty part files.
    """
    uri = FileSystem(lines.sparkSession, folder).uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, body in enumerate(_iter_part_bodies(batches, fmt)):
            name = f"part-{TaskContext.get().partitionId():06}-{index:04}{suffix}"
            with new_file(uri, name) as file:
                file.write(
                    fmt.head.encode() + body[len(fmt.separator) :] + fmt.tail.encode()
                )
            yield pa.record_batch({"name": [name]})

    observed, observation = observe_metrics(
        lines.toDF("line").selectExpr("binary(line) AS line")
    )
    _run(
        observed.sortWithinPartitions(xxhash64("line"), "line").mapInArrow(
            write, "name string"
        )
    )
    return observation.get["count"]


def _iter_array_bodies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Group sorted (name, line) rows by name, stripping the leading comma from each group."""

    def iter_runs() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            ends = pc.run_end_encode(batch["name"]).run_ends.to_pylist()
            for start, end in itertools.pairwise([0, *ends]):
                yield batch["name"][start].as_py(), _concat_lines(
                    batch["line"][start:end].drop_null()
                )

    for name, runs in itertools.groupby(iter_runs(), key=lambda run: run[0]):
        chunks = (chunk for _, chunk in runs if chunk)
        yield name, itertools.chain([next(chunks, b"")[1:]], chunks)


def _build_array_lines(elements: DataFrame) -> DataFrame:
    """Return (name, place, line): elements at place 0, per-name start/end markers at -1 and 1."""
    lines = elements.selectExpr(
        "name", "0 AS place", r"binary(',' || text || '\n') AS line"
    )
    markers = (
        elements.select("name")
        .distinct()
        .selectExpr("*", "explode(array(-1, 1))", "NULL")
    )
    return lines.filter("line IS NOT NULL").union(markers)


def _write_array_parts(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, body in _iter_array_bodies(batches):
        with new_file(
            uri, f"{name}/part-{TaskContext.get().partitionId():06}.json"
        ) as file:
            file.writelines(itertools.chain([b"[\n"], body, [b"]\n"]))
        yield pa.record_batch({"name": [name]})


def _write_array_fragments(
    uri: str, draft_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Commit arrays contained in this partition; yield metadata for the rest (at most two)."""
    partition_id = TaskContext.get().partitionId()
    markers = defaultdict(set)

    def track_markers() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for marker in batch.filter(pc.not_equal(batch["place"], 0)).to_pylist():
                markers[marker["name"]].add(marker["place"])
            yield batch

    for name, body in _iter_array_bodies(track_markers()):
        fragment = uuid.uuid4().hex
        seen_markers = markers[name]
        with new_file(draft_uri, fragment) as file:
            file.write(b"[\n" if -1 in seen_markers else b"")
            has_data = sum(map(file.write, body)) > 0
            file.write(b"]\n" if 1 in seen_markers else b"")
            size = file.tell()
        if len(markers.pop(name)) == 2:
            _move_staged_file(draft_uri, fragment, uri, name)
        else:
            meta = dict(
                name=name,
                task=partition_id,
                piece=fragment,
                size=size,
                is_filled=has_data,
            )
            yield pa.RecordBatch.from_pylist([meta])


def _move_staged_file(
    draft_uri: str, staged_name: str, folder_uri: str, name: str
) -> None:
    fs, path = resolve_arrow_path(folder_uri, name)
    fs.create_dir(path.rpartition("/")[0])
    fs.move(resolve_arrow_path(draft_uri, staged_name)[1], path)


def _write_array_files(sorted_df: DataFrame, folder: str) -> None:
    with draft_beside(sorted_df.sparkSession, folder) as staging:
        uri = staging.uri(folder)
        draft_uri = staging.uri(staging.path)
        manifest = sorted_df.mapInArrow(
            partial(_write_array_fragments, uri, draft_uri),
            "name string, task long, piece string, size long, is_filled boolean",
        )
        for name, rows in itertools.groupby(
            sorted(manifest.collect()), key=lambda row: row.name
        ):
            fragments, has_data, merged_name = [], False, uuid.uuid4().hex
            for row in rows:
                separator = "," if has_data and row.is_filled else ""
                fragments += [
                    separator,
                    FileSlice(f"{staging.path}/{row.piece}", row.size),
                ]
                has_data |= row.is_filled
            staging.assemble(f"{staging.path}/{merged_name}", fragments)
            _move_staged_file(draft_uri, merged_name, uri, name)


def write_named_arrays(
    elements: DataFrame, folder: str, as_parts: bool = False
) -> None:
    """Write (name, JSON string) rows as one JSON array file per name, skipping null elements.

    Rows are range-partitioned and sorted, so multiple tasks write a large array in parallel. The
    fragments are merged by `OwnFolder.assemble`. With `as_parts`, the merge is skipped and each
    name becomes a directory of JSON array files.
    """
    snapshot = write_snapshot(elements.toDF("name", "text"))
    keys = ("name", "place", "line")
    sorted_df = (
        _build_array_lines(snapshot.rows)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    if as_parts:
        uri = FileSystem(elements.sparkSession, folder).uri(folder)
        _run(sorted_df.mapInArrow(partial(_write_array_parts, uri), "name string"))
    else:
        _write_array_files(sorted_df, folder)
    snapshot.discard()
