"""JSON and CSV documents, encoded and written by all executors in parallel.

The output `Layout` is set by the caller and never depends on data size. With either layout, the
target is replaced only after all writes have succeeded.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, from_json, lit

from citeweave.functions.codecs import DELIMITER, to_delimited_record, to_json_record
from citeweave.session import run_concurrently
from citeweave.sinks.csv_ranges import is_arrow_readable, read_csv_ranges
from citeweave.sinks.task_files import PartFormat, write_parts
from citeweave.storage.files import (
    FileSlice,
    FileSystem,
    OwnFolder,
    draft_beside,
    published_folder,
)
from citeweave.storage.scratch import observe_metrics

BYTES_PER_PART = 32 << 20

_EMPTY_PART = "part-empty"


class Layout(StrEnum):
    """Output layout: a single file for viewers, or a directory of self-contained part files.

    A single file is merged from the task outputs by native concatenation where supported (e.g.
    HDFS), and otherwise by one streaming copy. Part files need no merge, so they scale to any size.
    """

    FILE = "file"
    PARTS = "parts"


@dataclass(frozen=True)
class Section:
    """A document section: a fixed `opening`, then one line per row of a single-column DataFrame.

    Every line is prefixed with `separator`, since a task cannot know whether its lines come first.
    The writer strips the separator from the first line.
    """

    opening: str
    lines: DataFrame
    separator: str = ""


@dataclass(frozen=True)
class Document:
    """A written document's output path (file or directory) and line count per section.

    For a single file, `ranges` holds the record-aligned (start, end) byte offsets of each task's
    output.
    """

    spark: SparkSession
    location: str
    counts: Sequence[int]
    ranges: Sequence[tuple[int, int]] = ()

    def read_json_records(self, schema: str) -> DataFrame:
        """Read the records of all JSON arrays. One record per line makes the scan splittable."""
        lines = self.spark.read.text(self.location)
        records = lines.selectExpr("trim(LEADING ',' FROM value) AS text").filter(
            "text LIKE '{%}'"
        )
        return records.select(from_json("text", schema).alias("record")).select(
            "record.*"
        )

    def read_csv(self, schema: str) -> DataFrame:
        """Read the CSV data rows, using one task per byte range or part file.

        Values may contain line breaks, so Spark's CSV reader cannot split a file. It is used for
        part files, and as a fallback for a single file when Arrow cannot access the file system.
        """
        uri = FileSystem(self.spark, self.location).uri(self.location)
        if self.ranges and is_arrow_readable(uri):
            return read_csv_ranges(self.spark, uri, self.ranges, schema)
        return self.spark.read.csv(
            self.location,
            schema,
            sep=DELIMITER,
            header=True,
            multiLine=True,
            lineSep="\n",
            escape='"',
            nullValue="\0",
            mode="FAILFAST",
        )


def _compute_byte_ranges(fragments: Sequence[str | FileSlice]) -> list[tuple[int, int]]:
    """Return the (start, end) byte offsets of each file slice in the concatenated output."""
    sizes = (
        len(x.encode()) if isinstance(x, str) else x.size - x.start for x in fragments
    )
    ranges = itertools.pairwise(itertools.accumulate(sizes, initial=0))
    return [bounds for bounds, x in zip(ranges, fragments) if isinstance(x, FileSlice)]


def _write_file(path: str, sections: Sequence[Section], closing: str) -> Document:
    spark = sections[0].lines.sparkSession

    def write_section(
        staging: OwnFolder, index: int
    ) -> tuple[int, list[str | FileSlice]]:
        section = sections[index]
        folder = f"{staging.path}/section-{index}"
        lines, observation = observe_metrics(section.lines)
        lines.write.text(folder, compression="none")
        files = [file for file in staging.list_files(folder) if file.size]
        first = [file._replace(start=len(section.separator)) for file in files[:1]]
        return observation.get["count"], [section.opening, *first, *files[1:]]

    with draft_beside(spark, path) as staging:
        writers = [
            partial(write_section, staging, index) for index in range(len(sections))
        ]
        counts, section_fragments = zip(*run_concurrently(spark, *writers))
        fragments = [*itertools.chain(*section_fragments), closing]
        staging.assemble(path, fragments)
    return Document(spark, path, counts, _compute_byte_ranges(fragments))


def _write_parts(path: str, sections: Sequence[Section], closing: str) -> Document:
    spark = sections[0].lines.sparkSession
    suffix = PurePosixPath(path).suffix
    framing = [*(section.opening for section in sections), closing]

    def write_section(staging: OwnFolder, index: int) -> int:
        header = "".join(framing[: index + 1])
        footer = "".join(framing[index + 1 :])
        part_format = PartFormat(
            header, sections[index].separator, footer, BYTES_PER_PART
        )
        lines = sections[index].lines.toDF("line").selectExpr(r"line || '\n'")
        return write_parts(lines, staging.path, f"-{index}{suffix}", part_format)

    with published_folder(spark, path) as staging:
        writers = [
            partial(write_section, staging, index) for index in range(len(sections))
        ]
        counts = run_concurrently(spark, *writers)
        if not any(counts):
            staging.write(f"{staging.path}/{_EMPTY_PART}{suffix}", framing)
    return Document(spark, path, counts)


def write_document(
    path: str,
    sections: Sequence[Section],
    closing: str = "",
    layout: Layout = Layout.FILE,
) -> Document:
    """Write the sections in order, then `closing`, overwriting any existing document at `path`."""
    writer = _write_file if Layout(layout) is Layout.FILE else _write_parts
    return writer(path, sections, closing)


def write_fixed_text(spark: SparkSession, path: str, text: str, layout: Layout) -> None:
    """Write a document with no data rows, without triggering a Spark job."""
    if Layout(layout) is Layout.FILE:
        FileSystem(spark, path).write(path, [text])
    else:
        with published_folder(spark, path) as staging:
            staging.write(
                f"{staging.path}/{_EMPTY_PART}{PurePosixPath(path).suffix}", [text]
            )


def _build_json_section(opening: str, df: DataFrame) -> Section:
    return Section(
        opening, df.select(concat(lit(","), to_json_record(*df.columns))), ","
    )


def write_json_array(
    path: str, df: DataFrame, layout: Layout = Layout.FILE
) -> Document:
    """Write the rows as a JSON array of objects."""
    return write_document(path, [_build_json_section("[\n", df)], "]\n", layout)


def write_json_object(
    path: str, layout: Layout = Layout.FILE, **arrays: DataFrame
) -> Document:
    """Write a JSON object with an array of objects for each key in `arrays`."""
    sections = [
        _build_json_section(f'{"]," if index else "{"}"{name}":[\n', df)
        for index, (name, df) in enumerate(arrays.items())
    ]
    return write_document(path, sections, "]}\n", layout)


def write_csv(path: str, df: DataFrame, layout: Layout = Layout.FILE) -> Document:
    """Write the rows as semicolon-delimited CSV with a header."""
    section = Section(
        DELIMITER.join(df.columns) + "\n", df.select(to_delimited_record(*df.columns))
    )
    return write_document(path, [section], layout=layout)
