"""File utilities for any file system that Spark can write to (HDFS, object stores, local)."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20

# Archive location for replaced output folders. Readers ignore names that start with an underscore.
SUPERSEDED = "_superseded"


class FileSlice(NamedTuple):
    """A file of `size` bytes, to be read from byte offset `start`."""

    path: str
    size: int
    start: int = 0


class FileSystem:
    """Wrapper around the Hadoop file system that contains `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._settings = self._context._jsc.hadoopConfiguration()
        self._path = self._hadoop_class("fs.Path")
        self._files = self._path(path).getFileSystem(self._settings)

    def _hadoop_class(self, name: str):
        return getattr(self._context._jvm, f"org.apache.hadoop.{name}")

    def list_files(self, folder: str) -> list[FileSlice]:
        """List a folder's top-level data files sorted by name, skipping markers like `_SUCCESS`."""
        statuses = {
            status.getPath().getName(): status
            for status in self._files.listStatus(self._path(folder))
        }
        return [
            FileSlice(f"{folder}/{name}", statuses[name].getLen())
            for name in sorted(statuses)
            if not name.startswith(("_", "."))
        ]

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, for use by non-Spark readers."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(
        self, path: str, parts: Iterable[str | FileSlice], replace: bool = True
    ) -> None:
        """Concatenate strings and file slices into a file, visible at `path` only once complete."""
        staging_path = self._path(unique_path(_sibling_path(path, ".")))
        output_stream = self._files.create(staging_path, False)
        try:
            for part in parts:
                if isinstance(part, str):
                    output_stream.write(part.encode())
                else:
                    self._copy(part, output_stream)
        finally:
            output_stream.close()
        if not replace and self.exists(path):
            raise FileExistsError(f"{path} already exists")
        self._publish(staging_path, path)

    def _publish(self, staging_path, path: str) -> None:
        """Rename a staged file or folder to `path`. A file overwrites a file in a single rename."""
        target = self._path(path)
        if self._files.isFile(target) and self._files.isFile(staging_path):
            self._rename_over(staging_path, target)
            return
        if self._files.exists(target):
            archive_path = self._path(
                unique_path(_sibling_path(path, f"{SUPERSEDED}/"))
            )
            self._files.mkdirs(archive_path.getParent())
            self._rename(target, archive_path)
        self._rename(staging_path, target)

    def _rename(self, source, target) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"could not create {target}")

    def _array(self, class_name: str, items: Sequence):
        array = self._context._gateway.new_array(
            self._hadoop_class(class_name), len(items)
        )
        for index, item in enumerate(items):
            array[index] = item
        return array

    def _copy(self, file_slice: FileSlice, output_stream) -> None:
        input_stream = self._files.open(self._path(file_slice.path))
        try:
            input_stream.seek(file_slice.start)
            self._hadoop_class("io.IOUtils").copyBytes(
                input_stream, output_stream, COPY_BUFFER_BYTES
            )
        finally:
            input_stream.close()

    def _rename_over(self, source, target) -> None:
        option_class = "fs.Options$Rename"
        options = self._array(
            option_class, [self._hadoop_class(option_class).OVERWRITE]
        )
        file_context = self._hadoop_class("fs.FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(
            self._files.makeQualified(source),
            self._files.makeQualified(target),
            options,
        )


class OwnFolder(FileSystem):
    """A uniquely named folder managed by the library, which never deletes any other paths."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = unique_path(prefix)
        super().__init__(spark, self.path)

    def assemble(self, path: str, parts: Iterable[str | FileSlice]) -> None:
        """Like `write`, for strings and files in this folder. The source files may be consumed.

        Uses the file system's native concat where supported, to avoid copying data.
        """
        if not self._files.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        ):
            self.write(path, parts)
            return
        part_paths = []
        # The first part is empty, because some file systems append to it and others overwrite it.
        for part in ["", *filter(None, parts)]:
            part_path = unique_path(f"{self.path}/link")
            if isinstance(part, FileSlice) and not part.start:
                self._rename(self._path(part.path), self._path(part_path))
            else:
                self.write(part_path, [part])
            part_paths.append(self._path(part_path))
        if part_paths[1:]:
            self._files.concat(part_paths[0], self._array("fs.Path", part_paths[1:]))
        self._publish(part_paths[0], path)

    def publish(self, path: str) -> None:
        """Move this folder to `path`, archiving any existing output under `SUPERSEDED`."""
        self._files.mkdirs(self._path(self.path))
        self._publish(self._path(self.path), path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path(self.path), True)

    def remove_on_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self._files.mkdirs(self._path(self.path))
        self._files.deleteOnExit(self._path(self.path))


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[OwnFolder]:
    """Yield a hidden staging folder next to `path`, and delete it when the block exits."""
    staging_folder = OwnFolder(spark, _sibling_path(path, "_draft-"))
    try:
        yield staging_folder
    finally:
        staging_folder.remove()


@contextmanager
def published_folder(spark: SparkSession, path: str) -> Iterator[OwnFolder]:
    """Yield a staging folder that replaces `path` if the block succeeds."""
    with draft_beside(spark, path) as staging_folder:
        yield staging_folder
        staging_folder.publish(path)


def _sibling_path(path: str, prefix: str) -> str:
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{prefix}{name}"


def unique_path(prefix: str) -> str:
    """Return a unique path by appending a random UUID to `prefix`."""
    return f"{prefix}-{uuid.uuid4().hex}"
