"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A small numbered commit file then lists the folders that make up
each table, so a job that fails midway leaves the committed tables unchanged.
"""

import bisect
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citeweave.session import run_concurrently
from citeweave.storage.files import FileSystem, unique_path

# Tiered compaction merges this many folders of one tier into a single folder of the next. After n
# appends, a table has about log n folders, and each row has been rewritten about log n times.
MAX_APPENDS = 16

Combine = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the combine function for append-only logs."""
    return rows


class TableSet:
    """A transactional set of tables under one path. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._load()

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _count_commits(self) -> int:
        """Count commits by exponential search, which relies on versions being contiguous."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect.bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _load(self) -> None:
        self._n_commits = self._count_commits()
        self._state = {"batch": -1, "folders": {}, "schemas": {}, "appends": {}}
        if self._n_commits:
            self._state = json.loads(
                self._files.read_text(self._commit_path(self._n_commits - 1))
            )

    def __contains__(self, name: str) -> bool:
        return name in self._state["folders"]

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._state["batch"]

    def folders(self, name: str) -> list[str]:
        """Return a table's current data folders. Any others under its path are superseded."""
        return [
            f"{self.path}/{folder}" for folder in self._state["folders"].get(name, [])
        ]

    def n_appends(self, name: str) -> int:
        """Return the number of appends since the table was last replaced."""
        return self._state["appends"].get(name, 0)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.spark.read.schema(self._state["schemas"][name]).parquet(
            *self.folders(name)
        )

    @contextmanager
    def transaction(self, batch: int | None = None) -> Iterator[None]:
        """Commit the block's writes when it exits, or roll them back if it raises."""
        try:
            yield
            if batch is not None:
                self._state["batch"] = batch
            self._files.write(
                self._commit_path(self._n_commits),
                [json.dumps(self._state)],
                replace=False,
            )
        except BaseException:
            self._load()
            raise
        self._n_commits += 1

    def new_folder(self, name: str, keep_earlier: bool = False) -> str:
        """Register a data folder within a transaction. Returns its path for the caller to write to."""
        folder = unique_path(f"{name}/data")
        existing_folders = self._state["folders"].get(name, []) if keep_earlier else []
        self._state["folders"][name] = [*existing_folders, folder]
        return f"{self.path}/{folder}"

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows` within a transaction. Returns the written rows."""
        self._state["appends"][name] = 0
        return self._write(name, rows, self.new_folder(name))

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Like `replace`, but write several tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def append(
        self, name: str, rows: DataFrame, combine: Combine = keep_all
    ) -> DataFrame:
        """Append `rows` to a table within a transaction. Returns the written rows.

        `combine` is applied to the rows of appended folders when they are compacted.
        """
        written_df = self._write(name, rows, self.new_folder(name, keep_earlier=True))
        count = self._state["appends"][name] = self.n_appends(name) + 1
        while count % MAX_APPENDS == 0:
            to_compact_df = self.spark.read.schema(written_df.schema).parquet(
                *self.folders(name)[-MAX_APPENDS:]
            )
            del self._state["folders"][name][-MAX_APPENDS:]
            self._write(
                name, combine(to_compact_df), self.new_folder(name, keep_earlier=True)
            )
            count //= MAX_APPENDS
        return written_df

    def _write(self, name: str, rows: DataFrame, folder: str) -> DataFrame:
        rows.write.parquet(folder)
        written_df = self.spark.read.schema(rows.schema).parquet(folder)
        self._state["schemas"][name] = written_df.schema.toDDL()
        return written_df


def write_tables(path: str, **tables: DataFrame) -> TableSet:
    """Overwrite the named tables under `path` in a single commit."""
    table_set = TableSet(next(iter(tables.values())).sparkSession, path)
    with table_set.transaction():
        table_set.replace_all(**tables)
    return table_set
