"""Intermediate results, materialized as Parquet in the cluster's shared checkpoint directory.

Writing a table truncates lineage and survives executor loss. Unlike `DataFrame.checkpoint`, it also
gives the planner accurate size statistics and allows column pruning downstream.
"""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from citeweave.storage.files import OwnFolder, unique_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A scratch table is only read by the job that wrote it, so it needs no `_SUCCESS` marker.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="citeweave-"))
    return spark.sparkContext.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a job's output path: `output` if given, else a unique path in the shared folder."""
    return (
        output.rstrip("/")
        if output
        else unique_path(f"{shared_folder(spark)}/citeweave-output/{job_name}")
    )


@functools.cache
def _application_folder(shared: str) -> str:
    folder = OwnFolder(SparkSession.active(), f"{shared}/citeweave-scratch")
    folder.remove_on_exit()
    return folder.path


def _scratch_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(shared_folder(spark))


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch folder, for intermediate files in other formats."""
    return unique_path(f"{_scratch_folder(spark)}/files")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a block when it exits, not at application exit."""
    folder = OwnFolder(spark, f"{_scratch_folder(spark)}/scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@dataclass(frozen=True)
class Snapshot:
    """A scratch table and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    folder: OwnFolder

    def discard(self) -> None:
        """Delete the files early. Nothing derived from `rows` may be evaluated afterwards."""
        self.folder.remove()


def observe_metrics(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation so the next action computes `count` and the given SQL aggregates."""
    observation = Observation()
    aggregates = [
        expr(f"{sql} AS {name}")
        for name, sql in {"count": "count(1)", **metric_exprs}.items()
    ]
    return df.observe(observation, *aggregates), observation


def write_snapshot(
    df: DataFrame, rows_per_file: int = 0, **metric_exprs: str
) -> Snapshot:
    """Write a scratch table, computing the named SQL aggregates in the same pass.

    Set `rows_per_file` to limit file size when rows are very large; 0 writes one file per partition.
    """
    spark = df.sparkSession
    folder = OwnFolder(spark, f"{_scratch_folder(spark)}/table")
    observed_df, observation = observe_metrics(df, **metric_exprs)
    observed_df.write.options(
        maxRecordsPerFile=rows_per_file, **_NO_SUCCESS_MARKER_OPTIONS
    ).parquet(folder.path)
    written_df = spark.read.schema(df.schema).parquet(folder.path)
    metrics = observation.get
    return Snapshot(written_df, metrics["count"], metrics, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table, so it can be reused without recomputation."""
    return write_snapshot(df).rows


def read_snapshots(snapshots: list[Snapshot]) -> DataFrame:
    """Read snapshots that share a schema in a single scan."""
    first_df = snapshots[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(snapshot.folder.path for snapshot in snapshots)
    )
