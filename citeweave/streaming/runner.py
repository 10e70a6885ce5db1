"""Run a batch update function over a stream with exactly-once semantics."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from citeweave.session import get_shuffle_partitions
from citeweave.sources.files import ANY_FILE_AGE
from citeweave.storage.files import FileSystem
from citeweave.storage.scratch import scratch_scope, write_snapshot
from citeweave.storage.tables import TableSet

BatchUpdate = Callable[[TableSet, DataFrame], None]

# Target minimum file size when staging a table for replay. Kept small to parallelize each batch.
STAGED_FILE_BYTES = 2 << 20

_PROGRESS = "_progress"


def start_updates(
    stream: DataFrame, path: str, update_fn: BatchUpdate, interval: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch to the tables under `path`, resuming from any existing checkpoint.

    A batch's writes and its ID are committed atomically, so a batch that Spark redelivers after a
    failure is skipped. The query triggers every `interval` if one is given; otherwise it stops
    after processing all available data.
    """
    spark = stream.sparkSession
    tables = TableSet(spark, path)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.last_batch:
            return
        with scratch_scope(spark), tables.transaction(batch=batch_id):
            # Snapshot so the source is read once and the update uses the caller's session config.
            snapshot = write_snapshot(batch_df)
            update_fn(
                tables, spark.read.schema(batch_df.schema).parquet(snapshot.folder.path)
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{path}/{_PROGRESS}")
        .trigger(**trigger)
        .start()
    )


def process_available(stream: DataFrame, path: str, update_fn: BatchUpdate) -> TableSet:
    """Process all data currently available in the stream and return the tables."""
    start_updates(stream, path, update_fn).awaitTermination()
    return TableSet(stream.sparkSession, path)


def get_batch_files(tables: TableSet) -> DataFrame:
    """Return the current batch's input file URIs. Only valid during a file stream update."""
    batch_id = tables.last_batch + 1
    log_glob = f"{tables.path}/{_PROGRESS}/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries = tables.spark.read.json(log_glob, "path string, batchId bigint")
    return entries.filter(f"batchId = {batch_id}").select("path")


def replay_table(
    spark: SparkSession,
    table_path: str,
    order_col: str,
    staging_dir: str,
    n_batches: int,
) -> DataFrame:
    """Replay a Parquet table as a stream. Files may be added to the table between calls.

    Micro-batches consist of whole files, so new data is first staged exactly once under
    `staging_dir`, range-partitioned by `order_col` to produce about `n_batches` batches.
    """
    schema = spark.read.parquet(table_path).schema
    batch_bytes = FileSystem(spark, table_path).size(table_path) / n_batches
    files_per_batch = min(
        math.ceil(batch_bytes / STAGED_FILE_BYTES), get_shuffle_partitions(spark)
    )

    def build_reader() -> DataStreamReader:
        return spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)

    # The file source only accepts a single file through a glob. This glob also matches a directory.
    parent_dir, separator, name = table_path.rpartition("/")
    source_stream = build_reader().parquet(f"{parent_dir}{separator}{{{name}}}")
    writer = source_stream.repartitionByRange(
        n_batches * files_per_batch, order_col
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{staging_dir}/rows",
        "parquet",
        checkpointLocation=f"{staging_dir}/{_PROGRESS}",
    ).awaitTermination()
    return (
        build_reader()
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{staging_dir}/rows")
    )
