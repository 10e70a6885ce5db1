"""Streaming ingestion of paper files, with a ledger of loaded and rejected files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.schema import ALL_FIELDS
from citeweave.session import run_concurrently
from citeweave.sources.deliveries import (
    get_accepted_records,
    parse_paper_files,
    get_rejected_files,
)
from citeweave.sources.files import with_empty_files
from citeweave.storage.merged import MergedTable
from citeweave.storage.scratch import materialize
from citeweave.storage.tables import TableSet
from citeweave.streaming.runner import get_batch_files

LEDGER = MergedTable(
    "ledger",
    "file_name string, status string, n_records bigint, n_null_ids bigint, n_references bigint",
)


def load_files(tables: TableSet, files: DataFrame) -> None:
    """Load a batch of (file_name, body) rows into the `papers`, `quarantine` and `ledger` tables."""
    parsed_df = materialize(parse_paper_files(files, ALL_FIELDS))
    ledger_entries_df = parsed_df.groupBy("file_name").agg(
        expr("if(count(rejected_body) = 0, 'loaded', 'rejected') AS status"),
        expr("count(ordinal) AS n_records"),
        expr("count(ordinal) - count(id) AS n_null_ids"),
        expr("coalesce(sum(array_size(refs)), 0) AS n_references"),
    )
    run_concurrently(
        tables.spark,
        lambda: tables.append("papers", get_accepted_records(parsed_df)),
        lambda: tables.append("quarantine", get_rejected_files(parsed_df)),
        lambda: LEDGER.add(tables, ledger_entries_df),
    )


def load_watched_files(tables: TableSet, files: DataFrame) -> None:
    """Run `load_files` on a `watch_text_files` batch, also recording empty files as rejected."""
    load_files(tables, with_empty_files(files, get_batch_files(tables)))
