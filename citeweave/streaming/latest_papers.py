"""Latest state of each paper, from a change feed with late, out-of-order and duplicate events."""

from pyspark.sql import DataFrame

from citeweave.operators.updates import LATEST_CHANGES, latest_changes
from citeweave.session import run_concurrently
from citeweave.storage.merged import MergedTable
from citeweave.storage.tables import TableSet

FEED_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, op string, "
    "id string, title string, year bigint, refs array<string>"
)

QUARANTINE = MergedTable("quarantine", FEED_SCHEMA, lambda changes: changes.distinct())


def merge_changes(tables: TableSet, changes: DataFrame) -> None:
    """Merge a micro-batch of upserts and deletes, quarantining changes with a null paper ID."""
    run_concurrently(
        tables.spark,
        lambda: LATEST_CHANGES.add(tables, latest_changes(changes)),
        lambda: QUARANTINE.add(tables, changes.filter("id IS NULL")),
    )


def get_active_papers(tables: TableSet) -> DataFrame:
    """Return (id, change_id, title, year, refs) of the papers that are not deleted."""
    return (
        LATEST_CHANGES.read(tables)
        .filter("op != 'delete'")
        .select("id", "change_id", "title", "year", "refs")
    )
