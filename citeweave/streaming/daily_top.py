"""Daily rankings of the works most cited by incoming papers.

Lateness is determined by a change's own event and arrival timestamps rather than by a watermark, so
the result does not depend on how the feed is batched or ordered.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from citeweave.operators.joins import anti_join_large_table
from citeweave.operators.ranking import top_k_per_group
from citeweave.session import run_concurrently
from citeweave.storage.merged import MergedTable
from citeweave.storage.scratch import write_snapshot
from citeweave.storage.tables import TableSet
from citeweave.streaming.latest_papers import FEED_SCHEMA

TOP_N = 10
IS_ON_TIME = "received_at <= changed_at + INTERVAL 24 HOURS"


def _max_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("change_day", "cited_id").agg(
        expr("max(n_citing) AS n_citing")
    )


LATE_CHANGES = MergedTable(
    "late_changes", FEED_SCHEMA, lambda changes: changes.distinct()
)
COUNTED_CITATIONS = MergedTable(
    "counted", "change_day date, cited_id string, citing_id string"
)
CITATION_COUNTS = MergedTable(
    "counts", "change_day date, cited_id string, n_citing bigint", _max_counts
)
TOP_CITED = MergedTable(
    "top_cited", "change_day date, place bigint, cited_id string, n_citing bigint"
)


def _increment_counts(tables: TableSet, changes: DataFrame) -> DataFrame:
    """Add previously uncounted citations to the daily counts and return the updated totals."""
    citations_snapshot = write_snapshot(
        changes.selectExpr(
            "date(changed_at) AS change_day",
            "explode(refs) AS cited_id",
            "id AS citing_id",
        )
        .filter("cited_id != '' AND cited_id != citing_id")
        .distinct(),
        first_day="min(change_day)",
        last_day="max(change_day)",
    )
    # This predicate is pushed down to the Parquet scans, which skip data outside the date range.
    in_date_range = col("change_day").between(
        citations_snapshot.figures["first_day"], citations_snapshot.figures["last_day"]
    )
    counted_df = COUNTED_CITATIONS.read(tables).filter(in_date_range)
    new_citations_df = COUNTED_CITATIONS.add(
        tables,
        anti_join_large_table(citations_snapshot.rows, counted_df, counted_df.columns),
    )

    key_cols = ["change_day", "cited_id"]
    increments_df = new_citations_df.groupBy(*key_cols).agg(
        expr("count(1) AS n_citing")
    )
    previous_df = (
        CITATION_COUNTS.added_rows(tables)
        .filter(in_date_range)
        .join(increments_df, key_cols, "left_semi")
    )
    totals_df = (
        increments_df.union(_max_counts(previous_df))
        .groupBy(*key_cols)
        .agg(expr("sum(n_citing) AS n_citing"))
    )
    return CITATION_COUNTS.add(tables, totals_df)


def _update_rankings(tables: TableSet, updated_counts_df: DataFrame) -> None:
    """Re-rank each day's previous top N and updated works, which suffices as counts only grow."""
    candidates_df = _max_counts(
        TOP_CITED.read(tables).drop("place").union(updated_counts_df)
    )
    ranked_df = top_k_per_group(
        candidates_df, ["change_day"], [desc("n_citing"), "cited_id"], TOP_N
    )
    tables.replace(
        TOP_CITED.name, ranked_df.select("change_day", "place", "cited_id", "n_citing")
    )


def count_citations(tables: TableSet, changes: DataFrame) -> None:
    """Update the rankings from a micro-batch, routing late changes to `LATE_CHANGES`."""
    on_time_df = changes.filter(f"op != 'delete' AND {IS_ON_TIME}")
    run_concurrently(
        tables.spark,
        lambda: _update_rankings(tables, _increment_counts(tables, on_time_df)),
        lambda: LATE_CHANGES.add(tables, changes.filter(f"NOT ({IS_ON_TIME})")),
    )
