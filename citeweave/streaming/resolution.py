"""Streaming resolution of references into edges as soon as the cited paper is known."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.operators.joins import skew_join, anti_join_large_table
from citeweave.session import run_concurrently
from citeweave.storage.merged import MergedTable
from citeweave.storage.scratch import materialize
from citeweave.storage.tables import TableSet


def _earliest_mentions(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("src_id", "dst_id").agg(
        expr("min(mentioned_at) AS mentioned_at")
    )


def _earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("dst_id").agg(expr("min(arrived_at) AS arrived_at"))


# Timestamps are stored separately from edges, since a later batch may have an earlier timestamp.
MENTIONS = MergedTable(
    "mentions",
    "src_id string, dst_id string, mentioned_at timestamp_ntz",
    _earliest_mentions,
)
ARRIVALS = MergedTable(
    "arrivals", "dst_id string, arrived_at timestamp_ntz", _earliest_arrivals
)

# Resolved references, each written once. Mentions missing from this table are still pending.
EDGES = MergedTable("edges", "src_id string, dst_id string, status string")


def resolve_references(
    stored_ids: DataFrame, tables: TableSet, changes: DataFrame
) -> None:
    """Record a batch and append newly resolved edges. `stored_ids` lists pre-existing papers."""
    upserts_df = changes.filter("id IS NOT NULL AND op != 'delete'")
    old_mentions_df = MENTIONS.added_rows(tables)
    arrivals_df = upserts_df.selectExpr("id AS dst_id", "received_at AS arrived_at")
    mentions_df = upserts_df.selectExpr(
        "id AS src_id", "explode(refs) AS dst_id", "received_at AS mentioned_at"
    )
    new_arrivals_df, new_mentions_df = run_concurrently(
        tables.spark,
        lambda: ARRIVALS.add(tables, _earliest_arrivals(arrivals_df)),
        lambda: MENTIONS.add(
            tables, _earliest_mentions(mentions_df.filter("src_id != dst_id"))
        ),
    )

    matched_mentions_df = skew_join(
        old_mentions_df, new_arrivals_df, "dst_id", "left_semi"
    )
    candidates_df = materialize(
        new_mentions_df.unionByName(matched_mentions_df)
        .select("src_id", "dst_id")
        .distinct()
    )
    known_ids_df = stored_ids.toDF("dst_id").selectExpr("dst_id", "true AS is_stored")
    known_ids_df = known_ids_df.union(
        ARRIVALS.added_rows(tables).selectExpr("dst_id", "false")
    )
    targets_df = (
        known_ids_df.join(
            candidates_df.select("dst_id").distinct(), "dst_id", "left_semi"
        )
        .groupBy("dst_id")
        .agg(expr("if(any(is_stored), 'stored', 'arrived') AS status"))
    )
    unresolved_df = anti_join_large_table(
        candidates_df, EDGES.read(tables), ["src_id", "dst_id"]
    )
    EDGES.add(
        tables,
        skew_join(unresolved_df, targets_df, "dst_id").select(
            "src_id", "dst_id", "status"
        ),
    )


def get_reference_statuses(tables: TableSet) -> DataFrame:
    """Report each reference's status: `stored` or `arrived` if its target is known, else `waiting`.

    Returns (src_id, dst_id, status, wait_seconds).
    """
    references_df = MENTIONS.read(tables).join(
        EDGES.read(tables), ["src_id", "dst_id"], "left"
    )
    return skew_join(references_df, ARRIVALS.read(tables), "dst_id", "left").selectExpr(
        "src_id",
        "dst_id",
        "coalesce(status, 'waiting') AS status",
        """CASE status
             WHEN 'stored' THEN 0
             WHEN 'arrived' THEN greatest(bigint(arrived_at - mentioned_at), 0)
           END AS wait_seconds""",
    )
