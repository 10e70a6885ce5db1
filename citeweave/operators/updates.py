"""Incremental updates to a stored collection from batch deliveries and a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

from citeweave.functions.aggregates import min_row
from citeweave.operators.citations import citations, paper_ids, references
from citeweave.operators.graph import union_with_kind
from citeweave.operators.joins import with_both_ends, join_on_endpoint
from citeweave.operators.keyed import KeyedTable
from citeweave.schema import ALL_FIELDS, GRAPH_FIELDS
from citeweave.storage.merged import MergedTable
from citeweave.storage.tables import TableSet

PAPERS = KeyedTable("papers", ("id",))
CITATIONS = KeyedTable("citations", ("src", "dst"))


def merge_duplicate_papers(papers: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the smallest row by title and year and merging all references."""
    rows = papers.filter("id IS NOT NULL")
    extra_columns = [column for column in papers.columns if column not in GRAPH_FIELDS]
    deduplicated = rows.groupBy("id").agg(
        min_row("title", "year", *extra_columns).alias("kept")
    )
    # Each task shuffles one set per id, so a heavily duplicated record does not cause skew.
    exploded_refs = rows.selectExpr("id", "explode(refs) AS ref")
    merged_refs = exploded_refs.groupBy("id").agg(
        expr("sort_array(collect_set(ref)) AS refs")
    )
    return deduplicated.join(merged_refs, "id", "left").selectExpr(
        "id",
        "kept.title",
        "kept.year",
        "coalesce(refs, array()) AS refs",
        *(f"kept.{column}" for column in extra_columns),
    )


def initialize_collection(tables: TableSet, papers: DataFrame) -> None:
    """Create any missing tables: papers from `papers`, and citations from the stored papers."""
    if PAPERS.name in tables and CITATIONS.name in tables:
        return
    with tables.transaction():
        if PAPERS.name not in tables:
            PAPERS.replace(tables, merge_duplicate_papers(papers.select(*ALL_FIELDS)))
        CITATIONS.replace(tables, citations(PAPERS.read(tables), is_consolidated=True))


def upsert_papers(tables: TableSet, records: DataFrame) -> DataFrame:
    """Upsert records into the stored papers by id and update the citations.

    Call within a transaction. Returns (id, action) for each incoming id, where action is `inserted`
    or `updated`.
    """
    previous_papers = PAPERS.read(tables)
    existing_ids = previous_papers.selectExpr("id", "'updated' AS action")
    upserted = PAPERS.merge(tables, merge_duplicate_papers(records))
    _update_citations(tables, previous_papers, upserted)
    return (
        upserted.select("id")
        .join(existing_ids, "id", "left")
        .fillna({"action": "inserted"})
    )


def quarantine_files(tables: TableSet, rejected: DataFrame) -> None:
    """Upsert (file_name, body) rows into `quarantine` by file name. Call within a transaction."""
    if "quarantine" in tables:
        retained = tables.read("quarantine").join(rejected, "file_name", "left_anti")
        rejected = rejected.union(retained)
    tables.replace("quarantine", rejected)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each id's latest change by (changed_at, change_id), regardless of arrival order."""
    change = struct("changed_at", "change_id", "op", "title", "year", "refs")
    latest = max_by(change, struct("changed_at", "change_id")).alias("latest")
    return (
        changes.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(latest)
        .select("id", "latest.*")
    )


# Deletes are kept as tombstones, so an older, late-arriving upsert cannot restore a deleted paper.
LATEST_CHANGES = MergedTable(
    "latest_changes",
    "id string, changed_at timestamp_ntz, change_id bigint, op string, "
    "title string, year bigint, refs array<string>",
    latest_changes,
)


def filter_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each id's latest change if newer than those applied, with the one it `replaces`."""
    last_applied = latest_changes(
        applied.join(changes.select("id").distinct(), "id", "left_semi")
    )
    joined = latest_changes(changes).join(
        last_applied.selectExpr("id", "struct(*) AS replaces"), "id", "left"
    )
    return joined.filter(
        "replaces IS NULL OR (changed_at, change_id) > (replaces.changed_at, replaces.change_id)"
    )


def _get_affected_edges(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return (src, dst, src_changed) for the edges that have a changed id at either endpoint."""
    flagged_edges = with_both_ends(
        edges, changes.selectExpr("id", "true AS changed"), "left"
    )
    return flagged_edges.filter("src_changed OR dst_changed").selectExpr(
        "src", "dst", "src_changed IS TRUE AS src_changed"
    )


def _get_existence_flags(
    previous_papers: DataFrame, changed_papers: DataFrame
) -> DataFrame:
    """Return (paper_id, was_paper, is_paper): whether an id exists before and after a merge."""
    before = paper_ids(previous_papers).selectExpr("paper_id", "true AS was_paper")
    after = changed_papers.selectExpr(
        "id AS paper_id", "is_deleted IS FALSE AS is_paper"
    )
    return before.join(after, "paper_id", "full").fillna(
        {"was_paper": False, "is_paper": True}
    )


def _update_citations(
    tables: TableSet, previous_papers: DataFrame, changed_papers: DataFrame
) -> DataFrame:
    """Recompute the citations with a changed `id` at either endpoint and merge the delta.

    `previous_papers` is the pre-merge table and `changed_papers` the update the merge wrote. Stored
    citations always match `previous_papers`, so one pass over its references covers both the old
    and new state. Returns (src, dst, action) for the citations that were `added` or `removed`.
    """
    candidate_edges = union_with_kind(
        old=_get_affected_edges(references(previous_papers), changed_papers),
        new=references(changed_papers.filter("NOT is_deleted")),
    )
    citation_flags = (
        join_on_endpoint(
            candidate_edges,
            _get_existence_flags(previous_papers, changed_papers),
            "dst",
        )
        .groupBy("src", "dst")
        .agg(
            expr("any(kind = 'old' AND dst_was_paper) AS was_citation"),
            expr(
                "any((kind = 'new' OR NOT src_changed) AND dst_is_paper) AS is_citation"
            ),
        )
    )
    changed_citations = CITATIONS.merge(
        tables,
        citation_flags.filter("was_citation != is_citation"),
        is_deleted="was_citation",
    )
    return changed_citations.selectExpr(
        "src", "dst", "if(is_deleted, 'removed', 'added') AS action"
    )


def apply_changes(tables: TableSet, changes: DataFrame) -> DataFrame:
    """Merge a change feed into the stored papers and citations. Call within a transaction.

    Each id's version is persisted, so replays and stale, late-arriving changes are ignored across
    runs. Returns (src, dst, action) for the citations that were `added` or `removed`.
    """
    new_changes = filter_newer_changes(changes, LATEST_CHANGES.added_rows(tables))
    new_changes = LATEST_CHANGES.add(tables, new_changes.drop("replaces"))
    refs = expr("coalesce(sort_array(array_distinct(array_compact(refs))), array())")
    previous_papers = PAPERS.read(tables)
    changed_papers = PAPERS.merge(
        tables, new_changes.withColumn("refs", refs), is_deleted="op = 'delete'"
    )
    return _update_citations(tables, previous_papers, changed_papers)
