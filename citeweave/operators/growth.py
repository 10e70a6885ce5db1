"""Incrementally update connected component labels as papers are added."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.operators.citations import paper_ids, references
from citeweave.operators.components import find_components
from citeweave.operators.joins import skew_join, anti_join_large_table, with_both_ends
from citeweave.session import run_concurrently
from citeweave.storage.merged import MergedTable
from citeweave.storage.scratch import materialize
from citeweave.storage.tables import TableSet


def _get_min_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("paper_id").agg(expr("min(component_id) AS component_id"))


# Components never split, so a paper's current label is the minimum of its historical labels.
LABELS = MergedTable("labels", "paper_id string, component_id string", _get_min_labels)

# References whose target was unknown at ingestion time. Each is resolved when its target is first
# ingested.
PENDING_REFERENCES = MergedTable("early_references", "src string, dst string")


def update_component_labels(tables: TableSet, papers: DataFrame) -> None:
    """Update the stored labels with a batch of (id, refs) rows. Call within a transaction.

    The component search covers only the new links, with each existing component contracted to a
    single vertex. Only new or changed labels are written. The update is idempotent.
    """
    stored_labels = LABELS.added_rows(tables)
    new_ids = materialize(
        anti_join_large_table(paper_ids(papers), stored_labels, ["paper_id"])
    )
    new_labels = new_ids.selectExpr("paper_id", "paper_id AS component_id")

    pending_refs = PENDING_REFERENCES.added_rows(tables)
    links = references(papers).unionByName(
        skew_join(pending_refs, new_ids.toDF("dst"), "dst", "left_semi")
    )
    endpoints = links.selectExpr("explode(array(src, dst)) AS paper_id").distinct()
    current_labels = _get_min_labels(
        stored_labels.join(endpoints, "paper_id", "left_semi")
    ).union(new_labels)
    current_labels = (
        materialize(current_labels) if LABELS.name in tables else new_labels
    )
    links = materialize(with_both_ends(links, current_labels, "left"))

    unresolved_refs = (
        links.filter("dst_component_id IS NULL").select("src", "dst").distinct()
    )
    component_edges = links.selectExpr(
        "src_component_id AS src", "dst_component_id AS dst"
    )
    components, _ = run_concurrently(
        tables.spark,
        lambda: find_components(
            current_labels.select("component_id").distinct(), component_edges
        ),
        lambda: PENDING_REFERENCES.add(
            tables, anti_join_large_table(unresolved_refs, pending_refs, ["src", "dst"])
        ),
    )

    merged_components = components.labels(min_size=2).filter("vid != component_id")
    label_mapping = merged_components.selectExpr(
        "vid AS component_id", "component_id AS merged_id"
    )
    # Superseded rows hold labels that are no longer in use, so only current rows match the mapping.
    all_labels = stored_labels.selectExpr("*", "false AS is_new").union(
        new_labels.selectExpr("*", "true")
    )
    updates = skew_join(all_labels, label_mapping, "component_id", "left").filter(
        "is_new OR merged_id IS NOT NULL"
    )
    LABELS.add(
        tables,
        updates.selectExpr(
            "paper_id", "coalesce(merged_id, component_id) AS component_id"
        ),
    )
