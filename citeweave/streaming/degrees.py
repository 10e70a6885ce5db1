"""Vertex degrees in the graph of active papers, maintained incrementally from per-batch deltas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.operators.joins import skew_join
from citeweave.operators.updates import LATEST_CHANGES, filter_newer_changes
from citeweave.storage.merged import MergedTable
from citeweave.storage.scratch import materialize
from citeweave.storage.tables import TableSet


def _sum_reference_deltas(references: DataFrame) -> DataFrame:
    return (
        references.groupBy("src", "dst")
        .agg(expr("sum(n_copies) AS n_copies"))
        .filter("n_copies != 0")
    )


def _sum_degree_deltas(degrees: DataFrame) -> DataFrame:
    sum_exprs = [
        expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in ("live", "in_degree", "out_degree")
    ]
    return (
        degrees.groupBy("paper_id")
        .agg(*sum_exprs)
        .filter("live != 0 OR in_degree != 0 OR out_degree != 0")
    )


# References from active papers, whether or not their targets are active.
REFERENCES = MergedTable(
    "references", "src string, dst string, n_copies bigint", _sum_reference_deltas
)

# `live` sums to 1 or 0. In-degrees are also tracked for missing papers, in case they arrive later.
DEGREES = MergedTable(
    "degrees",
    "paper_id string, live bigint, in_degree bigint, out_degree bigint",
    _sum_degree_deltas,
)


def update_degrees(tables: TableSet, changes: DataFrame) -> None:
    """Apply a micro-batch of changes to the degree table.

    A paper's out-degree changes when its own references change, and when a paper that it already
    cites becomes active or is deleted.
    """
    old_references_df = REFERENCES.added_rows(tables)
    old_degrees_df = DEGREES.added_rows(tables)
    new_changes_df = materialize(
        filter_newer_changes(changes, LATEST_CHANGES.added_rows(tables))
    )
    LATEST_CHANGES.add(tables, new_changes_df.drop("replaces"))

    versions_df = new_changes_df.selectExpr(
        "id",
        "stack(2, 1L, op, refs, -1L, replaces.op, replaces.refs) AS (sign, op, refs)",
    )
    versions_df = versions_df.filter("op != 'delete'")
    ref_deltas_df = versions_df.selectExpr(
        "id AS src", "explode(refs) AS dst", "sign AS n_copies"
    ).filter("dst IS NOT NULL")
    ref_deltas_df = REFERENCES.add(tables, _sum_reference_deltas(ref_deltas_df))
    live_deltas_df = new_changes_df.selectExpr(
        "id AS dst",
        "bigint(op != 'delete') - if(replaces.op != 'delete', 1, 0) AS live",
    )
    live_deltas_df = live_deltas_df.filter("live != 0")

    all_live_deltas_df = live_deltas_df.union(
        old_degrees_df.filter("live != 0").select("paper_id", "live")
    )
    out_deltas_df = skew_join(ref_deltas_df, all_live_deltas_df, "dst").union(
        skew_join(old_references_df, live_deltas_df, "dst")
    )
    DEGREES.add(
        tables,
        _sum_degree_deltas(
            live_deltas_df.selectExpr(
                "dst AS paper_id", "live", "0L AS in_degree", "0L AS out_degree"
            )
            .union(ref_deltas_df.selectExpr("dst", "0L", "n_copies", "0L"))
            .union(out_deltas_df.selectExpr("src", "0L", "0L", "n_copies * live"))
        ),
    )


def get_papers_with_min_degree(tables: TableSet, min_degree: int) -> DataFrame:
    """List the active papers whose total degree is at least `min_degree`.

    Returns (paper_id, in_degree, out_degree, degree).
    """
    active_df = DEGREES.read(tables).filter("live = 1").drop("live")
    return active_df.selectExpr("*", "in_degree + out_degree AS degree").filter(
        f"degree >= {min_degree}"
    )
