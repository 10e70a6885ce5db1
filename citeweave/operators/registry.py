"""Vertex ids assigned sequentially rather than hashed, so they are unique and stable."""

from pyspark.sql import DataFrame

from citeweave.errors import VertexIdCollisionError
from citeweave.operators.citations import paper_ids
from citeweave.operators.joins import anti_join_large_table
from citeweave.operators.ranking import number_rows
from citeweave.storage.merged import MergedTable
from citeweave.storage.tables import TableSet

VERTEX_IDS = MergedTable(
    "vertex_ids", "paper_id string, vid bigint, is_delivered boolean"
)


def register_papers(tables: TableSet, papers: DataFrame, is_delivered: bool) -> None:
    """Assign the next available vertex ids to unregistered papers. Call within a transaction.

    Ids count up from 0, so they stay far below 2^53, the JavaScript safe integer limit. Raises
    `VertexIdCollisionError` if two papers would share a vertex id.
    """
    registered = VERTEX_IDS.read(tables)
    (next_vid,) = registered.selectExpr("coalesce(max(vid) + 1, 0)").first()
    new_ids = number_rows(
        anti_join_large_table(paper_ids(papers), registered, ["paper_id"]),
        ["paper_id"],
        "vid",
    )
    select_exprs = f"vid + {next_vid} AS vid", f"{is_delivered} AS is_delivered"
    VERTEX_IDS.add(tables, new_ids.rows.selectExpr("paper_id", *select_exprs))
    if (
        collision := VERTEX_IDS.read(tables)
        .groupBy("vid")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise VertexIdCollisionError(
            f"{collision['count']} papers have the vertex id {collision.vid}"
        )
