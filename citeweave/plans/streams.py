"""Jobs that replay a stored feed as streaming micro-batches and return the final tables.

When rerun with the same `output`, a job resumes after its last committed batch.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from citeweave.operators.citations import paper_ids
from citeweave.operators.growth import LABELS, update_component_labels
from citeweave.operators.joins import skew_join
from citeweave.sources.tables import read_table, table_path
from citeweave.storage.scratch import materialize, output_folder
from citeweave.storage.tables import TableSet
from citeweave.streaming import (
    daily_top,
    degrees,
    latest_papers,
    paper_files,
    resolution,
)
from citeweave.streaming.runner import BatchUpdate, process_available, replay_table

N_BATCHES = 3

_ARRIVAL_ORDER_COLUMNS = {"dump_files": "file_name", "paper_changes": "received_at"}


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    feed_name: str,
    update_fn: BatchUpdate,
    output: str | None,
    n_batches: int,
) -> TableSet:
    output_dir = output_folder(spark, output, "stream")
    stream = replay_table(
        spark,
        table_path(data_dir, feed_name),
        _ARRIVAL_ORDER_COLUMNS[feed_name],
        f"{output_dir}/feed",
        n_batches,
    )
    return process_available(stream, output_dir, update_fn)


def stream_paper_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Ingest each incoming paper file exactly once into the `papers` or `quarantine` table.

    Returns the ingestion ledger (file_name, status, n_records, n_null_ids, n_references).
    """
    return paper_files.LEDGER.read(
        _replay_feed(
            spark, data_dir, "dump_files", paper_files.load_files, output, n_batches
        )
    )


def stream_latest_papers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Maintain the latest state of each paper, handling late, out-of-order and duplicate changes.

    Changes without an id are quarantined. Returns (id, change_id, title, year, refs) for the papers
    that are not deleted.
    """
    tables = _replay_feed(
        spark, data_dir, "paper_changes", latest_papers.merge_changes, output, n_batches
    )
    return latest_papers.get_active_papers(tables)


def stream_daily_top_cited(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Track the ten works most cited by each day's incoming papers.

    Changes that arrive more than 24 hours late are routed to the `late_changes` table instead.
    Returns (change_day, place, cited_id, n_citing).
    """
    tables = _replay_feed(
        spark, data_dir, "paper_changes", daily_top.count_citations, output, n_batches
    )
    return daily_top.TOP_CITED.read(tables)


def stream_resolved_citations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Resolve incoming references to edges, keeping each pending until the cited paper is known.

    Each resolved pair is written once to the `edges` table. Returns (src_id, dst_id, status,
    wait_seconds) for all pairs.
    """
    existing_ids = materialize(paper_ids(read_table(spark, data_dir, "papers")))
    update_fn = functools.partial(resolution.resolve_references, existing_ids)
    return resolution.get_reference_statuses(
        _replay_feed(spark, data_dir, "paper_changes", update_fn, output, n_batches)
    )


def stream_degree_filter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Maintain the set of papers with degree at least 3 across inserts, updates and deletes.

    Returns (paper_id, in_degree, out_degree, degree).
    """
    tables = _replay_feed(
        spark, data_dir, "paper_changes", degrees.update_degrees, output, n_batches
    )
    return degrees.get_papers_with_min_degree(tables, min_degree=3)


def stream_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Incrementally update connected components as papers arrive.

    Deletes are ignored, so the graph only grows. Returns (paper_id, component_id, size).
    """

    def apply_upserts(tables: TableSet, changes: DataFrame) -> None:
        update_component_labels(tables, changes.filter("op != 'delete'"))

    labels = LABELS.read(
        _replay_feed(spark, data_dir, "paper_changes", apply_upserts, output, n_batches)
    )
    component_sizes = labels.groupBy("component_id").agg(expr("count(1) AS size"))
    return skew_join(labels, component_sizes, "component_id").select(
        "paper_id", "component_id", "size"
    )
