"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes (spark, docs, data_dir). All stages except the last preserve the input columns,
regardless of their names. Handling of nulls, duplicate rows and empty tables is defined by each
stage's underlying operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from citeweave.llm.bottom_k import JaccardSimilarity
from citeweave.llm.columns import restore_columns, stash_columns
from citeweave.llm.decontamination import to_test_items, find_leaks
from citeweave.llm.line_chunks import remove_repeated_chunks
from citeweave.llm.near_duplicates import drop_near_duplicates
from citeweave.llm.packing import pack_sequences, explode_sequence_pieces
from citeweave.llm.toxicity import fit_toxicity_filter
from citeweave.session import build_session
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import output_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on `labels` and drop documents at or above their language threshold."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    scored_docs = fit_toxicity_filter(docs, labels).apply(stash_columns(docs, "lang"))
    return restore_columns(scored_docs.filter("NOT rejected"), docs.columns)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate line chunks and drop any documents left empty as a result.

    If the `n_chars` column is present, it is recomputed for modified documents.
    """
    deduped_docs = remove_repeated_chunks(stash_columns(docs, "n_chars"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        deduped_docs = deduped_docs.withColumn(
            "n_chars",
            when(col("n_removed_lines") > 0, n_chars).otherwise(col("n_chars")),
        )
    return restore_columns(
        deduped_docs.filter("n_removed_lines = 0 OR text != ''"), docs.columns
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate group (Jaccard similarity >= 80%, 5-word shingles)."""
    return drop_near_duplicates(
        docs, JaccardSimilarity(min_percent=80, shingle_words=5)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a test item from the `benchmark` table."""
    test_items = to_test_items(read_table(spark, data_dir, "benchmark"))
    annotated_docs = find_leaks(stash_columns(docs), test_items)
    return restore_columns(annotated_docs.filter("size(leaks) = 0"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens.

    Returns one row per piece: (sequence_id, doc_id, start, length, doc_tokens, offset, ids,
    ids_crc32). The pieces of a sequence are stored contiguously in a single file.
    """
    return explode_sequence_pieces(pack_sequences(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the final result.

    Each stage writes Parquet to a new subdirectory of `output` named after the stage, which the
    next stage reads as input. A stage's scratch tables are deleted once its output is written.
    """
    output_dir = output_folder(spark, output, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
