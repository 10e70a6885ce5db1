"""Jobs that run each corpus operator on a data directory's `documents` table and return a report.

Reports use counts and digests in place of texts and token ids, so runs can be audited and compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from citeweave.llm.bottom_k import JaccardSimilarity
from citeweave.llm.columns import document_key, text_or_empty
from citeweave.llm.decontamination import to_test_items, find_leaks
from citeweave.llm.host_rules import apply_host_rules
from citeweave.llm.line_chunks import remove_repeated_chunks
from citeweave.llm.near_duplicates import find_near_duplicates
from citeweave.llm.packing import pack_sequences, explode_sequence_pieces
from citeweave.llm.passages import documents_sharing_passages
from citeweave.llm.quality import fit_quality_model, score_quality
from citeweave.llm.secret_scan import PATTERNS, RANDOM_KIND, scan_secrets
from citeweave.llm.substrings import compute_repeat_removals
from citeweave.llm.token_records import write_token_records
from citeweave.llm.tokenizing import ID_TYPE
from citeweave.llm.toxicity import fit_toxicity_filter
from citeweave.operators.joins import skew_join
from citeweave.sources.tables import read_table
from citeweave.storage.scratch import output_folder

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _read_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and report each piece's position.

    Returns (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).
    """
    pieces = explode_sequence_pieces(pack_sequences(_read_documents(spark, data_dir)))
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a quarter of the ids.

    Returns (doc_id, held_out, score, predicted, threshold, rejected). `predicted` uses the base
    threshold, while `rejected` uses the `threshold` calibrated for the document's language.
    """
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _in_fold(2, 4)
    labels = _read_labels(spark, data_dir, "toxic", held_out)
    scored = fit_toxicity_filter(docs, labels, TOXICITY_THRESHOLD).apply(docs)
    return _select_predictions(
        scored, held_out, TOXICITY_THRESHOLD, "threshold", "rejected"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 400 bytes and report removals per document.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256, has_repeats, shares_passage).
    `n_bytes` is the original text length, and `has_repeats` indicates whether any text was removed.
    `shares_passage` indicates whether more than 50 consecutive words also occur in another
    document, even if they are below the byte threshold for removal.
    """
    docs = _read_documents(spark, data_dir)
    input_stats = docs.select(
        document_key(),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        sha2(text_or_empty(), 256).alias("whole_sha256"),
    )
    passage_matches = documents_sharing_passages(docs, min_words=51).withColumn(
        "shares", lit(True)
    )
    removals = compute_repeat_removals(docs, min_length=400).selectExpr(
        "doc",
        "length(kept_bytes) AS n_kept",
        "size(removed_spans) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return skew_join(
        skew_join(input_stats, passage_matches, "doc", "left"), removals, "doc", "left"
    ).selectExpr(
        "doc.doc_id",
        "n_bytes",
        "coalesce(n_bytes - n_kept, 0) AS n_removed",
        "coalesce(n_spans, 0L) AS n_spans",
        "coalesce(kept_sha256, whole_sha256) AS kept_sha256",
        "coalesce(n_spans > 0, false) AS has_repeats",
        "coalesce(shares, false) AS shares_passage",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 85% or more.

    Returns (doc_id, n_shingles, component_id, kept).
    """
    return find_near_duplicates(
        _read_documents(spark, data_dir), JaccardSimilarity(min_percent=85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out the labels of a third of the ids.

    Returns (doc_id, held_out, score, predicted).
    """
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_quality_model(docs, _read_labels(spark, data_dir, "quality", held_out))
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for contamination by items from the `benchmark` table.

    Returns (doc_id, contaminated, n_items, score, question_overlap, answer_overlap). The last three
    are maximums over the document's leaks, or 0 if it has none.
    """
    items = to_test_items(read_table(spark, data_dir, "benchmark"))
    return find_leaks(_read_documents(spark, data_dir), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(array_distinct(leaks.item_id))) AS n_items",
        *(
            f"coalesce(array_max(leaks.{name}), 0D) AS {name}"
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def stored_token_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents' token ids as binary records under `output`, and read the files back.

    Returns (doc_id, start, n_tokens, ids_crc32).
    """
    output_dir = output_folder(spark, output, "token_records")
    store = write_token_records(_read_documents(spark, data_dir), output_dir)
    n_tokens = f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens"
    return store.read().selectExpr(
        "doc_id", "start", n_tokens, "crc32(ids) AS ids_crc32"
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document and to the host in its `source` column.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    host, host_failure_rate).
    """
    return apply_host_rules(_read_documents(spark, data_dir, "source"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets.

    Returns (doc_id, n_assign, n_access, n_hex, base_sha256, spans). `spans` is a comma-separated
    list of `kind:start:end`, and `base_sha256` is the digest of that list for pattern matches only.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_matches = f"filter(secrets, s -> s.kind != '{RANDOM_KIND}')"
    return scan_secrets(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{pattern.kind}'))) AS n_{pattern.kind}"
            for pattern in PATTERNS
        ),
        f"sha2({format_spans(pattern_matches)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-line passages across the corpus, keeping the first occurrence.

    Returns (doc_id, text, n_removed_chunks, n_removed_lines).
    """
    return remove_repeated_chunks(_read_documents(spark, data_dir))
