"""Deduplicate blocks of lines with content-defined chunking, using only built-in Spark functions.

A cyclic rolling hash is computed over a text's line hashes, and a chunk starts at each local
minimum. Boundaries depend only on nearby lines, so the interior of a repeated passage is chunked
the same way regardless of its offset. Chunks average three lines.

Short passages and the edges of long ones share chunks with unrelated lines, so every pair of
consecutive non-blank lines is also compared. These pairs cover a repeated passage regardless of
chunk boundaries.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from citeweave.llm.columns import (
    document_key,
    let,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import materialize, write_snapshot


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """XOR each line's hash with the preceding hashes in its window, each rotated by its lag."""

    def rotate_lagged_hash(idx: Column, lag: int) -> Column:
        value = coalesce(get(hashes, idx - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    def hash_window(line_hash: Column, idx: Column) -> Column:
        lagged_hashes = (rotate_lagged_hash(idx, lag) for lag in range(1, window_lines))
        return functools.reduce(
            lambda acc, value: acc.bitwiseXOR(value), lagged_hashes, line_hash
        )

    return transform(hashes, hash_window)


def _chunk_bounds(rolling: Column) -> Column:
    """Return chunk start indices, then the line count. Splits never create single-line chunks."""
    n_lines = size(rolling)

    def is_boundary(idx: Column) -> Column:
        is_minimum = (rolling[idx] < rolling[idx - 1]) & (
            rolling[idx] <= rolling[idx + 1]
        )
        return when(idx.between(2, n_lines - 2), is_minimum).otherwise(
            idx % n_lines == 0
        )

    return F.filter(sequence(lit(0), n_lines), is_boundary)


def _make_span(start: Column, end: Column, is_chunk: bool) -> Column:
    return struct(
        start.alias("start"), end.alias("end"), lit(is_chunk).alias("is_chunk")
    )


def _span_indices(span: Column) -> Column:
    return sequence(span["start"], span["end"] - 1)


def _span_lines(span: Column, lines: Column) -> Column:
    return transform(_span_indices(span), lambda idx: lines[idx])


def _is_non_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r")) != ""


def _chunk_spans(lines: Column, window_lines: int) -> Column:
    hashes = transform(lines, lambda line: xxhash64(line))
    rolling = let(
        hashes, lambda line_hashes: _rolling_hashes(line_hashes, window_lines)
    )
    return let(
        let(rolling, _chunk_bounds),
        lambda bounds: transform(
            F.slice(bounds, 2, size(bounds)),
            lambda end, idx: _make_span(bounds[idx], end, True),
        ),
    )


def _line_pair_spans(lines: Column) -> Column:
    """Return a span for each pair of consecutive non-blank lines, including blanks between them."""
    line_indices = sequence(lit(0), size(lines) - 1)
    return let(
        F.filter(line_indices, lambda idx: _is_non_blank(lines[idx])),
        lambda non_blank: transform(
            F.slice(non_blank, 2, size(non_blank)),
            lambda last, idx: _make_span(non_blank[idx], last + 1, False),
        ),
    )


def split_line_chunks(text: Column, window_lines: int = 2) -> Column:
    """Split text on `\\n` and group the lines into chunks, returning an array of line arrays."""

    def chunk_lines(lines: Column) -> Column:
        return transform(
            _chunk_spans(lines, window_lines), lambda span: _span_lines(span, lines)
        )

    return let(split(text, "\n"), chunk_lines)


def _fingerprint(chunk: Column) -> Column:
    """Hash an array of lines, or return null if fewer than two are non-blank."""
    return when(
        size(F.filter(chunk, _is_non_blank)) > 1, xxhash64(array_join(chunk, "\n"))
    )


def _find_duplicate_candidates(docs: DataFrame, window_lines: int) -> DataFrame:
    """Materialize the chunks and line pairs that have duplicate fingerprints.

    Returns (doc, span, fingerprint, is_first).
    """

    def fingerprint_spans(lines: Column) -> Column:
        def add_fingerprint(span: Column) -> Column:
            # Flip the lowest bit for chunks so they only match other chunks.
            fingerprint = _fingerprint(_span_lines(span, lines)).bitwiseXOR(
                span["is_chunk"].cast("long")
            )
            return struct(span.alias("span"), fingerprint.alias("fingerprint"))

        spans = concat(_chunk_spans(lines, window_lines), _line_pair_spans(lines))
        return transform(spans, add_fingerprint)

    lines = split(text_or_empty(), "\n")
    exploded = docs.select(document_key(), inline(let(lines, fingerprint_spans)))
    snapshot = write_snapshot(exploded.filter("fingerprint IS NOT NULL"))
    sort_key = "struct(doc.doc_id IS NULL AS is_nameless, doc, span)"
    duplicate_fingerprints = (
        snapshot.rows.groupBy("fingerprint")
        .agg(expr(f"min({sort_key}) AS first"), expr("count(1) AS count"))
        .filter("count > 1")
    )
    candidates = materialize(
        skew_join(snapshot.rows, duplicate_fingerprints, "fingerprint")
        .withColumn("is_first", expr(f"{sort_key} = first"))
        .filter("is_first OR doc != first.doc OR span.start >= first.span.end")
        .select("doc", "span", "fingerprint", "is_first")
        .distinct()
    )
    snapshot.discard()
    return candidates


def _get_first_occurrences(wrapped_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (fingerprint, lines) for the first span with each duplicate fingerprint."""
    first_spans = candidates.filter("is_first").groupBy("doc")
    first_spans = first_spans.agg(
        expr("collect_list(struct(span, fingerprint)) AS wanted")
    )

    def extract_spans(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda candidate: struct(
                candidate["fingerprint"].alias("fingerprint"),
                _span_lines(candidate["span"], lines).alias("lines"),
            ),
        )

    # Read the text through the full row struct so this corpus shuffle is identical to the one in
    # the removal step, which lets Spark reuse the exchange.
    text = let(col("row"), lambda row: row["text"])
    return skew_join(wrapped_docs, first_spans, "doc").select(
        inline(let(split(text, "\n"), extract_spans))
    )


def _remove_duplicate_spans(lines: Column, candidates: Column) -> Column:
    """Drop spans byte-identical to their first occurrence and return (text, n_chunks, n_lines)."""
    duplicates = F.filter(
        candidates,
        lambda candidate: _span_lines(candidate["span"], lines) == candidate["lines"],
    )

    def drop_spans(spans: Column) -> Column:
        removed_indices = flatten(transform(spans, _span_indices))
        return let(
            array_except(sequence(lit(0), size(lines) - 1), removed_indices),
            lambda kept_indices: struct(
                array_join(transform(kept_indices, lambda idx: lines[idx]), "\n").alias(
                    "text"
                ),
                size(F.filter(spans, lambda span: span["is_chunk"])).alias("n_chunks"),
                (size(lines) - size(kept_indices)).alias("n_lines"),
            ),
        )

    return let(duplicates["span"], drop_spans)


def remove_repeated_chunks(docs: DataFrame, window_lines: int = 2) -> DataFrame:
    """Remove passages of two or more non-blank lines that duplicate an earlier one in the corpus.

    A passage is earlier if its document has a smaller id, or if it precedes the duplicate in the
    same document without overlap, so the first occurrence of every line is kept. `window_lines`
    is the window size of the rolling hash used for chunking.

    Overwrites `text` and adds `n_removed_chunks` (chunks that duplicate an earlier chunk) and
    `n_removed_lines` (all removed lines, inside or outside those chunks). Single lines are never
    removed on their own, regardless of frequency. Text without duplicates is unchanged, and fully
    removed text becomes an empty string.

    Null text stays null. Null ids sort last, and a text hash breaks ties between equal ids. Rows
    with the same id and text are treated as one document and each receives the same result. Other
    columns are preserved, unless an added column of the same name overwrites them. Empty input
    produces empty output.
    """
    wrapped_docs = wrap_rows(docs, document_key())
    candidates = _find_duplicate_candidates(docs, window_lines)
    candidates_by_doc = (
        skew_join(
            candidates.filter("NOT is_first"),
            _get_first_occurrences(wrapped_docs, candidates),
            "fingerprint",
        )
        .groupBy("doc")
        .agg(expr("collect_list(struct(span, lines)) AS copies"))
    )
    dedup_expr = let(
        split("row.text", "\n"),
        lambda lines: _remove_duplicate_spans(lines, col("copies")),
    )
    deduplicated = skew_join(wrapped_docs, candidates_by_doc, "doc", "left").select(
        "row", when(col("copies").isNotNull(), dedup_expr).alias("edit")
    )
    return unwrap_rows(
        deduplicated,
        text=expr("coalesce(edit.text, row.text)"),
        n_removed_chunks=expr("coalesce(edit.n_chunks, 0L)"),
        n_removed_lines=expr("coalesce(edit.n_lines, 0L)"),
    )
