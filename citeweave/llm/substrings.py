"""Exact substring deduplication: remove every byte of any long substring that occurs more than once.

The corpus is too large for one task to index, so identical windows are co-located first:

1. Assign each window an anchor (`minimizers`). A window with a unique anchor cannot be a duplicate.
2. Assign each repeated anchor an owner, one of the text regions containing it. Adjacent anchors
   usually share an owner, so a repeated passage is shuffled to its owner's shard as one segment.
3. Index each shard and find its duplicate windows (`burrows_wheeler`).
4. Split any owner whose data exceeds the shard size across several shards. Each of them forwards
   one copy of its distinct windows to another pass, which uses the whole window as the anchor.

Hashes are only used for routing. Window equality is always checked on the actual bytes.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from citeweave.llm.arrays import limit_arrow_batch_size
from citeweave.llm.columns import document_key, unwrap_rows, text_or_empty, wrap_rows
from citeweave.llm.window_search import WindowSearch
from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import Snapshot, read_snapshots, write_snapshot

# A piece is `size` bytes of a document starting at offset `base`. The first pass uses whole documents.
_PIECE_KEY_COLUMNS = ["doc", "base", "size"]
_DOC_KEY_FIELD = "doc struct<doc_id: long, text_hash: long>"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RUN_SCHEMA = f"{_DOC_KEY_FIELD}, base long, size long, first long, n_windows long, anchor long, n_places long"
_SEARCH_RESULT_SCHEMA = f"{_DOC_KEY_FIELD}, base long, data binary, repeated {_SPANS_TYPE}, unsettled {_SPANS_TYPE}"


def _span_bytes(span_col: str) -> Column:
    return expr(
        f"substring(data, int({span_col}.start + 1), int({span_col}.end - {span_col}.start)) AS data"
    )


def _find_candidate_segments(pieces: DataFrame, search: WindowSearch) -> Snapshot:
    """Snapshot the (start, end) and `owner` of each segment that may contain duplicate windows."""
    runs_snapshot = write_snapshot(pieces.mapInArrow(search.anchor, _RUN_SCHEMA))
    runs = runs_snapshot.rows.withColumn(
        "region", expr(f"first DIV {search.region_size}")
    )
    anchor_owners = (
        runs.groupBy("anchor")
        .agg(
            F.min(xxhash64(*_PIECE_KEY_COLUMNS, "region")).alias("owner"),
            F.sum("n_places").alias("n"),
        )
        .filter("n > 1")
    )
    end = expr(f"first + n_windows + {search.length - 1} AS end")
    # Collapse duplicate rows into a count before collecting anything per piece.
    candidates = (
        skew_join(runs, anchor_owners, "anchor")
        .groupBy(
            *_PIECE_KEY_COLUMNS, "region", "owner", col("first").alias("start"), end
        )
        .count()
    )
    region_window = Window.partitionBy(*_PIECE_KEY_COLUMNS, "region").orderBy("start")
    prev_owner = lag("owner").over(region_window)
    prev_end = lag("end").over(region_window)
    is_segment_start = ~prev_owner.eqNullSafe(col("owner")) | (prev_end < col("start"))
    segments = write_snapshot(
        candidates.withColumn("is_new", is_segment_start)
        .withColumn("segment", count_if("is_new").over(region_window))
        .groupBy(*_PIECE_KEY_COLUMNS, "region", "segment", "owner")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("count").alias("n"),
        )
    )
    runs_snapshot.discard()
    return segments


def _route_pieces(pieces: DataFrame, search: WindowSearch) -> Snapshot:
    """Snapshot the candidate pieces with their `segments` of (start, end, owner, n_shards)."""
    segments = _find_candidate_segments(pieces, search)
    n_shards = expr(f"ceil(sum(n * (end - start)) / {search.shard_bytes}) AS n_shards")
    segments_by_piece = (
        skew_join(segments.rows, segments.rows.groupBy("owner").agg(n_shards), "owner")
        .groupBy(*_PIECE_KEY_COLUMNS)
        .agg(expr("collect_list(struct(start, end, owner, n_shards)) AS segments"))
    )
    routed = skew_join(pieces, segments_by_piece, _PIECE_KEY_COLUMNS).withColumn(
        "row", monotonically_increasing_id()
    )
    snapshot = write_snapshot(routed)
    segments.discard()
    return snapshot


def _search(routed: DataFrame, search: WindowSearch) -> Snapshot:
    """Snapshot each segment's `repeated` spans and the `unsettled` spans that need another pass."""
    shard_expr = (
        "xxhash64(segment.owner, pmod(xxhash64(row, segment.start), segment.n_shards))"
    )
    segments = routed.select("*", explode("segments").alias("segment")).select(
        "doc",
        expr("base + segment.start AS base"),
        _span_bytes("segment"),
        expr("segment.n_shards > 1 AS is_spread"),
        expr(f"{shard_expr} AS shard"),
    )
    shards = segments.repartition("shard").sortWithinPartitions("shard")
    results = shards.mapInArrow(search.search, _SEARCH_RESULT_SCHEMA)
    pruned_results = results.withColumn(
        "data", expr("if(size(unsettled) > 0, data, NULL)")
    )
    return write_snapshot(pruned_results, n_unsettled="count(data)")


def _unresolved_pieces(results: DataFrame) -> DataFrame:
    return results.select("*", explode("unsettled").alias("span")).select(
        "doc",
        expr("base + span.start AS base"),
        expr("span.end - span.start AS size"),
        _span_bytes("span"),
    )


def compute_repeat_removals(
    docs: DataFrame, min_length: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Like `remove_repeats`, but return only the documents with removed bytes, one row each.

    Returns (doc, removed_spans, kept_bytes), where `doc` is the `document_key`.
    """
    if min_length < 1 or shard_bytes < 8 * min_length:
        raise ValueError(
            "a window must have a byte, and a shard must hold at least eight"
        )
    limit_arrow_batch_size(docs.sparkSession)
    data = text_or_empty().cast("binary")
    pieces = docs.select(
        document_key(),
        lit(0).cast("long").alias("base"),
        length(data).cast("long").alias("size"),
        data.alias("data"),
    ).filter(col("size") >= min_length)

    initial_search = WindowSearch(
        min_length, -(-min_length // 3), -(-shard_bytes // 64), shard_bytes
    )
    candidates = _route_pieces(pieces, initial_search).rows
    pass_results = [_search(candidates, initial_search)]
    # A shard forwards one copy of its owner's windows, and a window adds at most twice its length
    # to a segment. With this region size, each subsequent pass gets at most a quarter of the bytes.
    followup_search = replace(
        initial_search,
        anchor_length=min_length,
        region_size=shard_bytes // (8 * min_length),
    )
    while pass_results[-1].figures["n_unsettled"]:
        routed = _route_pieces(
            _unresolved_pieces(pass_results[-1].rows), followup_search
        )
        pass_results.append(_search(routed.rows, followup_search))
        routed.discard()

    spans = (
        read_snapshots(pass_results)
        .select("doc", "base", inline("repeated"))
        .groupBy("doc")
        .agg(
            expr(
                "collect_set(struct(base + start AS start, base + end AS end)) AS spans"
            )
        )
    )
    affected_docs = (
        candidates.select("doc", "data").dropDuplicates(["doc"]).join(spans, "doc")
    )
    return affected_docs.mapInArrow(
        initial_search.cut,
        f"{_DOC_KEY_FIELD}, removed_spans {_SPANS_TYPE}, kept_bytes binary",
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, whether in the same document or
    another, even if they overlap. A match never crosses a document boundary. Each task indexes
    about `shard_bytes` at a time, which does not affect the result. Adds `removed_spans`, the
    maximal (start, end) ranges of removed bytes, and `kept_bytes`, which is binary because a
    removal may split a multi-byte character.

    Null texts are treated as empty, and texts shorter than `min_length` are unchanged. Each row is
    a separate document regardless of its id, so duplicate rows have all their bytes removed. Other
    columns are preserved unless they share a name with an added column. Empty input gives empty
    output.
    """
    removals = compute_repeat_removals(docs, min_length, shard_bytes)
    original_bytes = coalesce(col("row.text"), lit("")).cast("binary")
    return unwrap_rows(
        skew_join(wrap_rows(docs, document_key()), removals, "doc", "left"),
        removed_spans=coalesce("removed_spans", array().cast(_SPANS_TYPE)),
        kept_bytes=coalesce("kept_bytes", original_bytes),
    )
