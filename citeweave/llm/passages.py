"""Find documents that share a long passage, measured in words regardless of byte length.

Sliding word windows are compared by 64-bit hash. Few are shuffled, and no match is missed:

1. A hash-based sample of windows serves as probes. A document is matched as soon as one of its
   probes appears in another document, which covers nearly all duplicates and long passages.
2. Every window gets an anchor (minimizer): the smallest hash among the shorter shingles inside it.
   A window whose anchor appears in only one document cannot be shared.
3. If an unmatched document shares an anchor with others, all windows with that anchor are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    collect_set,
    explode,
    expr,
    lit,
)

from citeweave.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    flatten_binary_array,
    is_run_start,
    limit_arrow_batch_size,
    split_ranges_by_size,
)
from citeweave.llm.columns import document_key, text_or_empty
from citeweave.llm.minimizers import sliding_argmin
from citeweave.llm.words import split_words, window_hashes
from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import materialize, write_snapshot

# Performance tuning only: these shift work between the steps and do not affect the result.
WINDOWS_PER_PROBE = 64
FILTER_SLOTS = 1 << 17

_DOC_KEY_FIELD = "doc struct<doc_id: long, text_hash: long>"
_SKETCH_SCHEMA = f"{_DOC_KEY_FIELD}, digests array<long>, anchors array<long>"
_CANDIDATE_SCHEMA = f"{_DOC_KEY_FIELD}, digests array<long>"


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = flatten_binary_array(batch["text"])[1]
        yield from (
            batch[row_slice] for row_slice in split_ranges_by_size(offsets, SLICE_BYTES)
        )


def _group_by_text(
    values: np.ndarray, text_indices: np.ndarray, mask: np.ndarray, n_texts: int
) -> pa.Array:
    offsets = np.searchsorted(text_indices[mask], np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets, values[mask])


@dataclass(frozen=True)
class _WordWindows:
    """Executor-side hashing of sliding windows of `length` words."""

    length: int
    windows_per_probe: int

    def _windows(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text index, digest and anchor of every window contained in a single text."""
        words, half = split_words(texts), self.length // 2
        shingles = window_hashes(words.hashes(), self.length - half)
        text_indices = words.owners()
        anchor_indices = sliding_argmin(shingles, half + 1)
        starts = np.flatnonzero(
            text_indices[: len(anchor_indices)] == text_indices[self.length - 1 :]
        )
        # The first and last shingles together cover the whole window.
        digests = shingles[starts] * GOLDEN_RATIO_64 + shingles[starts + half]
        return (
            text_indices[starts],
            digests.view(np.int64),
            shingles[anchor_indices[starts]].view(np.int64),
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each `text` with the `digests` of its probes and the `anchors` of all windows."""
        for batch in _slice_batches(batches):
            text_indices, digests, anchors = self._windows(batch["text"])
            is_new_run = is_run_start(text_indices) | is_run_start(anchors)
            probes = _group_by_text(
                digests, text_indices, digests % self.windows_per_probe == 0, len(batch)
            )
            anchor_lists = _group_by_text(anchors, text_indices, is_new_run, len(batch))
            yield pa.record_batch(
                {"doc": batch["doc"], "digests": probes, "anchors": anchor_lists}
            )

    def suspects(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each `text` with the `digests` of its windows whose anchor is in `anchors`."""
        for batch in _slice_batches(batches):
            text_indices, digests, anchors = self._windows(batch["text"])
            is_candidate = np.isin(anchors, batch["anchors"].flatten().to_numpy())
            candidate_digests = _group_by_text(
                digests, text_indices, is_candidate, len(batch)
            )
            yield pa.record_batch({"doc": batch["doc"], "digests": candidate_digests})


def _find_docs_sharing_digests(doc_digests: DataFrame) -> DataFrame:
    """Return the distinct `doc` keys of rows that share at least one digest with another row."""
    windows = doc_digests.select(
        "doc", explode(array_distinct("digests")).alias("digest")
    )
    shared_digests = windows.groupBy("digest").count().filter("count > 1")
    return (
        skew_join(windows, shared_digests, "digest", "left_semi")
        .select("doc")
        .distinct()
    )


def _find_unresolved_anchors(sketches: DataFrame, matched_docs: DataFrame) -> DataFrame:
    """Return each document's `anchors` that occur in multiple documents, at least one unmatched."""
    flagged = skew_join(
        sketches, matched_docs.withColumn("settled", lit(True)), "doc", "left"
    )
    anchor = explode(array_distinct("anchors")).alias("anchor")
    by_anchor = flagged.select(anchor, "settled").groupBy("anchor")
    anchor_status = by_anchor.agg(
        expr("count(1) > greatest(count(settled), 1) AS is_open")
    )
    return (
        skew_join(
            sketches.select("doc", anchor),
            anchor_status.filter("is_open"),
            "anchor",
            "left_semi",
        )
        .groupBy("doc")
        .agg(collect_set("anchor").alias("anchors"))
    )


def _prefilter_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Prefilter `texts` by a bounded broadcast Bloom filter, unshuffled. Allows false positives."""
    slot = expr(f"pmod(shiftright(xxhash64(doc), 6), {FILTER_SLOTS})")
    bit_mask = "shiftleft(1L, int(xxhash64(doc) & 63))"
    bloom_filter = candidates.groupBy(slot.alias("slot")).agg(
        expr(f"bit_or({bit_mask}) AS bits")
    )
    with_bits = texts.withColumn("slot", slot).join(broadcast(bloom_filter), "slot")
    return with_bits.filter(f"(bits & {bit_mask}) != 0").select(*texts.columns)


def documents_sharing_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Find documents that share at least `min_words` consecutive words with another document.

    Words are split on any run of ASCII whitespace, and matching is case-sensitive. Each row is a
    separate document regardless of its id, and null text is treated as empty.

    Returns a single `doc` column of distinct `document_key` values.
    """
    if min_words < 1:
        raise ValueError("a passage must have a word")
    limit_arrow_batch_size(docs.sparkSession)
    word_windows = _WordWindows(min_words, WINDOWS_PER_PROBE)
    texts = docs.select(document_key(), text_or_empty())
    sketches = write_snapshot(texts.mapInArrow(word_windows.sketch, _SKETCH_SCHEMA))
    probe_matches = write_snapshot(_find_docs_sharing_digests(sketches.rows))
    unresolved = write_snapshot(
        _find_unresolved_anchors(sketches.rows, probe_matches.rows)
    )
    sketches.discard()
    candidate_texts = skew_join(
        _prefilter_texts(texts, unresolved.rows), unresolved.rows, "doc"
    )
    candidates = write_snapshot(
        candidate_texts.mapInArrow(word_windows.suspects, _CANDIDATE_SCHEMA)
    )
    matches = materialize(
        probe_matches.rows.union(_find_docs_sharing_digests(candidates.rows)).distinct()
    )
    for snapshot in (probe_matches, unresolved, candidates):
        snapshot.discard()
    return matches
