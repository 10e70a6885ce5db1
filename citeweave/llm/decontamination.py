"""Benchmark decontamination using BM25 retrieval followed by n-gram overlap verification.

Test items are indexed as entries of at most `ENTRY_WORDS` words. Each document is split into
passages of twice that length with 50% overlap, so any copy of an entry is fully contained in a
passage. Each passage is used as a query and retrieves every entry for which it reaches a minimum
fraction of the entry's BM25 self-score. An entry's question and answer are also indexed separately,
since either alone can be a leak. Candidate entries are then verified against the full document.
"""

import functools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    size,
    substr,
)
from pyspark.sql.pandas.types import from_arrow_type

from citeweave.llm.arrays import expand_group_indices, sorted_distinct, make_text_udf
from citeweave.llm.columns import valid_utf8_text
from citeweave.llm.wand import BlockMaxIndex
from citeweave.llm.words import split_normalized_words, window_hashes
from citeweave.operators.joins import skew_join
from citeweave.operators.ranking import number_rows
from citeweave.storage.scratch import materialize, write_snapshot

ENTRY_WORDS = 64
# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "first_word": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether an entry has leaked into a document.

    A passage must reach a fraction `min_score` of the BM25 self-score of the entry, or of its
    question or answer if that field has at least `min_words` words. An entry word is covered if it
    belongs to an n-gram of `gram_words` words that also occurs in the document. In the question,
    the answer or both combined, the covered fraction must reach `min_overlap`, and at least
    `min_words` words must be covered (every word, for a shorter entry). This ignores common
    phrases while still detecting partial or edited items.
    """

    min_score: float = 0.33
    gram_words: int = 4
    min_overlap: float = 0.4
    min_words: int = 10

    def verify(
        self, words: np.ndarray, n_question: int, ngrams: np.ndarray
    ) -> dict | None:
        """Return an entry's overlap ratios with a document's sorted n-grams, or None if no leak."""
        entry_ngrams = window_hashes(words, self.gram_words)
        match_starts = np.flatnonzero(
            np.searchsorted(ngrams, entry_ngrams, "right")
            > np.searchsorted(ngrams, entry_ngrams)
        )
        covered = np.zeros(len(words), bool)
        covered[match_starts[:, None] + np.arange(self.gram_words)] = True
        field_masks = {
            "question_overlap": covered[:n_question],
            "answer_overlap": covered[n_question:],
        }
        min_covered = min(self.min_words, len(words))
        if all(
            mask.sum() < max(min_covered, self.min_overlap * len(mask))
            for mask in (covered, *field_masks.values())
        ):
            return None
        return {
            name: mask.mean() if len(mask) else None
            for name, mask in field_masks.items()
        }


class _IndexShard(NamedTuple):
    """An inverted index of fields, plus one (item_id, first_word, n_question, words) row per entry.

    `field_entries` maps each field to its entry row. `grams` holds all entries' sorted n-grams.
    """

    index: tuple
    entries: pa.Table
    field_entries: np.ndarray
    grams: np.ndarray


def to_test_items(benchmark: DataFrame) -> DataFrame:
    """Split (item_id, text) into (item_id, question, answer). The last sentence is the answer."""
    question = regexp_extract(valid_utf8_text(), r"(?s)^(.*[.?!:]\s)\s*\S", 1)
    answer = substr(valid_utf8_text(), length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _to_word_hash_lists(texts: pa.Array) -> pa.Array:
    words = split_normalized_words(texts)
    return pa.ListArray.from_arrays(words.bounds, words.hashes().view(np.int64))


def _split_into_entries(items: DataFrame, min_words: int) -> DataFrame:
    """Split items into evenly sized entries of (item_id, first_word, n_question, words)."""
    question, answer = (
        make_text_udf(_to_word_hash_lists, "array<long>")(
            coalesce(name, lit(""))
        ).alias(name)
        for name in ("question", "answer")
    )
    return (
        items.selectExpr("bigint(item_id) AS item_id", "question", "answer")
        .distinct()
        .select("item_id", question, answer)
        .selectExpr(
            "item_id",
            "size(question) AS n_question",
            "concat(question, answer) AS words",
        )
        .where(f"size(words) >= {min_words}")
        .selectExpr("*", f"ceil(size(words) / {ENTRY_WORDS}) AS n_parts")
        .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
        .selectExpr(
            "item_id",
            "part * size(words) DIV n_parts AS first_word",
            "greatest(n_question - first_word, 0) AS n_question",
            "slice(words, int(first_word + 1),"
            " int((part + 1) * size(words) DIV n_parts - first_word)) AS words",
        )
    )


def _extract_fields(entries: DataFrame, min_words: int) -> DataFrame:
    """Return (entry, field, words) for each entry and any question or answer able to leak alone."""
    slices_sql = "slice(words, 1, int(n_question)), slice(words, int(n_question + 1), size(words))"
    fields = entries.selectExpr(
        "entry",
        "size(words) AS whole",
        f"posexplode(array(words, {slices_sql})) AS (field, words)",
    )
    return fields.where(
        f"field = 0 OR size(words) BETWEEN {min_words} AND whole - 1"
    ).drop("whole")


def _build_postings(fields: DataFrame, n_entries: int, mean_size: float) -> DataFrame:
    """Build postings of (word, entry, field, size, impact).

    `impact` is the word's fraction of the field's BM25 self-score. IDF counts only full entries.
    """
    term_counts = fields.selectExpr(
        "entry", "field", "size(words) AS size", "explode(words) AS word"
    )
    term_counts = term_counts.groupBy("entry", "field", "size", "word").count()
    idf = f"ln(1 + ({n_entries} - count(1) + 0.5D) / (count(1) + 0.5D)) AS idf"
    weight = f"idf * count * {K1 + 1}D / (count + {K1}D * ({1 - B}D + {B}D * size / {mean_size}D))"
    impact = "weight / sum(weight) OVER (PARTITION BY entry, field) AS impact"
    return (
        skew_join(
            term_counts,
            term_counts.where("field = 0").groupBy("word").agg(expr(idf)),
            "word",
        )
        .withColumn("weight", expr(weight))
        .selectExpr("word", "entry", "field", "size", impact)
    )


def _load_shard(
    entries: DataFrame,
    postings: DataFrame,
    shard_start: int,
    shard_size: int,
    gram_words: int,
) -> _IndexShard:
    in_shard = col("entry").between(shard_start, shard_start + shard_size - 1)
    # Fields of similar length have similar impacts, so ordering by length tightens block-max bounds.
    key = f"(size * 3L + field) * {shard_size} + entry - {shard_start} AS key"
    shard_postings = (
        postings.where(in_shard).selectExpr("word", key, "impact").toArrow()
    )
    keys, field_ids = np.unique(shard_postings["key"].to_numpy(), return_inverse=True)
    index = BlockMaxIndex.build(
        shard_postings["word"].to_numpy().view(np.uint64),
        field_ids,
        shard_postings["impact"].to_numpy(),
    )
    entry_table = entries.where(in_shard).toArrow().sort_by("entry")
    words = pc.list_flatten(entry_table["words"]).to_numpy().astype(np.uint64)
    ngrams = sorted_distinct(window_hashes(words, gram_words))
    return _IndexShard(tuple(index), entry_table, keys % shard_size, ngrams)


def _find_leaks_in_batch(
    shared: Broadcast, rule: LeakRule, texts: pa.Array
) -> pa.Array:
    shard = _IndexShard(*shared.value)
    words = split_normalized_words(texts)
    index = BlockMaxIndex(*shard.index)
    hashes = words.hashes()

    n_passages = np.maximum((words.counts - 1) // ENTRY_WORDS, 1)
    text_indices, passage_indices = expand_group_indices(n_passages)
    starts = words.bounds[text_indices] + passage_indices * ENTRY_WORDS
    ends = np.minimum(starts + 2 * ENTRY_WORDS, words.bounds[text_indices + 1])
    terms = index.terms(hashes)
    term_positions = np.flatnonzero(terms >= 0)
    query_starts = np.searchsorted(term_positions, starts)
    query_ids, offsets = expand_group_indices(
        np.searchsorted(term_positions, ends) - query_starts
    )
    hits = index.search(
        query_ids,
        terms[term_positions][query_starts[query_ids] + offsets],
        rule.min_score,
    )

    score_order = np.argsort(hits.scores)
    entry_indices = shard.field_entries[hits.entries[score_order]]
    pairs = zip(
        text_indices[hits.queries[score_order]].tolist(), entry_indices.tolist()
    )
    best_scores = dict(zip(pairs, hits.scores[score_order].tolist()))

    @functools.lru_cache(maxsize=1)
    def get_matching_ngrams(text_idx: int) -> np.ndarray:
        """Return the sorted n-grams a text shares with the shard. A leak requires at least one."""
        text_hashes = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        ngrams = sorted_distinct(window_hashes(text_hashes, rule.gram_words))
        return ngrams[shard.grams[np.searchsorted(shard.grams[:-1], ngrams)] == ngrams]

    leaks = [[] for _ in range(len(texts))]
    for (text_idx, entry_idx), score in sorted(best_scores.items()):
        if not len(get_matching_ngrams(text_idx)):
            continue
        (entry,) = shard.entries.slice(entry_idx, 1).to_pylist()
        entry_words = np.array(entry["words"], np.int64).view(np.uint64)
        if overlaps := rule.verify(
            entry_words, entry["n_question"], get_matching_ngrams(text_idx)
        ):
            leaks[text_idx].append(entry | overlaps | {"score": min(score, 1.0)})
    return pa.array(leaks, _LEAKS_TYPE)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_entries: int = 16_384,
) -> DataFrame:
    """Add a `leaks` column listing the test item entries found in each document's full text.

    `items` has the columns (item_id, question, answer). Each leak is a struct of (item_id,
    first_word, score, question_overlap, answer_overlap), where `first_word` is the entry's offset
    in its item. An overlap is null if the entry has no words in that field. `score` is the highest
    normalized BM25 score of any passage against the entry, its question or its answer.

    The index is broadcast in shards of at most `shard_entries` entries. The corpus is scanned once
    per shard and never shuffled. BM25 statistics are global, so sharding does not affect results.

    A null text, question or answer is treated as empty. Items with fewer than `rule.gram_words`
    words are too short to detect, and duplicate items count once. All rows and columns are
    preserved, including null ids and duplicate rows, but an existing `leaks` column is overwritten.
    If `items` is empty, no leaks are reported.
    """
    leaks_type = from_arrow_type(_LEAKS_TYPE).simpleString()
    result = docs.withColumn("leaks", array().cast(leaks_type))
    entry_snapshot = write_snapshot(
        _split_into_entries(items, rule.gram_words), mean_size="avg(size(words))"
    )
    if not entry_snapshot.count:
        return result
    entries = number_rows(
        entry_snapshot.rows, [size("words"), "item_id", "first_word"], "entry"
    ).rows
    fields = _extract_fields(entries, rule.min_words)
    postings = materialize(
        _build_postings(
            fields, entry_snapshot.count, entry_snapshot.figures["mean_size"]
        )
    )
    checkpoint = None
    for shard_start in range(0, entry_snapshot.count, shard_entries):
        if shard_start:
            # Checkpoint the intermediate result so each task holds only one shard at a time.
            previous_checkpoint = checkpoint
            checkpoint = write_snapshot(result)
            result = checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.discard()
        shard = _load_shard(
            entries, postings, shard_start, shard_entries, rule.gram_words
        )
        shard_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(shard))
        search_udf = make_text_udf(
            functools.partial(_find_leaks_in_batch, shard_broadcast, rule), leaks_type
        )
        result = result.withColumn(
            "leaks", concat("leaks", search_udf(valid_utf8_text()))
        )
    return result
