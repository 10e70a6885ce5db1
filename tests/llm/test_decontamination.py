"""Tests for WAND retrieval against exhaustive scoring, and for detection of injected leaks."""

import math
from collections import Counter

import numpy as np
import pytest

from citeweave.llm.decontamination import to_test_items, find_leaks
from citeweave.llm.wand import BlockMaxIndex
from tests.comparing import to_multiset
from tests.llm.corpora import (
    corpus,
    replace_words,
    edge_case_rows,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.2, 1.5, 2.5])
def test_wand_retrieval_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    word_probs = 1 / np.arange(1, 401) ** 0.7
    impacts = rng.random((300, 400)) * (rng.random((300, 400)) < word_probs)
    has_word = rng.random((200, 400)) < 2 * word_probs
    entries, words = impacts.nonzero()
    index = BlockMaxIndex.build(
        words.astype(np.uint64), entries, impacts[entries, words]
    )
    queries, words = has_word.nonzero()
    terms = index.terms(words.astype(np.uint64))
    hits = index.search(queries[terms >= 0], terms[terms >= 0], threshold)
    scores = has_word @ impacts.T
    assert sorted(zip(hits.queries, hits.entries)) == list(
        zip(*(scores >= threshold).nonzero())
    )
    assert len(hits.scores) and np.allclose(
        hits.scores, scores[hits.queries, hits.entries]
    )


def test_detects_injected_items_regardless_of_sharding(spark):
    items = [
        (n, f"{random_text(10 + 4 * n, f'q{n}')}?", random_text(5, f"a{n}"))
        for n in range(40)
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    contaminated_texts = {
        n: f"{random_text(7 * n, n)} {item_texts[n]} {random_text(n, -n)}"
        for n in range(40)
    }
    contaminated_texts |= {
        105: f"«{item_texts[5].upper().replace(' ', ', ')}»",
        106: replace_words(item_texts[6], 2, 0),
        107: f"{items[7][1]} {random_text(20, 'other answer')}",
        110: " ".join(item_texts[10].split()[10:38]),
        108: f"{edge_case_rows()[-1][1]} {item_texts[8]}",
    }
    clean_rows = [
        (200, " ".join(sorted(item_texts[9].split()))),
        (201, " ".join(item_texts[0].split()[:8])),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*contaminated_texts.items(), *clean_rows, *edge_case_rows()])
    )
    edge_case_items = [(50, None, None), (None, "", "too short"), items[3]]
    items_df = spark.createDataFrame(items + edge_case_items, ITEM_SCHEMA)

    annotated_docs = find_leaks(docs, items_df)
    assert (
        annotated_docs.columns == docs.columns
        and "Exchange" not in get_executed_plan(annotated_docs)
    )
    leaks = {row.doc_id: row.leaks for row in annotated_docs.collect() if row.leaks}
    assert {
        doc_id: {leak.item_id for leak in doc_leaks}
        for doc_id, doc_leaks in leaks.items()
    } == {doc_id: {doc_id % 100} for doc_id in contaminated_texts}
    assert to_multiset(leaks[3]) == to_multiset([(3, 0, 1.0, 1.0, 1.0)])
    assert (leaks[107][0].question_overlap, leaks[107][0].answer_overlap) == (1, 0)
    assert [leak.first_word for leak in leaks[39]] == [0, 57, 114]

    def collect_leaks(df):
        return to_multiset(df.selectExpr("doc_id", "inline(leaks)"))

    assert collect_leaks(find_leaks(docs, items_df, shard_entries=30)) == collect_leaks(
        annotated_docs
    )


@pytest.mark.parametrize("shard_entries", [2, 100])
def test_detects_standalone_short_question_or_answer_of_long_item(spark, shard_entries):
    sizes = [(10, 52), (52, 10), (110, 12), (9, 50)]
    items = [
        (n, random_text(q, f"q{n}"), random_text(a, f"a{n}"))
        for n, (q, a) in enumerate(sizes)
    ]
    excerpts = [min(parts, key=len) for _, *parts in items]
    rows = [
        (n, f"{random_text(123, n)} {excerpt} {random_text(80, 'after')}")
        for n, excerpt in enumerate(excerpts)
    ]
    items_df = spark.createDataFrame(items, ITEM_SCHEMA)
    annotated_docs = find_leaks(
        corpus(spark, rows), items_df, shard_entries=shard_entries
    )
    leaks = annotated_docs.selectExpr("doc_id", "inline(leaks)").drop("score")
    assert to_multiset(leaks) == to_multiset(
        [(0, 0, 0, 1.0, 0.0), (1, 1, 0, 0.0, 1.0), (2, 2, 61, 0.0, 1.0)]
    )


def test_scores_match_normalized_bm25(spark):
    texts = [f"the {random_text(size, size)} the of" for size in (12, 20, 30)] + [
        "of one two three"
    ]
    term_counts = [Counter(text.split()) for text in texts]
    avg_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def compute_bm25(word):
        doc_freq = sum(word in counts for counts in term_counts)
        term_freq = term_counts[1][word]
        saturation = term_freq + 1.2 * (
            0.25 + 0.75 * term_counts[1].total() / avg_length
        )
        return (
            math.log(1 + (4 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / saturation
        )

    leaked_words = texts[1].split()[:16]
    items = spark.createDataFrame(
        [(n, text, None) for n, text in enumerate(texts)], ITEM_SCHEMA
    )
    (leak,) = (
        find_leaks(corpus(spark, [(1, " ".join(leaked_words))]), items).first().leaks
    )
    assert leak.score == pytest.approx(
        sum(map(compute_bm25, leaked_words)) / sum(map(compute_bm25, term_counts[1]))
    )
    assert (leak.question_overlap, leak.answer_overlap) == (16 / 23, None)


def test_uses_last_sentence_as_answer_and_handles_empty_tables(spark):
    texts = [
        (1, "Look. What is it? A cat. "),
        (2, "No stop"),
        (3, None),
        (4, random_text(9, 0)),
    ]
    items = to_test_items(spark.createDataFrame(texts, "item_id long, text string"))
    assert items.take(3) == [
        (1, "Look. What is it? ", "A cat. "),
        (2, "", "No stop"),
        (3, "", ""),
    ]
    assert find_leaks(corpus(spark, []), items).count() == 0
    assert find_leaks(corpus(spark, [(1, "a cat")]), items.limit(0)).first().leaks == []
