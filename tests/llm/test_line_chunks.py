"""Tests for line chunk deduplication."""

import itertools

from pyspark.sql.functions import col, lit

import corpus_pipeline
from citeweave.llm import line_chunks as module
from citeweave.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from tests.comparing import to_multiset
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def lines(count: int, seed: int | str) -> list[str]:
    return [random_text(6, f"{seed} {line_index}") for line_index in range(count)]


def sample_rows() -> list[tuple[int, str]]:
    passage = lines(40, "passage")
    blocks = [lines(n, n) + passage + lines(n % 3, -n) for n in range(1, 30)]
    blocks += [
        lines(20, "own") * 3,
        ["menu", "", " ", "", *lines(9, "a")],
        ["menu", "", " ", ""],
    ]
    blocks += [lines(7, "copy")] * 20 + [["a single line"]] * 3 + [["x"] * 3, ["y"] * 7]
    return [(doc_id, "\n".join(block)) for doc_id, block in enumerate(blocks)]


def test_chunking_is_lossless_and_shift_resistant(spark):
    rows = (
        corpus(spark, sample_rows())
        .select("text", split_line_chunks(col("text")))
        .collect()
    )
    for text, chunks in rows:
        assert "\n".join(line for chunk in chunks for line in chunk) == text
        assert len(chunks) == 1 or min(map(len, chunks)) >= 2
    shared_chunks = set.intersection(
        *({tuple(chunk) for chunk in chunks} for _, chunks in rows[:29])
    )
    assert sum(map(len, shared_chunks)) >= 30


def test_short_duplicate_blocks_are_fully_removed_regardless_of_context(spark):
    rows, expected = [], []
    for size, separator, copy_index in itertools.product(
        range(2, 7), ["\n", "\n\n"], range(8)
    ):
        doc_id = len(rows)
        block = separator.join(lines(size, f"block {size} {separator}"))
        before = lines(1 + copy_index, f"before {doc_id}")
        after = lines(3, f"after {doc_id}")
        text = "\n".join([*before, block, *after])
        expected_text = "\n".join(before + after) if copy_index else text
        rows.append((doc_id, text, len(text)))
        expected.append((doc_id, expected_text, len(expected_text)))
    docs_df = corpus(spark, [*rows, (999, block, len(block))], "n_chars int")
    assert to_multiset(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, "")
    ) == to_multiset(expected)


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(module, "_fingerprint", lambda chunk: lit(0))
    rows = [(1, "one\ntwo"), (2, "three\nfour"), (3, "one\ntwo")]
    result_df = remove_repeated_chunks(corpus(spark, rows)).select("doc_id", "text")
    assert to_multiset(result_df) == to_multiset([*rows[:2], (3, "")])


def test_handles_edge_case_rows(spark):
    block = "\n".join(lines(3, "block"))
    long_text = edge_case_rows()[-1][1]
    unchanged_rows = [*edge_case_rows(), (5, block), (5, block)]
    docs_df = with_conflicting_columns(
        corpus(spark, [*unchanged_rows, (None, block), (1 << 41, long_text)])
    )
    result_df = remove_repeated_chunks(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_removed_lines"]
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [*unchanged_rows, (None, ""), (1 << 41, "")]
    )
    assert remove_repeated_chunks(corpus(spark, [])).count() == 0
