"""Tests for near-duplicate grouping against an all-pairs comparison."""

import numpy as np
import pyarrow as pa

from citeweave.llm import near_duplicates
from citeweave.llm.bottom_k import JaccardSimilarity, _TileIndex
from citeweave.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparing import to_multiset
from tests.llm.brute_force import near_duplicate_groups
from tests.llm.corpora import (
    corpus,
    replace_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_estimate_counts_shared_hashes_in_union_sketch():
    texts = [
        replace_words(random_text(size, 0), n_edits, n_edits)
        for size in (40, 400)
        for n_edits in range(9)
    ]
    shingle_sets = list(JaccardSimilarity().shingle_sets(pa.array(texts)))
    for query_index in (0, 9):
        estimates = _TileIndex(shingle_sets, 64).estimate(
            query_index, np.arange(query_index + 1, len(shingle_sets)), np.zeros(65)
        )
        for candidate_index, n_matches, n_sampled in zip(*estimates):
            union_sketch = np.union1d(
                shingle_sets[query_index], shingle_sets[candidate_index]
            )[:64]
            assert n_sampled == len(union_sketch)
            assert n_matches == len(
                set(union_sketch)
                & set(shingle_sets[query_index])
                & set(shingle_sets[candidate_index])
            )


def test_large_groups_and_boilerplate_avoid_block_pair_comparisons(spark, monkeypatch):
    captured_tiles = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args))
        or captured_tiles[-1],
    )
    similar_texts = [replace_words(random_text(300, "tight"), 1, n) for n in range(300)]
    dissimilar_texts = [
        f"{random_text(25, 'line')}\n{random_text(50, n)}" for n in range(600)
    ]
    dissimilar_texts += [
        f"{random_text(140, 'template')} {random_text(25 + n % 50, n)}"
        for n in range(600, 1000)
    ]
    result_df = find_near_duplicates(
        corpus(spark, list(enumerate(similar_texts + dissimilar_texts))), block_size=16
    )
    assert to_multiset(result_df.select("component_id")) == to_multiset(
        [(0,)] * 300 + [(n,) for n in range(300, 1300)]
    )
    assert [tiles_df.count() for tiles_df in captured_tiles] == [0]


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (7, random_text(90, "no id")),
        (8, edge_case_rows()[-1][1][500:]),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows))
    representatives = [
        (doc_id, doc_id, True)
        for doc_id in (-5, None, 7, 8, 9001, 9002, 9003, *[9004] * 3)
    ]
    result_df = find_near_duplicates(docs_df).drop("n_shingles")
    assert to_multiset(result_df) == to_multiset(
        [*representatives, (None, 7, False), (1 << 40, 8, False)]
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        set(rows) - {rows[4], rows[9]}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpus(spark, [])).count() == 0
