"""Tests for exact substring deduplication against brute-force window counting."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from citeweave.llm.burrows_wheeler import BurrowsWheelerTransform, _rank, sort_rotations
from citeweave.llm.minimizers import find_anchor_runs
from citeweave.llm.substrings import remove_repeats
from tests.comparing import to_multiset
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpora import (
    corpus,
    replace_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def assert_matches_reference(docs_df, rows, length, **options):
    result_df = remove_repeats(docs_df, length, **options).select(
        "doc_id", "removed_spans", "kept_bytes"
    )
    expected = remove_duplicate_substrings([text for _, text in rows], length)
    assert to_multiset(result_df) == to_multiset(
        (row[0], *result) for row, result in zip(rows, expected)
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=30),
    st.integers(1, 6),
    st.integers(1, 90),
)
def test_common_prefixes_are_exact_up_to_the_limit(pattern, n_repeats, limit):
    text = pattern * n_repeats + pattern[::2]
    symbols = np.array(text, np.uint8)
    order = sort_rotations(symbols, limit)
    rotations = [bytes(text * (limit + 1))[offset : offset + limit] for offset in order]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *rotations], rotations)
    ]
    assert (
        BurrowsWheelerTransform(np.roll(symbols, 1)[order])
        .common_prefixes(limit)
        .tolist()
        == expected
    )


def test_ranks_match_when_keys_are_too_wide_to_pack_with_index():
    keys = np.random.default_rng(0).integers(0, 50, 500).astype(np.uint64)
    assert np.array_equal(_rank(keys, 6)[1], _rank(keys, 64)[1])


def test_identical_windows_share_anchors_regardless_of_offset():
    data = ("x" * 77 + random_text(9000, 1)).encode() * 2
    runs = find_anchor_runs(
        np.frombuffer(data, np.uint8), np.array([0, len(data)]), 50, 17, 1000
    )
    anchors = np.repeat(runs["anchor"], runs["n_windows"])
    midpoint = len(data) // 2
    assert len(anchors) == len(data) - 49 > 10 * len(runs["anchor"])
    assert np.array_equal(anchors[midpoint:], anchors[: midpoint - 49])


def test_handles_threshold_lengths_intra_document_repeats_and_edge_cases(spark):
    def make_ascii_text(size, seed):
        return random_text(size, seed).encode("ascii", "ignore").decode()[:size]

    rows = [
        (1, f"A{make_ascii_text(400, 1)}B{make_ascii_text(399, 2)}C"),
        (2, f"D{make_ascii_text(399, 2)}E{make_ascii_text(400, 1)}"),
        (3, f"{make_ascii_text(450, 3)}F{make_ascii_text(450, 3)}"),
        (4, "G" * 401),
        (5, "H" * 400),
        (6, f"{make_ascii_text(100, 4)}{'xyz' * 20_000}{make_ascii_text(100, 5)}"),
        (7, make_ascii_text(800, 6)[:399]),
        (8, make_ascii_text(800, 6)[399:700]),
        (9, make_ascii_text(800, 6)),
        (10, f"I{make_ascii_text(399, 7)}é"),
        (11, f"J{make_ascii_text(399, 7)}è"),
        *((20 + n, replace_words(random_text(900, 8), 6, n)) for n in range(5)),
        *edge_case_rows(),
        (30, edge_case_rows()[-1][1][16_000:17_000]),
    ]
    assert_matches_reference(with_conflicting_columns(corpus(spark, rows)), rows, 400)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, [])).count() == 0
