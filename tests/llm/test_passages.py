"""Tests for shared passage detection against brute-force word window comparison. All texts are synthetic."""

import itertools

import pytest

from citeweave.llm.passages import documents_sharing_passages
from tests.comparing import to_multiset
from tests.llm.brute_force import shares_passage
from tests.llm.corpora import corpus


def assert_matches_reference(docs_df, rows, length):
    expected = set(
        itertools.compress(rows, shares_passage([text for _, text in rows], length))
    )
    result_df = documents_sharing_passages(docs_df, length).select("doc.doc_id")
    assert expected and to_multiset(result_df) == to_multiset(
        (doc_id,) for doc_id, _ in expected
    )


@pytest.mark.parametrize("length", [1, 3])
def test_windows_do_not_cross_document_boundaries(spark, length):
    rows = list(enumerate(["a b", "c d", "b c d", "e f g", "x e f g", "y", None]))
    assert_matches_reference(corpus(spark, rows).coalesce(1), rows, length)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "few words"), (3, "few words")]])
def test_input_without_full_windows_returns_no_rows(spark, rows):
    assert documents_sharing_passages(corpus(spark, rows)).count() == 0
