"""Tests for rule counts against a Python reference, and for shrinkage of host failure rates."""

import random

import numpy as np
import pytest

from citeweave.llm.host_rules import COUNT_COLUMNS, apply_host_rules, fit_beta_prior
from tests.comparing import to_multiset
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_counts_match_reference_implementation(spark):
    fragments = [
        "a ",
        "b ",
        "A ",
        "é#",
        "<|>",
        "\n",
        "\n",
        "\r\n",
        "\t",
        " ",
        "a long-winded word ",
    ]
    sampled_fragments = [random.Random(n).choices(fragments, k=n) for n in range(200)]
    rows = [
        (n, "".join(parts)) for n, parts in enumerate(sampled_fragments)
    ] + edge_case_rows()
    rows += [(300, random_text(49, 0)), (301, random_text(50, 0))]
    rows += [
        (n, f"{random_text(15, 1)} {random_text(n - 300, 2)} {random_text(15, 1)}")
        for n in (329, 330)
    ]
    docs = with_conflicting_columns(
        corpus(spark, [(*row, None) for row in rows], "source string")
    )
    actual = apply_host_rules(docs).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )
    expected_metrics = [
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (*row, not row[-1]) for row in expected_metrics
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 200, 5000)
    n_failed = rng.binomial(n_docs, rng.beta(2, 10, len(n_docs)))
    hosts = spark.createDataFrame(
        zip(n_docs.tolist(), n_failed.tolist()), ["n_docs", "n_failed"]
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 10), rel=0.1)


def test_handles_single_host_and_empty_input(spark):
    row = apply_host_rules(
        corpus(spark, [(1, random_text(60, 0), "a")], "source string")
    ).first()
    assert row.kept and row.host_failure_rate == 0
    assert apply_host_rules(corpus(spark, [], "source string")).count() == 0
