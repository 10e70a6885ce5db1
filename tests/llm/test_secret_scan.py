"""Tests for secret patterns (against a Python reference) and randomness checks. All credentials are fake."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from citeweave.llm.secret_scan import (
    ALPHABETS,
    RANDOMNESS_TESTS,
    compute_fdr_thresholds,
    infer_encoding,
    scan_secrets,
)
from tests.comparing import to_multiset
from tests.llm.brute_force import find_pattern_secrets
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def random_encoded_string(encoding: str, size: int, seed: int) -> str:
    return "".join(
        random.Random(f"{encoding} {size} {seed}").choices(ALPHABETS[encoding], k=size)
    )


def test_pattern_spans_match_reference(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["abcde", "0123456789ab", "AKIA", "ABCDEFG1", "token=", "passwd='"]
    rows = [
        (n, "".join(random.Random(n).choices(fragments, k=n))) for n in range(300)
    ] + edge_case_rows()
    rows += [
        (
            400,
            f"token=token =abcdefg AKIA{'A' * 15} AKIA{'A' * 16} {'a' * 23} secret={'b' * 24}",
        ),
        (401, "é token=madeup1 " * 20_000),
        (402, "f" * 100_000),
    ]
    result_df = scan_secrets(with_conflicting_columns(corpus(spark, rows)))
    pattern_matches_df = result_df.selectExpr(
        "doc_id", "filter(secrets, span -> span.kind != 'random')"
    )
    assert to_multiset(pattern_matches_df) == to_multiset(
        (doc_id, find_pattern_secrets(text)) for doc_id, text in rows
    )
    assert scan_secrets(corpus(spark, [])).count() == 0


def test_detects_random_strings_and_ignores_word_like_strings(spark):
    keys = [
        random_encoded_string(encoding, size, seed)
        for encoding in (
            "upper_hex",
            "base32",
            "base36",
            "base62",
            "base64",
            "base64_url",
        )
        for size in (30, 44, 200)
        for seed in range(40)
    ]
    word_lists = [
        random_text(5, n).encode("ascii", "ignore").decode().split() for n in range(150)
    ]
    non_secrets = [
        separator.join(words) for words in word_lists for separator in ("", "_", "/")
    ]
    non_secrets += ["".join(word.title() for word in words * 2) for words in word_lists]
    non_secrets += ["1234567890" * 3, "A1" * 20, "-" * 40, ALPHABETS["base62"]]
    rows = [(n, f"é {value}.") for n, value in enumerate(keys + non_secrets)]
    spans_df = scan_secrets(corpus(spark, rows)).selectExpr("doc_id", "inline(secrets)")
    detected_spans = set(spans_df.filter("kind = 'random'").drop("kind").collect())
    assert detected_spans <= {(n, 2, 2 + len(key)) for n, key in enumerate(keys)}
    assert len(detected_spans) >= 0.98 * len(keys)


def test_randomness_p_values_match_reference_formulas(spark):
    values = [random_encoded_string("hex", 64, seed) for seed in range(20)] + [
        "0123456789abcdef" * 4
    ]
    values_df = spark.createDataFrame([(value,) for value in values], "value string")
    value, alphabet = col("value"), lit(ALPHABETS["hex"])
    result_df = values_df.select(
        value,
        infer_encoding(value),
        *(test(value, alphabet) for test in RANDOMNESS_TESTS),
    )
    for value, encoding, *p_values in result_df.collect():
        centered_digits = [int(digit, 16) - 7.5 for digit in value]
        chi_square = sum(
            (value.count(digit) - 4) ** 2 / 4 for digit in ALPHABETS["hex"]
        )
        z_score = max(
            ((chi_square / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135), 0
        )
        n_letters = sum(map(str.isalpha, value))
        n_sign_changes = sum(
            a * b < 0 for a, b in zip(centered_digits, centered_digits[1:])
        )
        covariance = sum(a * b for a, b in zip(centered_digits, centered_digits[1:]))
        expected = [
            math.erfc(z_score / math.sqrt(2)) / 2,
            math.exp(-((n_letters - 24) ** 2) * (1 / 24 + 1 / 40) / 2),
            math.erfc(abs(2 * n_sign_changes - 63) / math.sqrt(2 * 63)),
            math.erfc(abs(covariance) / 21.25 / math.sqrt(2 * 63)),
        ]
        assert encoding == "hex" and p_values == pytest.approx(expected, abs=1e-6)


def test_fdr_thresholds_follow_benjamini_hochberg_per_stratum(spark):
    strata = {
        "a": [0] * 90 + [20] * 5 + [40] * 5,
        "b": [0] * 10 + [20] * 90,
        "c": [0, 5, 10],
    }
    rows = [
        (stratum, evidence) for stratum, scores in strata.items() for evidence in scores
    ]
    candidates_df = spark.createDataFrame(rows, "stratum string, evidence long")
    assert compute_fdr_thresholds(candidates_df, 0.05) == {"a": 40, "b": 20}
