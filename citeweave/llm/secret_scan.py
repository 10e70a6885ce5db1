"""Finding secrets by patterns and by tests of randomness, with built-in functions only.

Besides the patterns, every long run of encoding characters is tested against the hypothesis that it
was drawn at random from the alphabet of its encoding. Words, paths and identifiers refute that and
are dismissed; the rest is reported. Short strings cannot refute it as firmly as long ones. So the
Benjamini-Hochberg procedure sets the bar separately for each encoding and doubling of length, over
the whole corpus, and bounds the expected share of truly random strings among the dismissed.
"""

import math
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    signum,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from citeweave.llm.columns import document_id, let, text_or_empty
from citeweave.storage.scratch import materialize


class Pattern(NamedTuple):
    """A match of `regex` is a secret if its `group` has at least `min_length` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
KINDS = (*(pattern.kind for pattern in PATTERNS), RANDOM_KIND)

_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase
_DIGITS = string.digits
# A string has the first of these encodings that holds all its characters.
ALPHABETS = {
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper_base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64_url": _UPPER + _LOWER + _DIGITS + "-_",
    "mixed_base64": _UPPER + _LOWER + _DIGITS + "+/-_",
}

# A p-value is rounded up to 2^(-evidence / 4), so that all of them fit in a small histogram.
_STEPS_PER_HALVING, _MAX_EVIDENCE = 4, 240
# The constants of the normal tail in Abramowitz and Stegun, formula 26.2.17.
_NORMAL_TAIL_SCALE = 0.2316419
_NORMAL_TAIL_COEFFICIENTS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)


def _sum_over(values: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(
        values, lit(0.0), lambda total, value: total + term(value).cast("double")
    )


def _prefix_sums(values: Column) -> Column:
    """The prefix sums of an array, by doubling the stretch that each element sums up."""

    def widen(sums: Column, power: Column) -> Column:
        back = F.pow(2, power).cast("int")
        return transform(
            sums, lambda own, at: own + coalesce(get(sums, at - back), lit(0))
        )

    def scan(terms: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(F.size(terms)))), terms, widen)

    return let(values, scan)


def _find_matches(text: Column, regex: str) -> Column:
    """All leftmost matches that do not overlap, as (start, end, value) in code points."""

    def locate(found: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, F.size(found))
        steps = zip_with(gaps, found, lambda gap, value: length(gap) + length(value))
        located = zip_with(
            found,
            _prefix_sums(steps),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(F.size(found) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), locate)


def _make_span(match: Column, kind: str) -> Column:
    rank = lit(KINDS.index(kind))
    return struct(
        match["start"].alias("start"), rank.alias("rank"), match["end"].alias("end")
    )


def _pattern_spans(text: Column, pattern: Pattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        part = regexp_extract(match["value"], pattern.regex, pattern.group)
        return length(part) >= pattern.min_length

    kept = F.filter(_find_matches(text, pattern.regex), is_long_enough)
    return transform(kept, lambda match: _make_span(match, pattern.kind))


def _normal_tail(deviation: Column) -> Column:
    """The probability that a standard normal exceeds a value that is not negative."""

    def tail(z: Column) -> Column:
        t = 1 / (1 + _NORMAL_TAIL_SCALE * z)
        series = sum(
            term * F.pow(t, power)
            for power, term in enumerate(_NORMAL_TAIL_COEFFICIENTS, 1)
        )
        return exp(-z * z / 2) / math.sqrt(2 * math.pi) * series

    return let(deviation, tail)


def uniformity_p(value: Column, alphabet: Column) -> Column:
    """Chi-squared test that all characters are equally likely, by Wilson and Hilferty's formula."""
    n, size = length(value), length(alphabet)
    letters = split(alphabet, "")
    squares = _sum_over(
        letters, lambda letter: (n - length(replace(value, letter))) ** 2
    )
    statistic = squares * size / n - n
    spread = 2 / (9 * (size - 1))
    z = (cbrt(statistic / (size - 1)) - 1 + spread) / sqrt(spread)
    return _normal_tail(greatest(z, lit(0.0)))


def composition_p(value: Column, alphabet: Column) -> Column:
    """Chi-squared test on three cells, upper case, lower case and the rest, for short strings."""

    def misfit(cell: str) -> Column:
        share = regexp_count(alphabet, lit(cell)) / length(alphabet)
        expected = length(value) * share
        found = regexp_count(value, lit(cell))
        return coalesce(try_divide((found - expected) ** 2, expected), lit(0.0))

    return exp(-sum(map(misfit, ("[A-Z]", "[a-z]", "[^A-Za-z]"))) / 2)


def _autocorrelation_p_value(scores: Column) -> Column:
    """Two-sided test that neighbours are uncorrelated, for scores of mean 0 and variance 1."""
    n_pairs = F.size(scores) - 1
    products = _sum_over(
        sequence(lit(1), n_pairs), lambda at: scores[at - 1] * scores[at]
    )
    return 2 * _normal_tail(F.abs(products) / sqrt(n_pairs))


def _standard_scores(value: Column, alphabet: Column) -> Column:
    size = length(alphabet)
    return transform(
        split(value, ""),
        lambda one: (instr(alphabet, one) - (size + 1) / 2)
        / sqrt((size * size - 1) / 12),
    )


def runs_p(value: Column, alphabet: Column) -> Column:
    """Test the number of runs of characters from the lower and from the upper half."""
    halves = transform(_standard_scores(value, alphabet), lambda score: signum(score))
    return let(halves, _autocorrelation_p_value)


def serial_correlation_p(value: Column, alphabet: Column) -> Column:
    """Test the correlation of each character's place in the alphabet with that of the next."""
    return let(_standard_scores(value, alphabet), _autocorrelation_p_value)


RANDOMNESS_TESTS = (uniformity_p, composition_p, runs_p, serial_correlation_p)


def infer_encoding(value: Column) -> Column:
    """The name of a string's encoding.

    Only a mix of letters and digits suggests one of the single-case encodings. Without that rule a
    word or a number would be tested against an alphabet that was chosen to fit it.
    """
    is_mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return coalesce(
        *(
            when(
                (translate(value, alphabet, "") == "")
                & (is_mixed | lit(len(alphabet) > 36)),
                name,
            )
            for name, alphabet in ALPHABETS.items()
        )
    )


def _score_candidate(match: Column) -> Column:
    """A candidate's span, its `stratum`, and the `evidence` against it being random."""
    value = match["value"]
    alphabets = create_map(*(lit(each) for pair in ALPHABETS.items() for each in pair))

    def describe(encoding: Column) -> Column:
        # The tests depend on each other, which Bonferroni's rule allows.
        p = len(RANDOMNESS_TESTS) * let(
            alphabets[encoding],
            lambda known: least(*(test(value, known) for test in RANDOMNESS_TESTS)),
        )
        steps = floor(-_STEPS_PER_HALVING * log2(least(p + 1e-300, lit(1.0))))
        return struct(
            _make_span(match, RANDOM_KIND).alias("span"),
            concat_ws("/", encoding, length(F.bin(length(value)))).alias("stratum"),
            least(steps, lit(_MAX_EVIDENCE)).alias("evidence"),
        )

    return let(infer_encoding(value), describe)


def compute_fdr_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """For rows of (stratum, evidence), the least evidence that dismisses, by Benjamini-Hochberg.

    There are at most 31 strata for each encoding. One in which nothing is dismissed is left out.
    """
    stratum = Window.partitionBy("stratum")
    as_firm = F.sum("count").over(stratum.orderBy(desc("evidence")))
    allowed = false_discovery_rate * as_firm / F.sum("count").over(stratum)
    histogram = (
        candidates.groupBy("stratum", "evidence").count().withColumn("allowed", allowed)
    )
    passing = histogram.filter(f"pow(2, -evidence / {_STEPS_PER_HALVING}) <= allowed")
    return dict(passing.groupBy("stratum").agg(F.min("evidence")).collect())


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Find the secrets in every whole text. Strings of `min_length` and more are tested.

    Returns, for every row, (doc_id, secrets): a list of (kind, start, end) by start and then in the
    order of `KINDS`. Positions count code points, and the end is exclusive. The span of a pattern
    is its whole match. Kinds are independent, so spans may overlap. No secret itself is stored or
    shuffled.

    A null or empty text has no secrets. Null ids and repeated rows are carried along, other columns
    are ignored, and no rows give no rows.
    """
    if min_length < 2:
        raise ValueError("the tests need at least two characters")
    text = col("text")
    by_pattern = concat(*(_pattern_spans(text, pattern) for pattern in PATTERNS))
    candidates = transform(
        _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), _score_candidate
    )
    scanned = materialize(
        docs.select(document_id(), text_or_empty()).select(
            "doc_id", by_pattern.alias("spans"), candidates.alias("candidates")
        )
    )
    bars = compute_fdr_thresholds(
        scanned.select(inline("candidates")), false_discovery_rate
    )
    bar_of = create_map(*(lit(each) for pair in bars.items() for each in pair))

    def stands(candidate: Column) -> Column:
        bar = try_element_at(bar_of.cast("map<string, long>"), candidate["stratum"])
        return bar.isNull() | (candidate["evidence"] < bar)

    def named(span: Column) -> Column:
        kind = array(*map(lit, KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = sort_array(concat("spans", F.filter("candidates", stands)["span"]))
    return scanned.select("doc_id", transform(spans, named).alias("secrets"))
