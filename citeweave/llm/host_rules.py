"""Rule-based quality filtering at the document and host level."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, lower, nullif, regexp_extract, trim

from citeweave.llm.arrays import make_text_udf
from citeweave.llm.columns import document_id, text_or_empty
from citeweave.llm.text_statistics import count_statistics
from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1000.0


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the quality rules.

    Failing a base rule (word count or repetition) rejects the document. Failing the symbol or
    duplicate line rule does not, but every failure counts towards the host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate for rows whose counts fail a base rule."""
        return expr(
            f"n_words < {self.min_words}"
            f" OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )

    def any_failed(self) -> Column:
        """Return a predicate for rows whose counts fail any rule."""
        return self.base_failed() | expr(
            f"100 * n_symbols > {self.max_symbol_percent} * word_chars"
            f" OR 100 * n_dup_lines > {self.max_dup_line_percent} * n_lines"
        )


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, without `www.`, from a URL or hostname; null if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(regexp_extract(lower(trim(url)), pattern, 1), lit(""))


def _compute_rule_counts(texts: pa.Array) -> pa.Array:
    counts = count_statistics(texts)
    names = [*COUNT_COLUMNS, "n_lines"]
    return pa.StructArray.from_arrays([counts[name] for name in names], names)


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate beta-binomial (alpha, beta) from (n_docs, n_failed) rows by the method of moments.

    The greater the overdispersion of host failure rates, the weaker the prior (Kleinman,
    "Proportions with extraneous variance", 1973).
    """
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = (
        host_counts.selectExpr(
            "count(1)",
            "sum(n_docs)",
            "sum(n_failed)",
            "sum(pow(n_docs, 2))",
            "sum(pow(n_failed, 2) / n_docs)",
        ).first()
    )
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    overdispersion = weighted_sum_sq_rates - n_docs * mean**2 - (n_hosts - 1) * variance
    max_overdispersion = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    weight = (
        max_overdispersion / overdispersion - 1
        if overdispersion > 1e-9 * n_docs
        else MAX_PRIOR_WEIGHT
    )
    weight = min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)
    return mean * weight, (1 - mean) * weight


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Evaluate hosts from (host, failed) rows, using failure rates smoothed towards the prior.

    Returns (host, n_docs, n_failed, host_failure_rate, host_rejected).
    """
    host_counts = materialize(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(expr("count(1) AS n_docs"), expr("count_if(failed) AS n_failed"))
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def apply_host_rules(
    docs: DataFrame, url_col: str = "source", rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mark documents as `kept` if they pass the base rules and their host is not rejected.

    `url_col` names a column of URLs or hostnames. A host is rejected if its smoothed failure rate
    exceeds the threshold; smoothing prevents a few bad pages from rejecting a small host. Document
    text is never shuffled.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    host, host_failure_rate) for every input row; see `count_statistics` for the counts.

    Null or empty text has no words and fails. Rows without a host are checked against the base
    rules only. Values equal to a threshold pass. Duplicate rows are counted separately, null ids
    are preserved, and other columns are ignored. Empty input produces empty output.
    """
    counts_schema = ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_lines"))
    doc_stats = docs.select(
        document_id(),
        extract_host(col(url_col).cast("string")).alias("host"),
        make_text_udf(_compute_rule_counts, counts_schema)(text_or_empty()).alias(
            "counts"
        ),
    ).select("doc_id", "host", "counts.*")
    rule_results = materialize(
        doc_stats.withColumns(
            {"base_failed": rules.base_failed(), "failed": rules.any_failed()}
        )
    )
    host_results = evaluate_hosts(rule_results, rules.max_host_failure_rate)
    return skew_join(rule_results, host_results, "host", "left").selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "NOT base_failed AND host_rejected IS NOT TRUE AS kept",
        "host",
        "host_failure_rate",
    )
