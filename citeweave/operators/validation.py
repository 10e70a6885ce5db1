"""Validation rules that flag paper records that would break or distort the citation graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import materialize

VALIDATION_RULES = {
    "null_id": "id IS NULL",
    "null_title": "has_no_title",
    "null_year": "year IS NULL",
    "repeated_id": "n_copies > 1",
    "null_reference": "size(array_compact(refs)) < size(refs)",
    "repeated_reference": "size(array_distinct(array_compact(refs))) < size(array_compact(refs))",
    "self_reference": "array_contains(refs, id)",
    "absent_reference": "cites_absent",
    "later_reference": "cites_later",
}


def find_rule_violations(papers: DataFrame) -> DataFrame:
    """List the validation rules, if any, that each row violates.

    Returns (id, rules).
    """
    # Rows have no unique key, so add a surrogate key and materialize immediately to keep it stable.
    rows = materialize(
        papers.selectExpr(
            "monotonically_increasing_id() AS row_key",
            "id",
            "title IS NULL AS has_no_title",
            "year",
            "refs",
        )
    )
    id_stats = (
        rows.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(expr("count(1) AS n_copies"), expr("min(year) AS first_year"))
    )
    id_stats = materialize(id_stats)

    exploded_refs = rows.selectExpr("row_key", "year", "explode(refs) AS id").filter(
        "id IS NOT NULL"
    )
    invalid_refs = skew_join(exploded_refs, id_stats, "id", "left").filter(
        "n_copies IS NULL OR first_year > year"
    )
    ref_flags = invalid_refs.groupBy("row_key").agg(
        expr("any(n_copies IS NULL) AS cites_absent"),
        expr("any(first_year > year) AS cites_later"),
    )
    flagged_rows = skew_join(
        rows.join(ref_flags, "row_key", "left"),
        id_stats.filter("n_copies > 1"),
        "id",
        "left",
    )
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in VALIDATION_RULES.items()
    )
    return flagged_rows.selectExpr("id", f"array_compact(array({rule_exprs})) AS rules")


def count_rule_violations(violations: DataFrame) -> DataFrame:
    """Count the rows from `find_rule_violations` per rule, including rules with no violations.

    Returns (rule, n_rows, n_total).
    """
    count_exprs = [
        f"count_if(array_contains(rules, '{rule}')) AS {rule}"
        for rule in VALIDATION_RULES
    ]
    counts = violations.selectExpr("count(1) AS n_total", *count_exprs)
    return counts.unpivot("n_total", list(VALIDATION_RULES), "rule", "n_rows").select(
        "rule", "n_rows", "n_total"
    )
