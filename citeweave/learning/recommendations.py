"""Recommend older papers that a new paper is likely to cite.

A paper's contexts are its authors, organisations, venue and primary field, plus a global context.
For each context, the model computes the fraction of its old papers that cite each candidate. A
candidate's score for a new paper is its maximum fraction over that paper's contexts. Because the
score is a maximum, the top k candidates per context are enough to find the exact overall top k.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    desc,
    expr,
)

from citeweave.learning import features
from citeweave.learning.fields import get_primary_fields
from citeweave.operators.citations import filter_papers_with_id, paper_years, references
from citeweave.operators.joins import skew_join, restrict_edges, join_on_endpoint
from citeweave.operators.ranking import number_rows, top_k_per_group
from citeweave.storage.scratch import materialize

# Pseudocount added to each context's paper count to down-weight small contexts.
SMOOTHING = 20

# Authors tend to cite themselves, so writing a paper counts as citing it this many times.
AUTHORSHIP_WEIGHT = 2


@dataclass(frozen=True)
class History:
    """A temporal split into old and new papers, with the citations between old papers."""

    old: DataFrame
    new: DataFrame
    citations: DataFrame

    @classmethod
    def before(cls, papers: DataFrame, cutoff_year: int) -> "History":
        """Split papers into old (before `cutoff_year`) and new, excluding those without a year."""
        years = materialize(paper_years(papers))
        old_papers, new_papers = (
            years.filter(f"year {comparison} {cutoff_year}").select("paper_id")
            for comparison in ("<", ">=")
        )
        return cls(
            old_papers,
            new_papers,
            materialize(restrict_edges(references(papers), old_papers).distinct()),
        )

    def most_cited(self, k: int) -> DataFrame:
        """Find the `k` old papers most cited by old papers, breaking ties by smallest id.

        Returns (dst, n_citing).
        """
        votes = self.citations.selectExpr("dst", "1 AS vote").union(
            self.old.selectExpr("paper_id", "0")
        )
        return (
            votes.groupBy("dst")
            .agg(expr("sum(vote) AS n_citing"))
            .orderBy(desc("n_citing"), "dst")
            .limit(k)
        )


def _build_record_contexts(papers: DataFrame, paper_keys: DataFrame) -> DataFrame:
    """Build the contexts for each record of the papers in `paper_keys`, except the global context.

    Returns (paper_id, number, is_old, is_repeated, refs, authors, contexts). `refs` is null for new
    papers.
    """
    duplicate_ids = (
        filter_papers_with_id(papers).groupBy("paper_id").count().filter("count > 1")
    )
    attributes = paper_keys.join(get_primary_fields(papers), "paper_id", "left").join(
        duplicate_ids, "paper_id", "left"
    )
    contexts = concat(
        features.author_features(),
        features.organisation_features(),
        features.venue_features(),
    )
    records = filter_papers_with_id(papers).select(
        "paper_id",
        array_distinct("refs").alias("refs"),
        array_distinct(features.author_features()).alias("authors"),
        contexts.alias("contexts"),
    )
    field_features = features.hash_features("field", array("field"))
    return skew_join(records, attributes, "paper_id").select(
        *paper_keys.columns,
        expr("count IS NOT NULL AS is_repeated"),
        expr("if(is_old, refs, NULL) AS refs"),
        "authors",
        array_distinct(concat("contexts", field_features)).alias("contexts"),
    )


def _expand_and_deduplicate(
    records: DataFrame, expand: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Expand records, deduplicating only papers with multiple records, as no others need it."""
    deduplicated = expand(records.filter("is_repeated")).distinct()
    return expand(records.filter("NOT is_repeated")).union(deduplicated)


def _explode_contexts(records: DataFrame) -> DataFrame:
    return records.selectExpr("number", "explode(contexts) AS context")


def _top_cited_by_context(
    records: DataFrame, old_papers: DataFrame, k: int
) -> DataFrame:
    """Return (context, works), with the (dst, score) of the `k` most cited papers per context.

    A reference counts only towards the contexts of its own record, so the cost stays linear in the
    number of records even when many of them share an id.
    """

    def build_votes(df: DataFrame) -> DataFrame:
        citations = df.selectExpr("*", "explode(refs) AS dst").filter("dst != paper_id")
        citation_votes = join_on_endpoint(citations, old_papers, "dst").selectExpr(
            "number", "explode(contexts) AS context", "dst_number AS dst", "1 AS weight"
        )
        return citation_votes.union(
            df.selectExpr(
                "number", "explode(authors)", "number", str(AUTHORSHIP_WEIGHT)
            )
        )

    weights = (
        _expand_and_deduplicate(records, build_votes)
        .groupBy("context", "dst")
        .agg(expr("sum(weight) AS weight"))
    )
    context_sizes = (
        _expand_and_deduplicate(records, _explode_contexts).groupBy("context").count()
    )
    top_cited = top_k_per_group(weights, ["context"], [desc("weight"), "dst"], k).join(
        context_sizes, "context"
    )
    return top_cited.groupBy("context").agg(
        expr(
            f"collect_list(struct(dst, weight / (count + {SMOOTHING}) AS score)) AS works"
        )
    )


def recommend(papers: DataFrame, history: History, k: int) -> DataFrame:
    """Return (paper_id, place, suggested_id) with the top `k` old papers for each new paper."""
    dated_papers = history.old.selectExpr("*", "true AS is_old").union(
        history.new.selectExpr("*", "false")
    )
    # Numeric surrogate keys in id order preserve tie-breaking and are far cheaper to shuffle.
    paper_keys = number_rows(dated_papers, ["paper_id"], "number").rows
    old_papers, new_papers = (
        paper_keys.filter(condition).drop("is_old")
        for condition in ("is_old", "NOT is_old")
    )
    records = materialize(_build_record_contexts(papers, paper_keys))
    contexts = _expand_and_deduplicate(records.filter("NOT is_old"), _explode_contexts)
    context_candidates = materialize(
        skew_join(
            contexts,
            _top_cited_by_context(records.filter("is_old"), old_papers, k),
            "context",
        ).drop("context")
    )

    smoothed_count = history.old.selectExpr(f"count(1) + {SMOOTHING}").scalar()
    most_cited = old_papers.join(
        broadcast(history.most_cited(k).toDF("paper_id", "n_citing")), "paper_id"
    )
    most_cited = most_cited.select(
        expr("number AS dst"), (col("n_citing") / smoothed_count).alias("score")
    )
    global_candidates = (
        materialize(most_cited).selectExpr("collect_list(struct(dst, score))").scalar()
    )
    candidates = context_candidates.union(
        new_papers.select("number", global_candidates)
    )
    # A candidate scoring below the minimum of any full list of k cannot be in the paper's top k.
    score_thresholds = candidates.groupBy("number").agg(
        expr(f"max(if(size(works) = {k}, array_min(works.score), 0)) AS floor")
    )
    max_scores = (
        skew_join(candidates, score_thresholds, "number")
        .selectExpr("number", "floor", "inline(works)")
        .filter("score >= floor")
        .groupBy("number", "dst")
        .agg(expr("max(score) AS score"))
    )
    ranked = top_k_per_group(max_scores, ["number"], [desc("score"), "dst"], k)
    recommendations = skew_join(
        skew_join(ranked, new_papers, "number"),
        old_papers.toDF("suggested_id", "dst"),
        "dst",
    )
    return recommendations.select("paper_id", "place", "suggested_id")


def evaluate_recommendations(
    papers: DataFrame, history: History, recommendations: DataFrame, k: int
) -> dict:
    """Count hits against actual citations for the recommendations and a most-cited baseline."""
    actual = skew_join(
        references(papers).toDF("paper_id", "dst"), history.new, "paper_id", "left_semi"
    ).distinct()
    predicted = recommendations.selectExpr("paper_id", "suggested_id AS dst", "place")
    joined = actual.join(predicted, ["paper_id", "dst"], "left").join(
        broadcast(history.most_cited(k)), "dst", "left"
    )
    return (
        joined.selectExpr("count(place) AS hits", "count(n_citing) AS baseline_hits")
        .first()
        .asDict()
    )
