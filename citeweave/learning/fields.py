"""Predict a paper's primary field of study from its words, authors, venue and citations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, expr

from citeweave.learning import features
from citeweave.learning.voting import sum_votes, select_top_label, fit_vote_weights
from citeweave.operators.citations import (
    distinct_values,
    explode_fields_of_study,
    paper_years,
)
from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import write_snapshot


def get_primary_fields(papers: DataFrame) -> DataFrame:
    """Return (paper_id, field) with the highest-weight field, breaking ties by smallest name."""
    return (
        explode_fields_of_study(papers)
        .groupBy("paper_id")
        .agg(expr("min_by(field, struct(-weight, field)) AS field"))
    )


def predict_fields(papers: DataFrame) -> DataFrame:
    """Predict the field of every held-out or unlabeled paper.

    Returns (paper_id, known_field, predicted_field).
    """
    labels = paper_years(papers).join(get_primary_fields(papers), "paper_id", "left")
    labels = labels.selectExpr(
        "paper_id", "field", f"if({features.IS_HELD_OUT}, NULL, field) AS label"
    )
    labels = write_snapshot(labels, n_examples="count(label)")
    priors = (
        labels.rows.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(expr(f"count(1) / {labels.figures['n_examples']} AS prior"))
    )
    majority_label = priors.selectExpr("min_by(label, struct(-prior, label))").scalar()

    all_features = concat(
        features.hash_features("word", features.paper_words()),
        features.author_features(),
        features.venue_features(),
        features.citation_features(),
    )
    feature_arrays, exploded_features = distinct_values(papers, all_features)
    paper_features = feature_arrays.union(
        exploded_features.selectExpr("paper_id", "array(value)")
    )
    examples = skew_join(
        paper_features, skew_join(labels.rows, priors, "label"), "paper_id"
    )
    votes = fit_vote_weights(
        examples.selectExpr("explode(values) AS clue", "label", "prior")
    )

    inference_papers = labels.rows.filter("label IS NULL").selectExpr(
        "paper_id", "field AS known_field"
    )
    inference_features = skew_join(
        paper_features, inference_papers, "paper_id", "left_semi"
    ).selectExpr("paper_id AS subject", "explode(values) AS clue")
    top_labels = select_top_label(sum_votes(inference_features, votes))
    predictions = inference_papers.join(
        top_labels.selectExpr("subject AS paper_id", "label"), "paper_id", "left"
    )
    return predictions.select(
        "paper_id",
        "known_field",
        coalesce("label", majority_label).alias("predicted_field"),
    )


def evaluate_fields(predictions: DataFrame) -> dict:
    """Compute accuracy on known fields for the model and a majority-class baseline."""
    by_field = (
        predictions.filter("known_field IS NOT NULL")
        .groupBy("known_field")
        .agg(
            expr("count(1) AS n_papers"),
            expr("count_if(predicted_field = known_field) AS n_right"),
        )
    )
    return (
        by_field.selectExpr(
            "coalesce(sum(n_papers), 0) AS n_held_out",
            "sum(n_right) / sum(n_papers) AS accuracy",
            "max(n_papers) / sum(n_papers) AS baseline_accuracy",
        )
        .first()
        .asDict()
    )
