"""A weighted voting classifier in which each feature votes for its most frequent label.

The model is a table with one row per feature (the `clue` column), so training and prediction costs
do not grow with the number of labels, which may run into millions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from citeweave.operators.joins import skew_join

# Pseudocount of negative examples, added to every feature to down-weight rare ones.
SMOOTHING = 2


def fit_vote_weights(examples_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Fit each feature's vote weight from (clue, label, prior) rows, one per feature per example.

    The weight is the smoothed amount by which the label's share of the feature's examples exceeds
    its `prior`. `partition_cols` must be functionally dependent on `clue`; input already
    partitioned by them is not shuffled again. Returns (clue, label, strength).
    """
    counts_df = examples_df.groupBy(*partition_cols, "clue", "label", "prior").count()
    top_labels_df = counts_df.groupBy(*partition_cols, "clue").agg(
        expr("sum(count) AS n_examples"),
        expr("min_by(struct(label, prior, count), struct(-count, label)) AS leader"),
    )
    weight_expr = (
        f"(leader.count - n_examples * leader.prior) / (n_examples + {SMOOTHING})"
    )
    return top_labels_df.selectExpr(
        "clue", "leader.label", f"{weight_expr} AS strength"
    ).filter("strength > 0")


def sum_votes(features_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Join (subject, clue) rows to their vote weights and sum them by subject and label.

    Weights are summed as decimals so the result does not depend on row order. Returns (subject,
    label, score).
    """
    votes_df = skew_join(features_df, weights_df.hint("merge"), "clue")
    return votes_df.groupBy("subject", "label").agg(
        expr("sum(CAST(strength AS decimal(8, 7))) AS score")
    )


def select_top_label(scores_df: DataFrame) -> DataFrame:
    """Select each subject's highest-scoring label, with its share of the subject's total score.

    Returns (subject, label, score, share).
    """
    top_labels_df = scores_df.groupBy("subject").agg(
        expr("sum(score) AS total"),
        expr("min_by(struct(label, score), struct(-score, label)) AS winner"),
    )
    return top_labels_df.selectExpr(
        "subject",
        "winner.label",
        "double(winner.score) AS score",
        "double(try_divide(winner.score, total)) AS share",
    )
