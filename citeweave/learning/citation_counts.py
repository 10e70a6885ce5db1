"""Predict a paper's global citation count from its graph degrees, age and venue."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from citeweave.functions.text import normalize_name
from citeweave.learning.features import IS_HELD_OUT
from citeweave.operators.citations import filter_papers_with_id, references
from citeweave.operators.graph import degrees
from citeweave.operators.joins import skew_join
from citeweave.storage.scratch import Snapshot, write_snapshot

# A venue with this many training examples has its effect shrunk by half.
VENUE_SMOOTHING = 5

_FEATURES = {
    "log_cited": "log1p(coalesce(in_degree, 0))",
    "is_cited": "if(in_degree > 0, 1D, 0D)",
    "log_citing": "log1p(coalesce(out_degree, 0))",
    "log_authors": "log1p(coalesce(n_authors, 0))",
    "is_dated": "if(age IS NULL, 0D, 1D)",
    "years_old": "coalesce(age, 0D)",
    "log_age": "log1p(coalesce(age, 0))",
}


def _build_feature_table(papers: DataFrame) -> Snapshot:
    """Build one feature row per paper. `target` is `known_log`, or null for held-out papers."""
    attributes = (
        filter_papers_with_id(papers)
        .groupBy("paper_id")
        .agg(
            expr("min(year) AS year"),
            F.min(normalize_name("venue.raw")).alias("venue"),
            expr("max(array_size(authors.id)) AS n_authors"),
            expr(
                "ln(1D + max(n_citation) FILTER (WHERE n_citation >= 0)) AS known_log"
            ),
        )
    )
    with_degrees = attributes.join(
        degrees(references(papers).distinct()).withColumnRenamed("vid", "paper_id"),
        "paper_id",
        "left",
    )
    return write_snapshot(
        with_degrees.selectExpr("*", f"if({IS_HELD_OUT}, NULL, known_log) AS target"),
        n_examples="count(target)",
        # Estimate the current year with a high quantile, since some years are far in the future.
        present="coalesce(percentile_approx(year, 0.98), 0)",
    )


def _fit_linear_model(df: DataFrame) -> Column:
    """Fit a linear model on rows with a non-null `target` and return its prediction expression."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    examples = assembler.transform(df.filter("target IS NOT NULL"))
    model = LinearRegression(labelCol="target", solver="normal", regParam=1e-3).fit(
        examples
    )
    weights = model.coefficients.toArray().tolist()
    return model.intercept + sum(
        col(name) * weight for name, weight in zip(_FEATURES, weights)
    )


def predict_counts(papers: DataFrame) -> DataFrame:
    """Predict citation counts, as ln(1 + count), for papers outside the training set.

    Fits a linear model, then adds each venue's smoothed mean residual. Returns (paper_id,
    known_log, predicted_log).
    """
    snapshot = _build_feature_table(papers)
    age_sql = f"{snapshot.figures['present']}D - year"
    with_age = snapshot.rows.selectExpr(
        "*", f"if({age_sql} BETWEEN -5 AND 150, greatest({age_sql}, 0), NULL) AS age"
    )
    df = with_age.withColumns({name: expr(sql) for name, sql in _FEATURES.items()})
    df = df.withColumn(
        "trend", _fit_linear_model(df) if snapshot.figures["n_examples"] else lit(0.0)
    )

    venue_effects = df.groupBy("venue").agg(
        expr(f"sum(target - trend) / (count(target) + {VENUE_SMOOTHING}) AS effect")
    )
    return skew_join(
        df.filter("target IS NULL"), venue_effects, "venue", "left"
    ).selectExpr(
        "paper_id",
        "known_log",
        "greatest(trend + coalesce(effect, 0), 0) AS predicted_log",
    )


def evaluate_counts(predictions: DataFrame) -> dict:
    """Compute RMSE on known log counts for the model and a baseline that predicts their mean."""
    return (
        predictions.selectExpr(
            "count(known_log) AS n_held_out",
            "sqrt(avg(pow(predicted_log - known_log, 2))) AS error",
            "stddev_pop(known_log) AS baseline_error",
        )
        .first()
        .asDict()
    )
